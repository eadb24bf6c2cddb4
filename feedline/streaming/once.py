"""Each score joined to its customer once, with state that repeated customer writes do not grow.

The state holds one customer record per email and the scores that still wait for theirs. Customers are
dealt to a fixed number of groups, since asking the state store for each one alone takes far longer than the
join. A busy customer's scores are dealt to several groups, each with its own copy of the record.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

CUSTOMER = "email string, birthYear string"
SCORE = "email string, partition int, offset long, score float"
JOINED = "partition int, offset long, customer string, score float, email string, birthYear string"
#: Groups of customers. The state is kept by group, so a checkpoint goes with this number.
GROUPS = 1_024
#: Scores without a customer that a task holds before it hands them to the state store.
HELD_SCORES = 100_000


class WaitForCustomer(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.customers = handle.getListState("customers", CUSTOMER)
        self.waiting = handle.getListState("waiting", SCORE)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        known: dict[str, str] = dict(self.customers.get()) if self.customers.exists() else {}
        new: dict[str, str] = {}
        late: list[tuple] = []

        def joined(scores: pd.DataFrame) -> Iterator[pd.DataFrame]:
            """Those of ``scores`` whose customer is known; the others are ``late``."""
            scores = scores.assign(customer=scores["email"], birthYear=[known.get(email) for email in scores["email"]])
            found = scores["birthYear"].notna()
            late.extend(scores.loc[~found, ["email", "partition", "offset", "score"]].itertuples(index=False, name=None))
            if found.any():
                yield scores.loc[found, ["partition", "offset", "customer", "score", "email", "birthYear"]]

        for part in rows:
            customer = part["birthYear"].notna()
            for email, year in zip(part.loc[customer, "email"], part.loc[customer, "birthYear"]):
                if email not in known:
                    known[email] = new[email] = year
            yield from joined(part[~customer])
            if len(late) >= HELD_SCORES:
                self.waiting.appendList(late)
                late.clear()
        if new:
            self.customers.appendList(list(new.items()))
            # Scores of this call and earlier ones may have waited for these customers.
            if self.waiting.exists():
                late.extend(self.waiting.get())
                self.waiting.clear()
            scores = pd.DataFrame(late, columns=["email", "partition", "offset", "score"])
            late.clear()
            yield from joined(scores)
        if late:
            self.waiting.appendList(late)

    def close(self) -> None:
        pass


def join_once(scores: DataFrame, customers: DataFrame, salt_buckets: int = 8) -> DataFrame:
    """One row per score whose customer is, or will be, the email of a customer record.

    ``scores`` has partition, offset, customer and score, ``customers`` email and birthYear, never null. The
    streams may come in any order. The state store must be the one on disk.
    """
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(salt_buckets)).cast("int")
    waiting = scores.where("customer is not null").select(F.col("customer").alias("email"), salt.alias("salt"), "partition", "offset", "score")
    # Numbers that may be null would reach the groups as floats, which cannot hold every offset.
    known = customers.select("email", "birthYear", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("salt"),
                             F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    return (waiting.unionByName(known, allowMissingColumns=True)
            .withColumn("group", F.pmod(F.xxhash64("email"), F.lit(GROUPS))).groupBy("group", "salt")
            .transformWithStateInPandas(WaitForCustomer(), JOINED, outputMode="append", timeMode="none"))
