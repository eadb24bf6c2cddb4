"""Reducing rows within each task before Spark groups them.

Spark sorts a task's rows before it takes a ``max_by`` of texts per key, so a large log would fill
the memory of its tasks. The rows that can still be the latest of their key are few; only these go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Rows that a task holds at a time.
HELD_ROWS = 500_000


def _latest(rows: pa.Table, keys: list[str], order: list[str], count: str | None) -> pa.Table:
    rows = rows.combine_chunks()
    rows = rows.take(pc.sort_indices(rows, [(c, "ascending") for c in order], null_placement="at_start"))
    places = rows.select(keys + ([count] if count else [])).append_column("_place", pa.array(range(len(rows)), pa.int64()))
    last = places.group_by(keys).aggregate([("_place", "max")] + ([(count, "sum")] if count else []))
    kept = rows.take(last["_place_max"])
    if count:
        at = kept.schema.get_field_index(count)
        kept = kept.set_column(at, kept.schema.field(at), last[f"{count}_sum"])
    return kept


def latest_in_task(rows: DataFrame, keys: list[str], order: list[str], count: str | None = None,
                   held_rows: int = HELD_ROWS) -> DataFrame:
    """``rows`` without those that have a later one of the same ``keys``, by ``order``, in the same task.

    The column ``count`` of a row that stays is the sum of its own and those of the rows that it stands for. A task
    with very many keys passes rows on early, so several rows of a key can remain even there.
    """
    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        n = 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= held_rows:
                latest = _latest(pa.Table.from_batches(held), keys, order, count)
                held, n = latest.to_batches(), latest.num_rows
                if n > held_rows // 2:
                    yield from held
                    held, n = [], 0
        if n:
            yield from _latest(pa.Table.from_batches(held), keys, order, count).to_batches()

    return rows.mapInArrow(reduce_batches, rows.schema)
