"""Topic names of the transit and risk feeds.

Arrival topic names and the pattern that subscribes to them are both built
from one prefix, so a consumer always finds every producer's topic.
"""

from __future__ import annotations

import re

PREFIX = "net.metrorail"
SCORE_TOPIC = "risk-events"
CHANGE_TOPIC = "store-changes"


def arrival_topic(slug: str, prefix: str = PREFIX) -> str:
    return f"{prefix}.{slug}.arrivals.v1"


def arrival_pattern(prefix: str = PREFIX) -> str:
    """Regular expression matching every arrival topic under ``prefix``."""
    return "^" + re.escape(prefix) + r"\..+\.arrivals\.v1$"


def turnstile_topic(prefix: str = PREFIX) -> str:
    return f"{prefix}.station.turnstile.v1"


def weather_topic(prefix: str = PREFIX) -> str:
    return f"{prefix}.weather.v1"


def table_topic(table: str, prefix: str = PREFIX) -> str:
    """Topic the incremental table ingest publishes ``table``'s rows to."""
    return f"{prefix}.{table}"


def board_pattern(prefix: str = PREFIX) -> str:
    """Regular expression matching what the status board reads: arrival, turnstile and weather topics."""
    return "^" + re.escape(prefix) + r"\.(?:.+\.arrivals|station\.turnstile|weather)\.v1$"
