"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The lookup marked for broadcast when it holds at most ``max_rows`` rows.

    The rows are counted first (one small job); a larger lookup is returned
    unchanged and joined by shuffle, where adaptive execution can still pick
    a broadcast from the measured size.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
