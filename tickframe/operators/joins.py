"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side broadcast to every task, in rows.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with a bounded scan (``limit(max_rows + 1)``),
    so the check costs at most ``max_rows`` rows however large ``df`` is.
    Past the limit the frame is returned as is and the optimizer (with
    adaptive execution) picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
