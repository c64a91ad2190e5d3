"""Join helpers that keep broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small side that may be copied to every task. Header and lookup tables here hold one
# row per file or per category, far below this bound.
BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is counted first: within ``max_rows`` it is broadcast, so a hot key of the big
    side is never gathered in one task; beyond it the join is left to the planner, whose adaptive
    execution splits skewed partitions.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)
