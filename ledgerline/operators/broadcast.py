"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000
# The same for lookups with a key and a few numbers or dates a row, which take 60 to 160 bytes a row in memory.
NARROW_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even for
    a large table.  Larger tables are returned unchanged and joined by
    shuffle, where adaptive execution may still broadcast them at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
