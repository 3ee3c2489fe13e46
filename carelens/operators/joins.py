"""Joins against small or bounded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import checkpoint_base

# Largest number of rows a dimension may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def _within(df: DataFrame, max_rows: int) -> int:
    """Row count of ``df`` if it is at most ``max_rows``, else ``max_rows + 1``; stops
    reading once the bound is exceeded."""
    return df.limit(max_rows + 1).count()


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = True) -> DataFrame:
    """``df`` marked for broadcast only when its row count is proven ``<= max_rows``.

    With ``materialize`` (for tables derived from large inputs, such as aggregates)
    the table is first written with a reliable checkpoint, so it is computed once and
    survives lost executors, then counted from that copy. Without it (for small
    dimension tables read from storage) the bound is checked with a count that stops
    after ``max_rows + 1`` rows. Above the bound the table is returned unmarked and
    the join shuffles as usual; AQE may still switch strategy at run time.
    """
    if materialize:
        checkpoint_base(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if _within(df, max_rows) <= max_rows else df
