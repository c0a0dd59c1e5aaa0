"""Join helpers: broadcasting only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the checkpoint folder, its lineage cut.

    Used for a small derived side that is both measured and joined, so the
    chain behind it runs once, and a lost executor re-reads the stored copy
    instead of recomputing the chain.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Most bytes that a side may take up and still be sent to every task.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """`df` marked for broadcast when its rows take up at most `max_bytes`, else unchanged.

    The rows are measured as text, lists included, in one small job over the
    candidate side.  Beyond the bound the join falls back to a shuffle join, where
    adaptive execution may still switch strategy or split skewed partitions.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
