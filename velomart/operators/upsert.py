"""Keyed upsert of a source DataFrame into a target DataFrame.

Without row-level writes (plain Parquet), an upsert is expressed as a
DataFrame: target rows whose key is not in the source, plus the source.
The anti join shuffles both sides on the key; no side is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same key; new keys are inserted.

    Keys compare as exact values; a NULL key part never matches, so callers
    quarantine NULL-key source rows first.  The source must hold one row per key.
    """
    keys = list(keys)
    source_keys = source.select(*keys).distinct()
    kept = target.join(source_keys, on=keys, how="left_anti")
    return kept.unionByName(source.select(*target.columns))
