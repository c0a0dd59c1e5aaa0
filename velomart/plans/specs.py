"""Snapshot specs: which source tables are versioned into history, and over which window.

The spec table is a handful of control rows; reading one onto the driver is
the only data that leaves the executors here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPEC_COLUMNS = [
    "bronze_lakehouse_name", "silver_warehouse_name", "source_table_name", "key_columns",
    "timestamp_column_name", "extract_timestamp_from", "extract_range_in_days", "is_active", "last_updated_at",
]


def spec_row(specs: DataFrame, table: str) -> dict:
    """The spec of one source table as a dict (raises if absent or repeated)."""
    rows = specs.filter(F.col("source_table_name") == table).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one snapshot spec for {table!r}, found {len(rows)}")
    return rows[0].asDict()


def spec_rows(specs: DataFrame) -> list[dict]:
    """All spec rows, in source table order (control data, a few rows)."""
    return [r.asDict() for r in specs.orderBy("source_table_name").collect()]
