"""Writing tables: whole replacement, partition rewrite and append.

Every write goes to a path; reading the written table back cuts the lineage,
so a lost executor never forces the whole upstream chain to be recomputed.
These functions write tables of one run and partitions of tables that one job
owns.  Tables that others read while they are replaced are released instead
(see `releases`), as a write that breaks off here can leave part of a table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by the write's partition columns before a partitioned write.

    The rebalance hint lets adaptive execution size the output files: small
    partitions are coalesced and a date holding a large share of the rows is
    split over several tasks, instead of every task writing one small file
    per date.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet at `path` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = rebalanced(df, partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)
    # An explicit schema keeps partition values as written ('20190101' stays text).
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def stored_meanwhile(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> Iterator[DataFrame]:
    """`df` written at `path` and read back for the time of a block, after which the copy is removed.

    For a step between reading a table and writing it: what is written no longer
    depends on what is read.  `path` must be a new one of this run.
    """
    spark = df.sparkSession
    try:
        yield write_table(df, path, partition_by)
    finally:
        written = spark._jvm.org.apache.hadoop.fs.Path(path)
        written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], arranged: bool = False) -> None:
    """Replace only the partitions `df` has rows for (dynamic partition overwrite).

    `arranged` tells that `df` is stored by the same partitions, so that its rows need no shuffle.
    """
    ((df if arranged else rebalanced(df, partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an append-only table (such as the execution log)."""
    df.write.mode("append").parquet(path)


def partition_values(df: DataFrame, column: str) -> set:
    """The distinct values of a partition column: control data, as short as the table's list of partitions."""
    return {row[0] for row in df.select(column).distinct().collect()}


def in_partitions(column: str | Column, values: Collection) -> Column:
    """Whether a row lies in one of the given partitions, None standing for NULL.

    The values are literals, so a scan lists and reads those partitions only.
    """
    column = F.col(column) if isinstance(column, str) else column
    inside = column.isin([value for value in values if value is not None])
    return inside | column.isNull() if None in values else inside


def replace_partitions(df: DataFrame, path: str, column: str, values: Collection) -> None:
    """Make `df`, which is stored by partition too, all that the table holds in the given ones; the files of others stay as they are.

    A dynamic overwrite replaces only partitions that it has rows for, so a
    partition that loses all its rows is overwritten on its own with none.
    """
    stored = df.sparkSession.read.schema(df.schema).parquet(path).where(in_partitions(column, values))
    emptied = partition_values(stored, column) - partition_values(df, column)
    overwrite_partitions(df, path, [column], arranged=True)
    nothing = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for value in emptied:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={folder}")
