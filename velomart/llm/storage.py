"""Shared storage for the tables and archive files that these operators write between steps.

Everything goes under the folder named by ``spark.checkpoint.dir``, which the
driver and all executors see.  Tables are written and read by Spark; binary
files (archives, index blocks) are written by tasks through `pyarrow.fs`, which
opens local, HDFS, S3 and GCS addresses alike.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import lru_cache

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import velomart
from velomart.session import new_work_dir
from velomart.sources.tables import read_table

#: Column of `number_rows`.
ROW = "__velomart_row"
#: Bytes of rows that a Python worker gets at a time.  Texts take several times their size there.
BATCH_BYTES = 4 << 20

_shipped: set[str] = set()


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in small batches, whatever the length of their texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def open_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table; Python workers can import this package from then on."""
    if spark.sparkContext.applicationId not in _shipped:
        folder = os.path.dirname(os.path.abspath(velomart.__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "velomart"), "zip", os.path.dirname(folder), os.path.basename(folder))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(spark.sparkContext.applicationId)
    limit_batches(spark)
    return read_table(spark, tables_dir, name)


def store(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in a new shared folder and read back.

    This cuts the lineage: a lost executor re-reads the stored rows instead of
    repeating the steps behind them.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame) -> DataFrame:
    """`df` with a value in `ROW` that no other row has, for tables whose ids may repeat or be null.

    Rows of Parquet files are told apart by their place, which costs nothing.
    Any other rows are numbered and stored, so that a repeated task finds the
    same numbers.
    """
    limit_batches(df.sparkSession)
    if not df._jdf.queryExecution().analyzed().children().size():  # straight from its source
        try:
            return df.withColumn(ROW, F.struct("_metadata.file_path", "_metadata.row_index"))
        except AnalysisException:
            pass  # not from Parquet files
    return store(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


@lru_cache(maxsize=64)
def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.replace("file:/", "file:///", 1)
    return fs.FileSystem.from_uri(folder)
