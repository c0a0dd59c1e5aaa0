"""Reading landed CSV files as text, with the source file name as lineage.

Files have a header, comma separator, double-quote quoting and backslash
escape.  No types are inferred: every column is text, typed later by staging.
Providers change the order and spelling of their columns over the years, so a
folder's values are bound by each file's own header, never by position.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.session import new_work_dir
from velomart.sources.sinks import write_table

CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": "\\", "inferSchema": "false", "mode": "PERMISSIVE"}


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """One CSV file, or files with one and the same header, as text columns.

    If `columns` are given, a header that differs from them fails the read.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema="false")
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    return reader.csv(path)


def decoded_file_name() -> Column:
    """The plain name of each row's source file.

    The file metadata column holds the URL-encoded name; '+' is escaped
    before decoding so that a literal plus survives.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _plain_name(name: Column) -> Column:
    """A column name in lower case, without quotes and byte order mark, blanks as underscores."""
    return F.translate(F.lower(F.trim(F.translate(name, '"\ufeff\r', ""))), " ", "_")


def landed_files(spark: SparkSession, folder: str, glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """The files under `folder` and its subfolders: file_path, file_name, size_bytes and modified_at.

    The folder is listed and no file is opened.  With `max_files_per_trigger` the
    listing is a stream of the files that are new.
    """
    reader = spark.read if max_files_per_trigger is None else spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    files = (reader.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(folder))
    return files.select(F.col("path").alias("file_path"), F.substring_index("path", "/", -1).alias("file_name"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def exact_path(path: str) -> str:
    """A path for a reader to take as it is, where it would see a pattern in some characters."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_headers(spark: SparkSession, folder: str | list[str], glob: str = "*.csv") -> DataFrame:
    """`file_path` and `names`, the plain column names, of every file that is not blank."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(folder)
             .where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("file_path"), "value", F.monotonically_increasing_id().alias("line")))
    first = lines.where(F.trim("value") != "").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    return first.select("file_path", F.transform(F.split("header", ","), _plain_name).alias("names"))


def csv_scan_glob(spark: SparkSession, folder: str | list[str], columns: list[str], glob: str = "*.csv",
                  file_name: str | None = None) -> DataFrame:
    """`columns` of every file under `folder`, recursively, whose name matches `glob`; `folder` may be a list of files.

    Capitals, and blanks for underscores, make no difference in column names.
    A column that a file lacks is NULL in its rows; further columns are left
    out.  `file_name` names a column to add for the source file.
    """
    headers = write_table(read_headers(spark, folder, glob), f"{new_work_dir(spark, 'csv_headers')}/headers")
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    places = F.array(*(F.array_position("names", _plain_name(F.lit(c))).cast("int") - 1 for c in columns))
    rows = (spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .schema(", ".join(f"value{n} string" for n in range(width))).csv(folder)
            .select(F.array(*(f"value{n}" for n in range(width))).alias("values"),
                    F.col("_metadata.file_path").alias("file_path"), decoded_file_name().alias("name")))
    lineage = [] if file_name is None else [F.col("name").alias(file_name)]
    return (rows.join(headers.select("file_path", places.alias("places")), "file_path")
            .select(*(F.get("values", F.get("places", F.lit(n))).alias(c) for n, c in enumerate(columns)), *lineage))


def read_landed_trips(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """All landed trip CSV files under `folder` with their file names (the full-reload input)."""
    return csv_scan_glob(spark, folder, columns, file_name="meta_filename")
