"""Following a landing folder: new CSV files are found in the folder itself and streamed into bronze.

The stream carries files, not rows: it lists the folder without opening anything
and hands each micro-batch the files that are new.  A batch then reads those
files with their columns bound by each file's own header, exactly as a batch load
does, and upserts them into the same bronze table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.plans.ingest import TripBronze
from velomart.sources.csv import csv_scan_glob, exact_path, landed_files
from velomart.sources.tables import TRIP_COLUMNS
from velomart.streaming.ingest import run_batches


def load_files(bronze: TripBronze, files: DataFrame, run_id: str) -> None:
    """Upsert the rows of some CSV files once; of all files loaded so far, the latest in path order wins."""
    if bronze.has_loaded(run_id):
        return
    files = bronze.spark.createDataFrame(files.select("file_path", "file_name").collect(), "file_path string, file_name string")  # as many as a batch may hold
    paths = [exact_path(row.file_path) for row in files.collect()]
    if paths:
        rows = csv_scan_glob(bronze.spark, paths, TRIP_COLUMNS[:-1], file_name=TRIP_COLUMNS[-1])
        bronze.upsert(rows, files.withColumn("container", F.lit("trips")), run_id)
        bronze.log_files(files, run_id)


def follow_folder(spark: SparkSession, folder: str, bronze_root: str, checkpoint: str, max_files_per_trigger: int = 1000) -> TripBronze:
    """Load every CSV file that has landed under `folder` since the last run, subfolders included.

    The checkpoint remembers the files, so each is loaded once, across restarts
    too.  A file that holds only a header counts as loaded.
    """
    bronze = TripBronze(spark, bronze_root)
    run_batches(landed_files(spark, folder, max_files_per_trigger=max_files_per_trigger), checkpoint,
                lambda files, run_id: load_files(bronze, files, run_id))
    return bronze
