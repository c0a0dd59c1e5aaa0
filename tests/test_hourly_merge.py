"""Update-mode merge of hourly departure counts across micro-batches."""

import os
import uuid
from datetime import datetime

from velomart.session import new_work_dir
from velomart.streaming.jobs import merge_hourly_counts

SCHEMA = "hour_start timestamp_ntz, start_station_id int, trips bigint"


def test_changed_groups_replace_their_counts_and_replays_are_idempotent(spark):
    table = os.path.join(new_work_dir(spark, "hourly-test"), "hourly")
    h = datetime(2019, 1, 1, 8)
    h2 = datetime(2019, 1, 2, 23)
    batches = [
        [(h, 1, 2), (h, 2, 1)],
        [(h, 1, 3), (h2, 7, 1)],   # station 1 grows, a new day appears
        [(h, 1, 3), (h2, 7, 1)],   # the same batch replayed after a failure
        [(h2, 7, 4)],
    ]
    for i, rows in enumerate(batches):
        merge_hourly_counts(spark, spark.createDataFrame(rows, SCHEMA), table, f"t{i}-{uuid.uuid4().hex[:6]}")
    got = {(r.hour_start, r.start_station_id, r.trips)
           for r in spark.read.parquet(table).select("hour_start", "start_station_id", "trips").collect()}
    assert got == {(h, 1, 3), (h, 2, 1), (h2, 7, 4)}
