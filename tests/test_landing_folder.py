"""Files found in their folder: listed without a table, streamed like a batch load, loaded once."""

import os
from velomart.session import new_work_dir
from velomart.sources.csv import landed_files
from velomart.streaming.landing import follow_folder


def land(folder, path, text):
    os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
    with open(f"{folder}/{path}", "w") as out:
        out.write(text)


def test_new_files_of_a_folder_are_streamed_once(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), new_work_dir(spark, "follow")
    follow = lambda: follow_folder(spark, folder, f"{root}/bronze", f"{root}/checkpoint", max_files_per_trigger=2)
    loaded = lambda: sorted((r.bikeid, r.starttime, r.usertype, r.meta_filename) for r in bronze.read().collect())
    land(folder, "2019/b [new]+1.csv", "bikeid,starttime,usertype\n7,2019-05-01 10:00:00,b\n8,2019-05-01 11:00:00,\n")
    land(folder, "notes.json", "{}")
    land(folder, "2019/empty.csv", "bikeid,starttime\n")
    bronze = follow()
    assert loaded() == [("7", "2019-05-01 10:00:00", "b", "b [new]+1.csv"), ("8", "2019-05-01 11:00:00", None, "b [new]+1.csv")]
    # Earlier in path order, so its version of bike 7 gives way although it lands later.
    land(folder, "2018/a.csv", "User Type,Start Time,starttime,usertype,bikeid\nx,y,2019-05-01 10:00:00,a,7\nx,y,2019-05-02 10:00:00,a,9\nx,y,,a,9\n")
    assert [r.file_name for r in bronze.pending(landed_files(spark, folder)).collect()] == ["a.csv"]
    bronze = follow()
    assert [row[0::3] for row in loaded()] == [("7", "b [new]+1.csv"), ("8", "b [new]+1.csv"), ("9", "a.csv")]
    assert spark.read.parquet(bronze.quarantine).count() == 1
    follow()
    log = spark.read.parquet(bronze.load_log)
    assert log.count() == 3 and log.select("file_path").distinct().count() == 3
    assert not [name for name in os.listdir(f"{root}/bronze".replace("file:", "")) if name.startswith(("_run", "_merged"))]
    assert bronze.pending(landed_files(spark, folder)).count() == 0


def test_listing_a_folder_opens_no_file(spark, tmp_path):
    land(str(tmp_path), "x/a.csv", "some text")
    files = landed_files(spark, str(tmp_path))
    assert [(r.file_name, r.size_bytes) for r in files.collect()] == [("a.csv", 9)]
    assert "content" not in files._jdf.queryExecution().executedPlan().toString()
