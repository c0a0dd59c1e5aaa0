"""The append-only execution log: step order, statuses, timestamps and failures."""

import json

import pytest

from velomart.operators.audit import ExecutionLog
from velomart.plans.refresh import load_audit_log
from velomart.session import new_work_dir

STEPS = ["SNAPSHOT_ALL_SPECS", "LOAD_DIM_WEATHER", "LOAD_FACT_TRIPS"]


def ordered(rows):
    return sorted(rows, key=lambda r: r.log_timestamp)


def test_failed_step_is_logged_and_earlier_rows_stay(spark):
    log = ExecutionLog(spark, f"{new_work_dir(spark, 'log-test')}/log", "run-1", "unit")
    with log.step(" first "):
        pass
    with pytest.raises(ValueError):
        with log.step("second"):
            raise ValueError("boom")
    rows = ordered(log.read().collect())
    assert [(r.step_name, r.step_status) for r in rows] == [
        ("FIRST", "STARTED"), ("FIRST", "SUCCESS"), ("SECOND", "STARTED"), ("SECOND", "FAILED")]
    assert "boom" in json.loads(rows[-1].additional_context)["error"]
    stamps = [r.log_timestamp for r in rows]
    assert len(set(stamps)) == len(stamps)


def test_nightly_refresh_logs_each_step_start_and_success(spark, sf_small):
    rows = ordered(load_audit_log(spark, sf_small).collect())
    assert [(r.step_name, r.step_status) for r in rows] == [
        (s, status) for s in STEPS for status in ("STARTED", "SUCCESS")]
    assert {(r.execution_id, r.pipeline_name) for r in rows} == {("nightly-20200201", "refresh_mart")}
    for r in rows:
        if r.step_status == "SUCCESS":
            assert json.loads(r.additional_context)
