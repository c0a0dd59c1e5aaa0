"""Reloads, restatements, the refresh and control reports agree with independent SQL statements."""

import pytest

from compare import assert_same
from velomart.plans import control, incremental, refresh, reports, snapshot
from velomart.plans.oracle_sql import ORACLE_SQL

JOBS = {
    "snapshot_change_metrics": snapshot.snapshot_change_metrics,
    "star_trips": reports.star_trips,
    "report_calendar_slicer": reports.report_calendar_slicer,
    "commit_watermarks": control.commit_watermarks,
    "freshness_report": control.freshness_report,
    "refresh_mart": refresh.refresh_mart,
    "restate_fact_days": incremental.restate_fact_days,
    "lookback_fact_reload": incremental.lookback_fact_reload,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, name, where):
    tables = request.getfixturevalue(where)
    assert_same(JOBS[name](spark, tables), tables, ORACLE_SQL[name])
