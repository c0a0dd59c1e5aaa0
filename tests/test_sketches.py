"""Approximate aggregates stay within their stated error against exact answers."""

import math

from compare import duckdb_result
from velomart.plans import analytics
from velomart.plans.oracle_sql import ORACLE_SQL, TRIP_CTES, with_ctes
from velomart.plans.refresh import snapshot_all_specs


def test_distinct_bikes_within_bounds(spark, sf_mid):
    got = {r["start_date"]: (r["trips"], r["bikes"]) for r in analytics.approx_distinct_bikes_by_day(spark, sf_mid).collect()}
    exact = duckdb_result(sf_mid, with_ctes(TRIP_CTES, "SELECT start_date, count(*) AS trips, count(DISTINCT bike_id) "
                                                        "AS bikes FROM staged_trips GROUP BY start_date"))
    assert len(exact) == len(got)
    errors = []
    for row in exact.itertuples(index=False):
        day = None if row.start_date is None or str(row.start_date) == "NaT" else row.start_date.date() \
            if hasattr(row.start_date, "date") else row.start_date
        trips, bikes = got[day]
        assert trips == row.trips
        errors.append(abs(bikes - row.bikes) / max(row.bikes, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_within_rank_error(spark, sf_mid):
    got = {r["user_type"]: r for r in analytics.approx_duration_quantiles(spark, sf_mid).collect()}
    staged = duckdb_result(sf_mid, with_ctes(TRIP_CTES, "SELECT user_type, trip_duration_seconds FROM staged_trips "
                                                         "WHERE trip_duration_seconds IS NOT NULL"))
    for user_type, group in staged.groupby("user_type", dropna=False):
        key = None if isinstance(user_type, float) and math.isnan(user_type) else user_type
        values = sorted(group["trip_duration_seconds"].astype(int))
        n = len(values)
        row = got[key]
        assert row["trips"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, (key, name)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_snapshot_all_specs_matches_sql(spark, sf_mid):
    from compare import assert_same
    assert_same(snapshot_all_specs(spark, sf_mid), sf_mid, ORACLE_SQL["snapshot_all_specs"])
