"""Column-level diff of consecutive history versions against a brute-force pairing."""

import random
from datetime import datetime, timedelta

from velomart.plans.snapshot import correction_diff

KEYS = ["k1", "k2"]
COMPARED = ["a", "b"]
SCHEMA = "k1 string, k2 string, a string, b string, scd_key string, scd_start_timestamp timestamp_ntz"


def brute_force(rows):
    by_key = {}
    for r in rows:
        if r[0] is None or r[1] is None:
            continue
        by_key.setdefault((r[0], r[1]), []).append(r)
    out = set()
    for (k1, k2), versions in by_key.items():
        versions.sort(key=lambda r: (r[5], r[4]))
        for prev, cur in zip(versions, versions[1:]):
            for i, c in enumerate(COMPARED, start=2):
                if prev[i] != cur[i]:
                    out.add((k1, k2, cur[5], c, prev[i], cur[i]))
    return out


def test_hot_key_over_many_days_matches_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2019, 1, 1, 6, 0, 0)
    rows = []
    # One key holds most versions, spread over many days with several versions on some days.
    for i in range(400):
        t = base + timedelta(hours=7 * i + rnd.randint(0, 3))
        rows.append(("hot", "1", rnd.choice(["x", "y", None]), rnd.choice(["p", "q"]), f"hot-1-{i:05d}", t))
    # Small keys: a single version, two identical versions, and a NULL key part that is ignored.
    rows.append(("cold", "2", "x", "p", "cold-a", base))
    rows.append(("cold", "3", "x", "p", "c3-a", base))
    rows.append(("cold", "3", "x", "p", "c3-b", base + timedelta(days=3)))
    rows.append(("cold", "3", "z", None, "c3-c", base + timedelta(days=3, hours=1)))
    rows.append((None, "4", "x", "p", "n-a", base))
    rows.append((None, "4", "y", "p", "n-b", base + timedelta(days=1)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in correction_diff(df, KEYS, COMPARED).collect()}
    assert got == brute_force(rows)
    assert any(r[0] == "cold" and r[1] == "3" for r in got)
