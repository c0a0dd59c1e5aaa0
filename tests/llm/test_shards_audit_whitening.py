"""Balanced shards, filter interactions and whitened vectors against plain versions over small tables."""

import random
import zlib
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from velomart.llm import filter_audit, sharding, whitening
from velomart.llm.storage import ROW

SCHEMA = "doc_id long, text string, lang string, shard string, size string"


def documents(spark, rows):
    return spark.createDataFrame([(n, text, lang, "mine", "mine") for n, text, lang in rows], SCHEMA)


def test_shards_are_contiguous_and_nearly_equal(spark):
    rng = random.Random(1)
    rows = [(n, "é" * rng.randint(0, 400), "en") for n in rng.sample(range(5000), 900)] + [(7000, "x" * 30_000, "en")]
    rows += [(None, f"nameless {n}", None) for n in range(300)] + [(3, "twice", "en")] * 2 + [(4, None, "de")]
    df = documents(spark, rows)
    found = sharding.assign_shards(df, 6, crc=F.crc32(F.coalesce("text", F.lit("")).cast("binary"))).collect()
    assert sorted((r.doc_id or -1, r.crc) for r in found) == sorted((n or -1, zlib.crc32((text or "").encode())) for n, text, _ in rows)
    in_order = sorted(found, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in in_order]
    assert ids == sorted(ids)
    target = sum(r["size"] for r in found) / 6
    for shard in range(6):
        members = [r for r in in_order if r.shard == shard]
        assert [r.slot for r in members] == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - target) <= max(members[0]["size"], members[-1]["size"], 808)


def test_one_document_longer_than_a_shard(spark):
    found = sharding.assign_shards(documents(spark, [(1, "a", None), (2, "b" * 9000, None), (3, "c", None)]), 4).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))] == [1, 2, 3]
    assert sharding.assign_shards(documents(spark, []), 4).count() == 0


def test_written_shards_hold_each_document_once(spark, tmp_path):
    rows = [(n % 40 or None, f"text {n} " * (n % 7), "en") for n in range(200)]
    df = documents(spark, rows).drop("shard")
    sharding.write_shards(df, str(tmp_path / "shards"), 5)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.select(*df.columns).collect(), key=str) == sorted(df.collect(), key=str)
    sizes = [r[1] for r in written.groupBy("shard").agg(F.sum(F.octet_length("text") + 8)).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 200
    ranges = written.groupBy("shard").agg(F.min("doc_id"), F.max("doc_id")).orderBy("shard").collect()
    assert all(a[2] is None or a[2] <= b[1] for a, b in zip(ranges, ranges[1:]))
    assert ROW not in written.columns


def plain_audit(rows, good, toxic):
    """The report by applying the filters one after the other."""
    def fails(n, text):
        words = text.encode().split()
        copy = n is not None and any(m is not None and m < n and (other or "") == text for m, other, _ in rows)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                "D": any(c in text for c in "#$%&*|"), "E": copy}

    report = {}
    for part in {lang or "" for _, _, lang in rows}:
        outcomes = [(n, fails(n, text or "")) for n, text, lang in rows if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = outcomes
            for step, name in enumerate(order, 1):
                removed = [(n, f) for n, f in left if f[name]]
                left = [(n, f) for n, f in left if not f[name]]
                shapley[name] += len(removed)
                report[part, "".join(order), step] = [
                    len(left), len(removed), sum(f[name] for _, f in outcomes) - len(removed),
                    sum(f[name] and sum(f.values()) == 1 for _, f in outcomes), sum(n in good for n, _ in removed), sum(n in toxic for n, _ in removed)]
        for (p, order, step), values in report.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return report


def test_filter_interactions_match_applying_the_filters(spark):
    rng = random.Random(6)
    words = ["word", "Über", "LOUD", "a&b", " ", "x|y", *(f"w{n}" for n in range(300))]
    texts = [None, "", " \t\n", "word " * 99, "word " * 100, " ".join(f"w{n}" for n in range(100)), "LOUD " * 120]
    texts += [rng.choice([" ", "\t", " \x0b\n"]).join(rng.sample(words, rng.randint(80, 200)) + ["LOUD"] * rng.randint(0, 40)) for _ in range(60)]
    rows = [(n, rng.choice(texts), rng.choice(["en", "de", None, ""])) for n in range(200)] + [(None, texts[5], "en"), (5, texts[6], "de"), (5, texts[6], "de")]
    good, toxic = set(range(0, 200, 3)), set(range(0, 200, 7))
    labels = [(n, int(n in good), int(n in toxic)) for n in range(150)] + [(n, None, None) for n in range(150, 170)] + [(3, 0, None), (None, 1, 1)]
    good, toxic = good & set(range(150)), toxic & set(range(150))
    found = filter_audit.audit(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == plain_audit(rows, good, toxic)
    assert len(found) == 3 * 600


def test_audit_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(documents(spark, []), labels).count() == 0


def vectors(spark, values):
    return spark.createDataFrame([(n, v, 1.5) for n, v in enumerate(values)], "vec_id long, embedding array<float>, n double")


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [5, 0, -3, 0, 100, 0]
    values = [*base.astype(np.float32).tolist(), *[base[0].astype(np.float32).tolist()] * 40,
              None, [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    rows = whitening.whiten(vectors(spark, values)).collect()
    x = np.floor(np.array(values[:340], dtype=np.float32).astype(float) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    variances, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    assert len(rows) == 340 * 4
    for component in range(4):
        mine = {r.vec_id: r for r in rows if r.component == component + 1}
        values = np.array([mine[v].whitened for v in range(340)])
        sign = np.sign(values[0] * expected[0, component])
        assert np.allclose(values * sign, expected[:, component], atol=1e-9)
        assert abs(mine[0].explained - variances[::-1][component] / variances.sum()) < 1e-12
        assert all(r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9 for r in mine.values())


def test_large_entries_stay_exact_and_flat_vectors_have_no_components(spark):
    large = [[8e6, 1.0], [-8e6, 2.0], [7e6, 3.0], [5.0, -4.0]]
    rows = whitening.whiten(vectors(spark, large), components=2).collect()
    x = [[int(np.floor(np.float32(e) * 256)) for e in v] for v in large]
    sums = [sum(c) for c in zip(*x)]
    for row in rows:
        deviation = sum((4 * e - s) ** 2 for e, s in zip(x[row.vec_id], sums))
        assert row.deviation == (deviation if deviation < 2 ** 63 else None) and row.identity_error < 1e-4
    assert whitening.whiten(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0
