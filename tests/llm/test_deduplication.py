"""Exact and near duplicates against brute force over small tables."""

import hashlib
import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomart.llm import exact_dedup, near_dedup
from velomart.llm.components import smallest_reachable
from velomart.llm.storage import ROW, number_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts, **extra):
    df = spark.createDataFrame([(n, text, None, None, None) for n, text in enumerate(texts)], SCHEMA)
    return df.withColumns({name: F.lit(value) for name, value in extra.items()})


TEXTS = ["Same text", "same TEXT", "same text ", None, "", "ÉCOLE", "école", "École", "x " * 60_000, "X " * 60_000, " ", "k", "\u212a"]


def test_exact_copies_match_brute_force(spark):
    df = documents(spark, TEXTS, hash=1, slot="x")
    found = {r.doc_id: r for r in exact_dedup.find_copies(df, exact_dedup.build_index(df)).collect()}
    normal = [(text or "").translate(LOWER) for text in TEXTS]
    assert len(found) == len(TEXTS)
    for n, text in enumerate(normal):
        equal = [m for m, other in enumerate(normal) if other == text]
        row = found[n]
        assert (row.keep_id, row.group_size, row.kept) == (max(equal), len(equal), n == max(equal))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_overfull_buckets_split(spark):
    texts = [f"text {n}" for n in range(300)]
    index = exact_dedup.build_index(documents(spark, texts), bucket_rows=20)
    sizes = [r["count"] for r in index.entries.groupBy("bucket").count().collect()]
    assert sum(sizes) == 300 and max(sizes) <= 20 and len(sizes) >= 15
    assert exact_dedup.find_copies(documents(spark, texts), index).where("kept").count() == 300


def test_dropping_copies_keeps_columns_and_handles_empty_tables(spark):
    df = documents(spark, TEXTS, kept="mine")
    left = exact_dedup.drop_copies(df)
    assert left.columns == df.columns and {r.doc_id for r in left.collect()} == {1, 2, 4, 6, 7, 9, 10, 11, 12}
    assert exact_dedup.drop_copies(df.limit(0)).count() == 0
    assert near_dedup.drop_near_copies(df.limit(0)).count() == 0


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    other = "quite another text of some more words than the first one has"
    rows = [(1, "alpha"), (1, "alpha"), (1, other), (2, "ALPHA"), (None, "alpha"), (None, "nameless words"), (None, "nameless words")]
    df = spark.createDataFrame([(n, text, None, None, None) for n, text in rows], SCHEMA)
    exact = [(2, "ALPHA"), (1, other), (None, "nameless words")]
    near = [(1, "alpha"), (1, other), (None, "nameless words")]
    for drop, expected in ((exact_dedup.drop_copies, exact), (near_dedup.drop_near_copies, near)):
        assert sorted(((r.doc_id, r.text) for r in drop(df).collect()), key=str) == sorted(expected, key=str)


def test_rows_of_files_are_told_apart_without_storing_them(spark, tmp_path):
    df = documents(spark, ["a", "b", "a"] * 50, __row="mine").withColumn("doc_id", F.lit(None).cast("long"))
    df.repartition(4).write.parquet(str(tmp_path / "documents"))
    stored = spark.read.parquet(str(tmp_path / "documents"))
    numbered = number_rows(stored)
    assert numbered.select(ROW).distinct().count() == 150 and isinstance(numbered.schema[ROW].dataType, StructType)
    assert not isinstance(number_rows(stored.union(stored)).schema[ROW].dataType, StructType)
    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        assert sorted((r.text, r["__row"]) for r in drop(stored).collect()) == [("a", "mine"), ("b", "mine")]


def plain_simhash(text, size=4):
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part_bytes", [1 << 20, 50])
def test_fingerprints_match_the_definition(part_bytes, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_BYTES", part_bytes)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "B", "été", "word", "\u00a0x"]) for _ in range(n)) for n in (0, 1, 3, 4, 5, 300, 2000)]
    for text in [*texts, None, " \t\n", "a\tb\x0bc\nd  e"]:
        assert near_dedup.simhash(None if text is None else text.encode()) % 2 ** 64 == plain_simhash(text)


def test_four_shared_positions_always_hold_a_triple():
    assert len(near_dedup.POSITION_TRIPLES) == 20
    for shared in combinations(range(8), 4):
        assert any(set(triple) <= set(shared) for triple in near_dedup.POSITION_TRIPLES)


def reachable(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_linked_fingerprints_match_brute_force(spark):
    rng = random.Random(5)
    values = {0, 1, -1}
    for _ in range(12):  # chains of small steps, and strangers
        value = rng.getrandbits(64)
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
        values.add(rng.getrandbits(62))
    values = sorted(values)
    edges = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2 ** 64).bit_count() <= 4]
    expected = reachable(values, edges)
    found = {r.value: r.root for r in near_dedup.link_fingerprints(spark.createDataFrame([(v,) for v in values], "value long")).collect()}
    groups = lambda roots: {frozenset(v for v in values if roots[v] == root) for root in roots.values()}
    assert groups(found) == groups(expected) and len(edges) > 60


def test_near_copies_of_documents(spark):
    rng = random.Random(2)
    base = [rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(600)]
    near = base[:300] + ["changed"] + base[301:]
    texts = [None, " ".join(rng.choice("klmnop") * rng.randint(1, 5) for _ in range(500)), " ".join(base), " ".join(near).upper(), " ".join(base), " "]
    fingerprints = [plain_simhash(text) for text in texts]
    expected = reachable(range(6), [(a, b) for a, b in combinations(range(6), 2) if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4])
    rows = near_dedup.find_groups(documents(spark, texts, value=3, root="x")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {n: (f"{fingerprints[n]:016x}", expected[n]) for n in range(6)}
    assert expected[4] == 2 and expected[5] == 0


def test_components_of_long_paths(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, 101), (7, 7), (3, 2)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {101: 100}
