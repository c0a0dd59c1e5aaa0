"""Nearest neighbours against brute force, source mixing against its targets, languages on held-out texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velomart.llm import hnsw, language_id, mixing


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_neighbours_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(n, v.tolist(), 1) for n, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [], 1), (1020, [0.0] * 16, 1), (1030, [float("nan")] * 16, 1), (1040, [None] + [1.0] * 15, 1), (1050, [1.0, 2.0], 1), (1060, [float("inf")] * 16, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    monkeypatch.setattr(hnsw, "SHARD_VECTORS", 250)
    found = {}
    for r in hnsw.nearest(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    assert set(found) == set(range(0, 900, 10))
    for query, neighbours in found.items():
        gaps = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        best = sorted((gap, n) for n, gap in enumerate(gaps) if n != query)[:10]
        assert neighbours == sorted(neighbours, key=lambda x: (x[1], x[0])) and len(neighbours) == 10
        assert all(score == pytest.approx(gaps[n], abs=1e-12) for n, score in neighbours)
        hits, total = hits + len({n for _, n in best} & {n for n, _ in neighbours}), total + 10
    assert hits / total >= 0.9
    assert [n for n, _ in found[200]] == list(range(100, 110))


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.rank) for r in hnsw.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [(2, 1), (1, 2)]
    assert hnsw.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TOPIC_SHARES = {"licensing": 0.05, "contact": 0.05, "computing": 0.05}


def test_mixing_reaches_its_targets(spark, ranks_file):
    rng = random.Random(6)
    languages = ["en"] * 6 + ["de", "fr", "es", None]
    rows = [(n, "word " * rng.randint(5, 40) + rng.choice(["", "", "", "Copyright x", "https://x.example"]), rng.choice(languages),
             rng.choice(["large"] * 5 + ["small", "other", None]), None) for n in range(6000)]
    df = spark.createDataFrame(rows, DOCUMENTS).withColumn("topic", F.lit("mine"))
    mixed = mixing.mix_documents(df, ranks_file).cache()
    assert mixed.count() == 6000
    total = mixed.agg(F.sum("tokens")).first()[0]
    expected = {r.language: r.t for r in mixed.groupBy("language").agg(F.sum(F.col("tokens") * F.col("chance")).alias("t")).collect()}
    assert sum(expected.values()) / total == pytest.approx(0.7, abs=0.01)
    sampled = mixed.where("sampled").agg(F.sum("tokens")).first()[0]
    assert sampled / total == pytest.approx(0.7, abs=0.03)
    kept = mixing.sample_documents(df, ranks_file)
    assert kept.columns == df.columns and kept.count() == mixed.where("sampled").count()


def test_documents_without_an_id_are_drawn_one_by_one(spark, ranks_file):
    df = spark.createDataFrame([(None, f"text number {n}", "en", "one", None) for n in range(300)], DOCUMENTS)
    assert 150 < mixing.sample_documents(df, ranks_file).count() < 270


def test_topics_are_learned_within_languages(spark, ranks_file):
    rng = random.Random(5)
    words = {("en", 0): "river boat water bridge shore", ("en", 1): "engine wheel brake gear fuel",
             ("de", 0): "Wald Baum Blatt Moos Pilz", ("de", 1): "Brot Salz Mehl Teig Ofen"}
    common = {"en": "the of and to in".split(), "de": "der die und in zu".split()}
    kinds = [("en", 0)] * 3 + [("en", 1)] * 3 + [("de", 0), ("de", 1)]
    text = lambda kind: " ".join(rng.choices(words[kind].split() + common[kind[0]], k=80))
    rows = [(n, text(kinds[n % 8]), kinds[n % 8][0], "one", None) for n in range(800)] + [(800, None, None, None, None), (801, "", "en", "one", None)]
    topics = {r.doc_id: r.topic for r in mixing.describe(spark.createDataFrame(rows, DOCUMENTS), ranks_file).collect()}
    assert len(topics) == 802 and topics[800] == topics[801] == "1+"
    for language in ("en", "de"):
        of_kind = [Counter(topics[n] for n in range(800) if kinds[n % 8] == (language, kind)).most_common(1)[0] for kind in (0, 1)]
        assert of_kind[0][0] != of_kind[1][0]
        assert sum(size for _, size in of_kind) >= 0.95 * sum(kinds[n % 8][0] == language for n in range(800))
    assert mixing.sample_documents(spark.createDataFrame(rows[:1], DOCUMENTS), ranks_file).count() <= 1
    assert mixing.sample_documents(spark.createDataFrame([], DOCUMENTS), ranks_file).count() == 0


def test_contradicting_targets_are_reported(spark):
    rows = [("a", "de", "licensing", 1.0), ("a", "en", "other", 9.0)]  # licences would have to be both 5 % and over 17 %
    df = spark.createDataFrame(rows, "source string, language string, topic string, tokens double")
    with pytest.warns(UserWarning, match="contradict"):
        mixing.rake(df, TOPIC_SHARES, most_rounds=20)


def test_raked_weights_hold_all_three_marginals(spark):
    rows = [(s + t + l, s, l, t, float(n)) for s, l, t, n in [("a", "en", "other", 50), ("a", "de", "other", 9), ("b", "en", "licensing", 4), ("b", "de", "other", 7), ("b", "en", "other", 2), ("a", "de", "licensing", 3)]]
    mix = mixing.rake(df := spark.createDataFrame(rows, "doc_id string, source string, language string, topic string, tokens double").withColumn("seed", F.hash("doc_id")), TOPIC_SHARES)
    factors = {r.source: r.factor for r in mix.sources.collect()}
    weight = lambda r: r[4] * factors[r[1]] * mix.languages[r[2]] * mix.topics[r[3]]
    share = lambda place, value: sum(weight(r) for r in rows if r[place] == value)
    assert share(2, "en") == pytest.approx(0.5 / 0.67, rel=1e-3) and share(3, "licensing") == pytest.approx(0.05 / 0.9, rel=1e-3)
    assert share(1, "a") == pytest.approx(62 ** 0.7 / (62 ** 0.7 + 13 ** 0.7), rel=1e-3)
    assert mixing.sampling(df.limit(0), mixing.rake(df.limit(0), TOPIC_SHARES)).count() == 0


# Sentences made up for the tests.
SENTENCES = {
    "en": "the weather was fine and we walked along the river with our friends until the evening came over the hills",
    "de": "das Wetter war schön und wir gingen mit unseren Freunden am Fluss entlang bis der Abend über die Hügel kam",
    "fr": "le temps était beau et nous avons marché le long de la rivière avec nos amis jusqu'au soir sur les collines",
    "es": "el tiempo era bueno y caminamos a lo largo del río con nuestros amigos hasta que llegó la tarde sobre las colinas",
}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    text = lambda lang, words: " ".join(rng.choices(SENTENCES[lang].split(), k=words))
    rows = [(n, text(lang := list(SENTENCES)[n % 4], 60), lang, f"www.{lang}.example", None) for n in range(200)]
    held_out = [(1000 + n, text(list(SENTENCES)[n % 4], 12), None, "mixed.example", None) for n in range(100)]
    odd = [(2000, None, "en", None, None), (2001, "", "en", "www.en.example", None), (2002, "щ" * 4000, None, None, None), (2003, "ok", "fr", "www.fr.example", None), (2004, " \n", None, "", None)]
    df = spark.createDataFrame(rows + held_out + odd, DOCUMENTS).withColumn("host", F.lit("mine"))
    found = {r.doc_id: r for r in language_id.identify(df, sample_documents=40).collect()}
    assert len(found) == 305
    assert np.mean([found[1000 + n].language == list(SENTENCES)[n % 4] for n in range(100)]) >= 0.95
    assert [found[n].accepted for n in range(2000, 2005)] == [False, False, False, True, False]
    assert found[2003].language == "fr" and found[2000].language is None
    assert language_id.keep_identified(df).columns == df.columns
    assert language_id.identify(df.limit(0)).count() == 0
    repeated = spark.createDataFrame([(0, "", "en", "www.en.example", None), (None, "", "en", None, None), (None, text("en", 60), "en", "www.en.example", None)], DOCUMENTS)
    kept = language_id.keep_identified(spark.createDataFrame(rows, DOCUMENTS).unionByName(repeated)).collect()
    assert len(kept) == 201 and all(r.text for r in kept)
    nameless = spark.createDataFrame([(None, *row[1:]) for row in rows], DOCUMENTS)
    assert language_id.keep_identified(nameless).count() == 200


def test_languages_of_pages(spark):
    rng = random.Random(9)
    langs = list(SENTENCES)
    text = lambda lang, words: " ".join(rng.choices(SENTENCES[lang].split(), k=words))
    page = lambda n, lang, attribute, words: (n, f"https://www.{lang}-{n % 3}.example/{n}", f"<!doctype html><html {attribute}><script>var the = 'the the'</script><p>{text(lang, words)}</p></html>")
    pages = [page(n, langs[n % 4], f'class="x" lang="{langs[n % 4].upper()}-XX"', 60) for n in range(200)]
    held_out = [page(1000 + n, langs[n % 4], "", 12) for n in range(80)]
    odd = [(2000, None, None), (2001, "http://a.de/", "<html lang='de'></html>")]
    found = {r.page_id: r for r in language_id.identify_pages(spark.createDataFrame(pages + held_out + odd, "page_id long, url string, html string")).collect()}
    assert len(found) == 282 and {found[n].declared for n in range(200)} == set(langs) and found[1000].declared is None
    assert np.mean([found[1000 + n].language == langs[n % 4] for n in range(80)]) >= 0.95
    assert not found[2000].accepted and found[2001].language is None
