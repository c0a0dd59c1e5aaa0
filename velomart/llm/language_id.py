"""Language identification that weighs a text against what its address and site suggest.

Four kinds of evidence are fused by Bayes' rule: how likely the text's letter
sequences are in each language, the language that its markup declares, the
country suffix of its host, and how common each language is on that host.  The
last is estimated from all documents by grouped aggregation and smoothed in
steps: a host with few documents leans on its domain, and a domain on the whole
corpus.

Letter statistics are fitted on about `SAMPLE_DOCUMENTS` documents per declared
language, drawn by hash value of doc_id, or of the text where there is none; all
else covers every document.  A further class, "other", expects all sequences
equally and wins where no known language fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from velomart.llm.line_dedup import text_lines
from velomart.llm.storage import ROW, number_rows, store
from velomart.llm.texts import url_host

LANGUAGES = ("en", "de", "fr", "es")
CLASSES = (*LANGUAGES, "other")
#: Labelled documents per language on which letter statistics are fitted.
SAMPLE_DOCUMENTS = 500

#: Languages that country suffixes speak for.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en"}

#: How often markup declares the true language, and how often a country suffix agrees with it.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.8
#: Neighbouring letter sequences overlap, so each counts for part of an independent one.
TEXT_WEIGHT = 0.3
#: Documents that the next wider level counts for in a host's and a domain's prior.
PRIOR_DOCUMENTS = 20.0

#: Hashed sequences of three bytes.
BUCKETS = 1 << 16
#: Bytes that are scored at a time; bounds the memory that a very long text takes.
PART_BYTES = 1 << 20


def sequences(text: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of all runs of three bytes in the lower-cased text, some at a time."""
    for start in range(0, len(text), PART_BYTES):
        letters = np.frombuffer(text[start:start + PART_BYTES + 2].lower(), dtype=np.uint8).astype(np.uint32)
        if len(letters) > 2:
            yield (letters[:-2] * 40503 + letters[1:-1] * 10007 + letters[2:] * 257) & (BUCKETS - 1)


def count_sequences(texts: Iterator[bytes]) -> np.ndarray:
    counts = np.zeros(BUCKETS)
    for text in texts:
        for part in sequences(text or b""):
            counts += np.bincount(part, minlength=BUCKETS)
    return counts


def fit_letters(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Log-likelihood of each sequence per class, fitted on a bounded sample of labelled documents."""
    labelled = documents.where(F.col("lang").isin(*LANGUAGES))
    shares = {row["lang"]: sample_documents / row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(value)) for lang, value in shares.items()), F.lit(0.0))
    number = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sample = labelled.where(F.shiftrightunsigned(number, 11) / F.lit(2.0 ** 53) < share)

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], count_sequences(rows["text"]).tobytes())], columns=["lang", "counts"])

    fitted = {row["lang"]: np.frombuffer(row["counts"]) for row in
              sample.select("lang", F.col("text").cast("binary").alias("text")).groupBy("lang")
              .applyInPandas(count, "lang string, counts binary").collect()}
    table = np.full((BUCKETS, len(CLASSES)), -np.log(BUCKETS), dtype=np.float32)
    for place, language in enumerate(LANGUAGES):
        counts = fitted.get(language)
        # A language without samples can only win by the other evidence, never by its text.
        table[:, place] = np.log((counts + 0.1) / (counts.sum() + 0.1 * BUCKETS)) if counts is not None else -np.log(BUCKETS) - 1
    return table


def text_evidence(text: Column, letters: np.ndarray) -> Column:
    """Log-likelihood of the whole text per class; 0 for texts of under three bytes."""
    @pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([sum((letters[part].sum(axis=0, dtype=np.float64) for part in sequences(text or b"")), np.zeros(len(CLASSES)))
                          for text in texts])

    return of(text.cast("binary"))


def _softmax(scores: Column) -> Column:
    powers = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    return F.transform(powers, lambda power: power / F.aggregate(powers, F.lit(0.0), lambda total, value: total + value))


def _agreement(language: Column, right: float) -> Column:
    """Log-likelihood per class of a hint that names `language`; no evidence if it names none that is known."""
    wrong = (1 - right) / (len(CLASSES) - 1)
    return F.array(*(F.when(language.isin(*LANGUAGES), F.when(language == name, F.log(F.lit(right))).otherwise(F.log(F.lit(wrong))))
                     .otherwise(0.0) for name in CLASSES))


def _summed(*parts: Column) -> Column:
    return F.array(*(sum((part[n] for part in parts[1:]), parts[0][n]) for n in range(len(CLASSES))))


def smoothed_priors(evidence: DataFrame) -> DataFrame:
    """Per host the share of each class, from the texts of the host, its domain and the corpus."""
    sums = lambda name: [F.sum(F.col(name)[n]).alias(f"{name}{n}") for n in range(len(CLASSES))]
    gather = lambda name: F.array(*(F.col(f"{name}{n}") for n in range(len(CLASSES))))
    smooth = lambda seen, wider: F.zip_with(seen, wider, lambda own, share: (own + share * PRIOR_DOCUMENTS) / (
        F.aggregate(seen, F.lit(PRIOR_DOCUMENTS), lambda total, value: total + value)))
    hosts = store(evidence.withColumn("host_seen", _softmax(F.transform("text_score", lambda score: score * TEXT_WEIGHT)))
                  .groupBy("host").agg(*sums("host_seen")).select("host", gather("host_seen").alias("host_seen"))
                  .withColumn("domain_seen", F.col("host_seen"))
                  .withColumn("domain", F.substring_index("host", ".", -2)), "host-languages")
    totals = hosts.agg(*sums("host_seen")).first()
    seen = [totals[n] or 0.0 for n in range(len(CLASSES))]
    corpus = F.array(*(F.lit((count + 1) / (sum(seen) + len(CLASSES))) for count in seen))
    domains = hosts.groupBy("domain").agg(*sums("domain_seen")).select("domain", smooth(gather("domain_seen"), corpus).alias("domain_share"))
    return hosts.join(domains, "domain").select("host", smooth(F.col("host_seen"), F.col("domain_share")).alias("prior"))


def identify(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, least_probability: float = 0.5,
             key: str = "doc_id") -> DataFrame:
    """One row per document: its `key` column, declared, language, probability and accepted.

    `source` is the host.  A document is accepted if its language is known and
    has at least `least_probability`.  Null, empty and blank texts give no
    evidence; their language is null and they are rejected.  Equal probabilities
    go to the language listed first.
    """
    letters = fit_letters(documents, sample_documents)
    evidence = store(documents.select(
        key, F.col("lang").alias("declared"), F.coalesce("source", F.lit("")).alias("host"),
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_text"), text_evidence(F.col("text"), letters).alias("text_score")), "language-evidence")
    suffix = F.coalesce(*(F.when(F.substring_index("host", ".", -1) == end, F.lit(name)) for end, name in SUFFIXES.items()))
    scores = _summed(F.transform("text_score", lambda score: score * TEXT_WEIGHT), _agreement(F.lower("declared"), DECLARED_RIGHT),
                     _agreement(F.when(F.contains("host", F.lit(".")), suffix), SUFFIX_RIGHT), F.transform("prior", lambda share: F.log(share)))
    best = F.array_max("posterior")
    name = F.element_at(F.array(*map(F.lit, CLASSES)), F.array_position("posterior", best).cast("int"))
    return (evidence.join(smoothed_priors(evidence), "host").withColumn("scores", scores).withColumn("posterior", _softmax(F.col("scores")))
            .select(key, "declared", F.when(F.col("has_text"), name).alias("language"), best.alias("probability"),
                    (F.col("has_text") & (name != "other") & (best >= least_probability)).alias("accepted")))


def identify_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, declared, language, probability and accepted, by the rules of `identify`.

    The text is what a page shows, the declared language that of its ``html``
    tag, without a region, and the host that of its address.
    """
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    readable = pages.select(F.col("page_id").alias("doc_id"), F.array_join(text_lines(F.col("html")), "\n").alias("text"),
                            F.nullif(declared, F.lit("")).alias("lang"), url_host(F.col("url")).alias("source"))
    return identify(store(readable, "readable-pages")).withColumnRenamed("doc_id", "page_id")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is identified, with their columns as they were."""
    numbered = number_rows(documents)
    # Stored before the filter, which would otherwise compute all scores a second time, and after it, so that
    # the join knows how few rows there are and need not shuffle the texts.
    judged = store(identify(numbered, key=ROW).select(ROW, "accepted"), "judged-languages")
    rejected = store(judged.where(~F.col("accepted")).select(ROW), "no-language")
    return numbered.join(rejected, ROW, "left_anti").select(*documents.columns)
