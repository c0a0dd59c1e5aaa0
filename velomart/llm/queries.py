"""The operators of this package over the stored text tables.

Each function takes the session and the folder of the tables and covers every
row of its table and every text from end to end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm import (exact_dedup, filter_audit, hnsw, language_id, line_dedup, mixing, near_dedup, secret_scan, sharding, tokens,
                          url_filter, warc, whitening)
from velomart.llm.storage import open_table


def default_ranks_file() -> str:
    """The 50k byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.find_groups(open_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back through the capture index."""
    return (warc.archive_round_trip(open_table(spark, tables_dir, "pages"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def token_digests(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number of tokens per document, with digests of the token numbers and of the text decoded from them."""
    ranks_file = ranks_file or default_ranks_file()
    encoded = open_table(spark, tables_dir, "documents").select("doc_id", tokens.encode(F.col("text"), ranks_file).alias("tokens"))
    return (encoded.withColumn("decoded", tokens.decode(F.col("tokens"), ranks_file))
            .select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                    F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that decided."""
    return url_filter.judge(open_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector number, among all vectors."""
    return hnsw.nearest(open_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's text without the lines that are common on its host."""
    return line_dedup.drop_boilerplate(open_table(spark, tables_dir, "pages"))


def sampling_plan(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Each document's chance to be sampled under the target mix, and whether it is."""
    return mixing.mix_documents(open_table(spark, tables_dir, "documents"), ranks_file or default_ranks_file())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and its probability for every document."""
    return language_id.identify(open_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and its probability for every page, from its visible text, markup and address."""
    return language_id.identify_pages(open_table(spark, tables_dir, "pages"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    documents = open_table(spark, tables_dir, "documents")
    return exact_dedup.find_copies(documents, exact_dedup.build_index(documents))


def document_secrets(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Counts of each known form of secret per document, and where all findings lie."""
    found = secret_scan.scan(open_table(spark, tables_dir, "documents"), ranks_file or default_ranks_file())
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(secret_scan.joined(base), 256).alias("base_sha256"),
                        secret_scan.joined(F.col("findings")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its place there, shards being nearly equal in bytes.

    `law` names what the shards have in common.  `grown_shard` would be a
    document's place after adding a shard; cuts by bytes move then, so it is null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = sharding.assign_shards(open_table(spark, tables_dir, "documents"), shards, text_crc32=checksum)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order of applying them."""
    return filter_audit.audit(open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "labels"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector along the four directions in which vectors vary most, scaled to equal variance."""
    return whitening.whiten(open_table(spark, tables_dir, "embeddings"))
