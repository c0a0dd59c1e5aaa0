"""From raw documents to tokens: the stages that prepare a training corpus, in order.

Each stage takes (spark, documents, tables_dir) and returns the documents it
keeps with their columns as they were; the last one adds the tokens.  Stage
results are written as Parquet, so a stage never repeats the work of the one
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm import exact_dedup, language_id, mixing, near_dedup, tokens
from velomart.llm.queries import default_ranks_file
from velomart.llm.storage import limit_batches, open_table, store


def identify_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language."""
    return language_id.keep_identified(documents)


def drop_exact_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.sample_documents(documents, default_ranks_file())


def encode_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their tokens.

    `token_ids` are packed little-endian 32-bit numbers, `token_count` is how many
    there are, and `text_restored` says whether they decode to the same text.
    """
    limit_batches(spark)
    encoded = documents.select("*", tokens.encode_checked(F.col("text"), default_ranks_file()).alias("encoded"))
    return encoded.select(*documents.columns, F.col("encoded.tokens").alias("token_ids"),
                          (F.octet_length("encoded.tokens") / 4).cast("long").alias("token_count"),
                          F.col("encoded.restored").alias("text_restored"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    documents = open_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = store(stage(spark, documents, tables_dir), name)
    return documents
