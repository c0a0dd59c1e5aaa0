"""Exact duplicates through an extendible-hash index of distinct texts.

Texts are equal when they are identical after lower-casing A-Z; null counts as
empty.  The directory is grown first, from hash values alone.  It starts as one
bucket over all of them and doubles while a bucket is overfull: such a bucket
splits in two by the next leading bit of the hash.  Every text is then sent
through the directory to its bucket, where texts with equal hash values are
chained: their bytes are compared, and each different text becomes one entry.
Look-ups take the same way.  The entries are stored bucket by bucket, sorted by
hash value, so that a look-up of a few texts reads only the files whose range
holds them.

Copies collapse in the tasks that read them, before any shuffle, so a text that
makes up a third of all rows costs one row per task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.storage import ROW, number_rows, store
from velomart.llm.texts import ascii_lower

#: Doublings allowed beyond those that evenly spread hash values need.
SPARE_DEPTH = 4


def directory_depth(entries: int, bucket_rows: int) -> int:
    """Leading bits of a hash value that the directory may tell apart, from 1 to 30."""
    return min(max(math.ceil(math.log2(max(entries, 1) / bucket_rows)), 0) + SPARE_DEPTH, 30)


def grow_directory(entries: DataFrame, bucket_rows: int, max_depth: int) -> DataFrame:
    """Slots of the directory and the bucket each points to: slot, bucket, depth.

    A slot is the number that a hash value's first `max_depth` bits make.  A
    bucket is named by its first slot; `depth` is how many leading bits its hash
    values share.  A bucket of more than `bucket_rows` entries splits until
    `max_depth` bits are used up, and may stay larger after that.
    """
    levels = (entries.groupBy("slot").agg(F.count(F.lit(1)).alias("entries"))
              .select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
              .withColumn("prefix", F.expr(f"shiftright(slot, {max_depth} - depth)")))
    fitting = (levels.groupBy("depth", "prefix").agg(F.sum("entries").alias("entries"))
               .where((F.col("entries") <= bucket_rows) | (F.col("depth") == max_depth)))
    return (levels.select("slot", "depth", "prefix").join(fitting.drop("entries"), ["depth", "prefix"])
            .groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("leaf"))
            .select("slot", F.expr(f"shiftleft(leaf.prefix, {max_depth} - leaf.depth)").alias("bucket"),
                    F.col("leaf.depth").alias("depth")))


def hashed(documents: DataFrame, *keys: str) -> DataFrame:
    """The given columns with each document's normalised text and the hash value that places it in the index."""
    return (documents.select(*keys, ascii_lower(F.col("text")).alias("content"))
            .withColumn("hash", F.xxhash64("content")))


class TextIndex(NamedTuple):
    """Stored entries of all distinct texts, and the directory that leads to their buckets.

    An entry has the columns bucket, hash, text_sha256, keep_id and group_size.
    `depth` is how many leading bits of a hash value choose its slot.
    """
    entries: DataFrame
    directory: DataFrame
    depth: int

    def find_bucket(self, rows: DataFrame) -> DataFrame:
        """`rows` with the bucket of their hash value.

        The directory has a slot for every 60,000 texts or so with buckets of a
        million, which makes it small enough for every task.
        """
        return rows.withColumn("slot", slot_of(self.depth)).join(F.broadcast(self.directory.select("slot", "bucket")), "slot").drop("slot")


def slot_of(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth).cast("int")


def build_index(documents: DataFrame, bucket_rows: int = 1_000_000, key: str = "doc_id") -> TextIndex:
    """The index of all distinct texts; keep_id is the `key` of a row with the largest doc_id of a text.

    An empty table gives an empty index.
    """
    texts = hashed(documents, *{"doc_id", key})
    hashes = store(texts.select("hash").distinct(), "hash-values")
    depth = directory_depth(hashes.count(), bucket_rows)
    index = TextIndex(hashes, store(grow_directory(hashes.withColumn("slot", slot_of(depth)), bucket_rows, depth), "directory"), depth)
    entries = (index.find_bucket(texts).groupBy("bucket", "hash", "content")
               .agg(F.coalesce(F.max_by(key, "doc_id"), F.max(key)).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("bucket", "hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Stored before it is put in order, as finding the ranges would otherwise compare all texts twice.
    return index._replace(entries=store(store(entries, "distinct-texts").repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash"), "text-index"))


def find_copies(documents: DataFrame, index: TextIndex, key: str = "doc_id") -> DataFrame:
    """One row per document: its `key` column, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id is kept.  Rows that repeat a
    `key` together with its text are all kept or all dropped.
    """
    probes = index.find_bucket(hashed(documents, key).select(key, "hash", F.sha2("content", 256).alias("text_sha256")))
    return (probes.join(index.entries, ["bucket", "hash", "text_sha256"])
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row of each text left, one of the largest doc_id."""
    numbered = number_rows(documents)
    copies = find_copies(numbered, build_index(numbered, key=ROW), ROW).where(~F.col("kept")).select(ROW)
    return numbered.join(store(copies, "exact-copies"), ROW, "left_anti").select(*documents.columns)
