"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index.

A fingerprint has 64 bits, read as eight bytes.  Two fingerprints that differ in
at most four bits have at least four bytes in common at the same positions.  The
index lists fingerprints under three bytes at a time: 20 choices of three
positions are enough for any four shared ones to hold a choice, and three bytes
keep the lists short.  A pair met in a list is kept if its tally of shared
positional bytes reaches the guaranteed minimum, and then if its distance fits.

Documents with equal fingerprints are one node from the start.  Every list first
links its members to its smallest one; only members still in different groups
are then compared with each other, so a large group of near copies does not
yield all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from velomart.llm.components import smallest_reachable
from velomart.llm.storage import ROW, number_rows, store

#: Bytes of text split into words at a time; bounds the memory that a very long document takes.
PART_BYTES = 1 << 20

#: Byte positions in three groups; see `POSITION_TRIPLES`.
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))

#: Any four of the eight byte positions contain one of these triples: of four
#: positions in three groups, three share a group, or two share one and a third
#: lies in the group before or after it.
POSITION_TRIPLES = [
    *(t for g in _GROUPS for t in combinations(g, 3)),
    *((*pair, one) for i, g in enumerate(_GROUPS) for pair in combinations(g, 2) for one in _GROUPS[(i + 1) % 3]),
]


def _word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of `text`, some at a time, never cutting a word."""
    start = 0
    while start < len(text):
        end = start + PART_BYTES
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield text[start:end].split()
        start = end


def _hash_shingles(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 values (seed 42) of all runs of `size` words joined by blanks."""
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], dtype="<u8")


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255  # sums of up to 255 bits fit in a byte, which is much faster
    sums = np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return sums + np.add.reduce(bits[whole:], axis=0, dtype=np.uint8)


def simhash(text: bytes | None, shingle_words: int = 4) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    counts, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_parts((text or b"").lower()):
        words = tail + words
        if len(words) >= shingle_words:
            hashes = _hash_shingles(words, shingle_words)
            counts, total = counts + _count_bits(hashes), total + len(hashes)
            words = words[len(words) - shingle_words + 1:]
        tail = words
    if not total and tail:
        counts, total = _count_bits(_hash_shingles(tail, len(tail))), 1
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of whole texts: a bit is set if over half of the shingle hashes have it.

    A-Z count as a-z, words are what white space separates, and repeated
    shingles count each time.  A text of fewer words is one shingle; null, empty
    and blank texts get 0.
    """
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _byte(value: Column | str, position: int) -> Column:
    return F.shiftright(value, 8 * position).bitwiseAND(F.lit(0xFF))


def _index_keys(value: str) -> Column:
    """The lists that a fingerprint stands in: the number of the triple above its three bytes."""
    return F.array(*(
        (F.lit(n << 24) + _byte(value, a) * (1 << 16) + _byte(value, b) * (1 << 8) + _byte(value, c)).cast("int")
        for n, (a, b, c) in enumerate(POSITION_TRIPLES)))


def _near(a: str, b: str, max_distance: int) -> Column:
    """Whether a pair shares enough positional bytes and, if so, differs in few enough bits."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    shared = sum((F.when(_byte(differing, p) == 0, 1).otherwise(0) for p in range(8)), F.lit(0))
    return (shared >= 8 - max_distance) & (F.bit_count(differing) <= max_distance)


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """`value` and `root` for every row of distinct fingerprints.

    Values that are linked, directly or through others, share one root; a value
    without links is its own.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the index guarantees matches for distances from 0 to 4")
    lists = store(fingerprints.select("value", F.explode(_index_keys("value")).alias("key")), "fingerprint-index")
    shared = store(lists.groupBy("key").agg(F.min("value").alias("first"), F.count(F.lit(1)).alias("members"))
                   .where("members > 1").drop("members").join(lists, "key"), "shared-lists")
    roots = store(smallest_reachable(
        shared.where(_near("value", "first", max_distance)).select(F.col("value").alias("a"), F.col("first").alias("b"))), "roots")

    grouped = (shared.join(roots.withColumnRenamed("node", "value"), "value", "left")
               .select("key", "value", F.coalesce("root", "value").alias("root")))
    grouped = store(grouped, "grouped-lists")
    mixed = (grouped.groupBy("key").agg(F.min("root").alias("main"), F.max("root").alias("last"))
             .where("main < last").drop("last"))
    members = grouped.join(mixed, "key")
    # Of two members in different groups, at least one is outside the list's main group.
    pairs = (members.where("root <> main").drop("main").alias("x")
             .join(members.select("key", F.col("value").alias("value2"), F.col("root").alias("root2")).alias("y"),
                   (F.col("x.key") == F.col("y.key")) & (F.col("root") != F.col("root2")) & _near("value", "value2", max_distance)))
    joined = smallest_reachable(pairs.select(F.col("root").alias("a"), F.col("root2").alias("b")))
    joined = store(joined.select(F.col("node").alias("root"), F.col("root").alias("top")), "joined-roots")
    return (fingerprints.select("value").join(roots.withColumnRenamed("node", "value"), "value", "left")
            .select("value", F.coalesce("root", "value").alias("root")).join(joined, "root", "left")
            .select("value", F.coalesce("top", "root").alias("root")))


def find_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    `component_id` is the smallest doc_id that a document reaches over links of
    at most `max_distance` differing bits, itself included.  Documents without
    words have fingerprint 0 and are linked like any other.
    """
    prints = store(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("value")), "fingerprints")
    nodes = store(prints.groupBy("value").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    rooted = store(nodes.join(link_fingerprints(nodes, max_distance), "value"), "rooted-fingerprints")
    components = (rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
                  .select("value", "component_id"))
    return (prints.join(components, "value")
            .select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents with one row of each group left, that of the smallest doc_id.

    Of rows that repeat this doc_id one stays; rows without a doc_id stay only in
    groups that have no other.
    """
    numbered = number_rows(documents)
    ranked = numbered.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW).alias("doc_id"), "text")
    copies = find_groups(ranked, shingle_words, max_distance).where("doc_id <> component_id").select(f"doc_id.{ROW}")
    return numbered.join(store(copies, "near-copies"), ROW, "left_anti").select(*documents.columns)
