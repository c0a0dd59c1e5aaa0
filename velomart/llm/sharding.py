"""Contiguous shards of nearly equal bytes, cut from one running sum over all documents.

The documents are put in order of doc_id.  Each partition of that order is summed
on its own; the totals, one row per partition, give every partition the bytes and
rows that lie before it.  With them a document knows its place in the running sum
of all bytes, and so its shard: the sum is cut into equal parts, and a document
belongs to the part that holds its middle.  A shard therefore differs from its
target by at most half of the document at either end.

Only numbers travel between tasks; texts are read once to measure them, and move
only when shards are written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.llm.storage import ROW, number_rows, store

#: Bytes that a document takes beside its text: its number.
DOCUMENT_BYTES = 8


def running_sums(rows: DataFrame) -> DataFrame:
    """Stored rows in order with `position`, `end` and `total`: rows before, and bytes up to and including each, and all bytes.

    `rows` holds doc_id, size and a row number that breaks ties; rows without a
    doc_id come first.  Ranges are chosen over both columns, so one doc_id may
    fill any number of partitions.
    """
    ordered = store(rows.repartitionByRange("doc_id", ROW).sortWithinPartitions("doc_id", ROW)
                    .withColumn("place", F.monotonically_increasing_id()), "ordered-sizes")
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy("place")
    return (ordered.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("position", F.row_number().over(within) - 1).join(F.broadcast(before), "part")
            .withColumns({"end": F.col("end") + F.col("bytes_before"), "position": F.col("position") + F.col("rows_before")})
            .drop("place", "part", "bytes_before", "rows_before"))


def assign_shards(documents: DataFrame, shards: int, **carried: Column) -> DataFrame:
    """One row per document: doc_id, its row number, size, what else to carry, shard and slot.

    Shards are numbered from 0, slots from 0 within their shard; both follow the
    order of doc_id.  A null text has no bytes of its own.  A text longer than a
    shard's target may leave neighbouring shards empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + DOCUMENT_BYTES
    number = F.col(ROW) if ROW in documents.columns else F.monotonically_increasing_id()
    rows = store(documents.select("doc_id", number.alias(ROW), size.alias("size"), *(value.alias(name) for name, value in carried.items())),
                 "document-sizes")
    middle = F.expr(f"cast(least((2 * end - size) * {shards} div (2 * total), {shards - 1}) as int)")
    placed = store(running_sums(rows).withColumn("shard", middle).drop("end", "total"), "placed-documents")
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", ROW, "size", *carried, "shard", (F.col("position") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, folder: str, shards: int) -> None:
    """Write the documents as Parquet, one subfolder ``shard=N`` each, in order of doc_id over a shard's files.

    The texts move once: the first document of each shard is all that a task
    needs to know.  A column of the documents named `shard` gives way to the
    shard's number.
    """
    numbered = number_rows(documents)
    order = F.struct("doc_id", ROW)
    starts = assign_shards(numbered, shards).groupBy("shard").agg(F.min(order).alias("start")).orderBy("shard").collect()
    kind = numbered.schema["doc_id"].dataType
    shard = F.coalesce(*(F.when(order >= F.struct(F.lit(row["start"]["doc_id"]).cast(kind).alias("doc_id"), F.lit(row["start"][ROW]).alias(ROW)), row["shard"])
                         for row in reversed(starts)), F.lit(0))
    (numbered.withColumn("shard", shard).repartitionByRange("doc_id", ROW).sortWithinPartitions("doc_id", ROW)
     .drop(ROW).write.partitionBy("shard").parquet(folder))
