"""Web archives (WARC 1.1) of crawled pages with a two-level capture index.

Pages are written as gzip members, one per record, into one archive file per
task.  Pages that repeat the payload of another one become revisit records
without the payload.  The capture index sorts all records by a key that starts
with the reversed host (``net,example,www)/path``), packs sorted entries into
compressed blocks, and keeps per index file a sparse directory with the first
key of each block.  A look-up finds the index file and then the block by binary
search, reads that block's byte range, and then the record's.

Archives and index files lie in shared storage.  A task that is repeated writes
files of its own; entries point only at the files of the attempt that counted.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.storage import open_storage, store
from velomart.llm.texts import url_host
from velomart.session import new_work_dir

#: Shorter payloads are stored each time; a revisit record would save too little.
MIN_REVISIT_BYTES = 1000
#: Entries in a compressed block of the capture index.
BLOCK_ENTRIES = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_FIELDS = "key string, file string, offset long, length long"
RECORD_FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: reversed host, the rest of the address, then the page's number."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.concat(F.coalesce(host, F.lit("")), F.lit(")"), F.coalesce(F.regexp_replace(rest, r"\s", "%20"), F.lit("")),
                    F.lit(" "), F.format_string("%020d", page_id))


def plan_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with their payload, its SHA-1, and in `refers_to` the page whose payload they repeat.

    Of equal payloads of at least `min_revisit_bytes` the page with the largest
    page_id keeps the payload.  A null page is an empty payload.  Page numbers
    are given as text, which keeps large ones exact beside nulls.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (records.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times"))
    has_payload = F.col("first_id").isNull() | F.col("first_id").eqNullSafe(F.col("page_id"))
    return (records.join(repeated, "digest", "left")
            .select(F.col("page_id").cast("string").alias("page_id"), "url", "digest", capture_key(F.col("url"), F.col("page_id")).alias("key"),
                    F.when(~has_payload, F.col("first_id").cast("string")).alias("refers_to"),
                    F.octet_length("payload").cast("long").alias("payload_bytes"),
                    F.when(has_payload, F.col("payload")).alias("payload")))


def format_record(page_id: str | None, url: str | None, digest: str, payload_bytes: int, payload: bytes | None,
                  refers_to: str | None, date: str) -> bytes:
    """One WARC record; without `payload` a revisit of the page `refers_to`.  The id of a page without a number ends in none."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id or ''}>"),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """A record's values in the order of `RECORD_FIELDS`; a stored payload is measured and hashed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(digits) if (digits := fields[name].removeprefix("<urn:page:").removesuffix(">")) else None
    if fields["WARC-Type"] == "response":
        size, digest, refers_to = len(payload), hashlib.sha1(payload).hexdigest(), None
    else:
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha1:"), number("WARC-Refers-To")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], refers_to


def archive_writer(folder: str, date: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = open_storage(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                captures = []
                for row in batch.itertuples(index=False):
                    out = out or storage.open_output_stream(f"{root}/{name}", compression=None)
                    member = gzip.compress(format_record(row.page_id, row.url, row.digest, row.payload_bytes,
                                                         row.payload, row.refers_to, date), compresslevel=1, mtime=0)
                    out.write(member)
                    captures.append((row.key, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(captures, columns=["key", "file", "offset", "length"])
        finally:
            if out:
                out.close()
    return write


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write every page into archive files in `folder`; returns where each record lies (`CAPTURE_FIELDS`).

    `date` is the capture time for the records, as the pages carry none.
    """
    return store(plan_records(pages).mapInPandas(archive_writer(folder, date), CAPTURE_FIELDS), "captures")


def index_writer(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Packs sorted captures into one index file: compressed blocks, then their directory."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = open_storage(folder)
        name, directory, offset, out, last = f"{uuid.uuid4().hex}.idx", ([], [], []), 0, None, None
        try:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ENTRIES):
                    part = batch.iloc[start:start + BLOCK_ENTRIES]
                    out = out or storage.open_output_stream(f"{root}/{name}", compression=None)
                    block = zlib.compress(json.dumps([part[c].tolist() for c in ("key", "file", "offset", "length")]).encode(), 1)
                    out.write(block)
                    for column, value in zip(directory, (part["key"].iloc[0], offset, len(block))):
                        column.append(value)
                    offset, last = offset + len(block), part["key"].iloc[-1]
            if out:
                packed = zlib.compress(json.dumps(directory).encode(), 1)
                out.write(packed)
                yield pd.DataFrame([(directory[0][0], last, name, offset, len(packed))],
                                   columns=["first_key", "last_key", "file", "offset", "length"])
        finally:
            if out:
                out.close()
    return write


def write_index(captures: DataFrame, folder: str) -> list[tuple]:
    """Write the capture index; returns its files in key order: first key, last key, file, directory range.

    There is one index file per shuffle partition, so the list is as short as
    `spark.sql.shuffle.partitions` whatever the number of captures.
    """
    shards = store(captures.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        index_writer(folder), "first_key string, last_key string, file string, offset long, length long"), "index-files")
    return sorted(tuple(row) for row in shards.collect())


class CaptureIndex:
    """Looks captures up and reads their records; holds a few blocks and open files at a time."""

    def __init__(self, folder: str, shards: list[tuple]):
        self.storage, self.root = open_storage(folder)
        self.shards, self.last_keys = shards, [shard[1] for shard in shards]
        self.open = lru_cache(maxsize=32)(lambda name: self.storage.open_input_file(f"{self.root}/{name}"))
        self.directory = lru_cache(maxsize=4)(self._load)
        self.block = lru_cache(maxsize=8)(self._load)

    def _read(self, name: str, offset: int, length: int) -> bytes:
        return self.open(name).read_at(length, offset)

    def _load(self, name: str, offset: int, length: int) -> list:
        return json.loads(zlib.decompress(self._read(name, offset, length)))

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of every record stored under `key`."""
        for shard in range(bisect_left(self.last_keys, key), len(self.shards)):
            first_key, _, name, offset, length = self.shards[shard]
            if first_key > key:
                return
            firsts, starts, sizes = self.directory(name, offset, length)
            for block in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                keys, files, offsets, lengths = self.block(name, starts[block], sizes[block])
                for i in range(bisect_left(keys, key), bisect_right(keys, key)):
                    yield files[i], offsets[i], lengths[i]

    def records(self, key: str) -> Iterator[tuple]:
        for place in self.find(key):
            yield parse_record(gzip.decompress(self._read(*place)))


def read_captures(keys: DataFrame, folder: str, shards: list[tuple]) -> DataFrame:
    """The archived records (`RECORD_FIELDS`) of the given capture keys; unknown keys yield none.

    Keys are sorted first, so each task walks through neighbouring index blocks.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(folder, shards)
        for batch in batches:
            found = pd.DataFrame([record for key in batch["key"] for record in index.records(key)],
                                 columns=[field.split()[0] for field in RECORD_FIELDS.split(", ")], dtype=object)
            yield found.astype({"page_id": "Int64", "refers_to": "Int64"})  # keeps large numbers exact beside nulls

    # Keys are short but their records are not, so tasks are not merged by the size of their keys.
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (keys.select("key").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInPandas(read, RECORD_FIELDS))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages, index the archives, and read every page's record back through the index.

    Rows that repeat a page are archived and returned as often as they occur.
    """
    folder = f"{new_work_dir(pages.sparkSession, 'archive')}"
    shards = write_index(write_archives(pages, folder), folder)
    return read_captures(pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key")), folder, shards)
