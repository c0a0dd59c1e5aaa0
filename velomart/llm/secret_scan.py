"""Secrets in whole texts: known forms, and random strings exposed by how badly they tokenise.

Three known forms are found by pattern: values assigned to names such as
``password``, access key numbers, and long runs of hexadecimal digits.  Beyond
them, a string is random if a vocabulary made for ordinary text needs many tokens
for it: words take few tokens, random characters about one for every two.  Strings
of under `RANDOM_CHARACTERS` are found by the known forms only.
Digests of usual lengths, UUIDs and plain numbers are identifiers, and do not
count as random.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from velomart.llm.tokens import load_encoding

#: Kinds of findings, in the order in which those at one place are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Least length of an assigned value.
ASSIGNED_CHARACTERS = 12

#: Least length of a string that can count as random; shorter ones have too few tokens to tell.
RANDOM_CHARACTERS = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{RANDOM_CHARACTERS},}}")
DIGEST_LENGTHS = {32, 40, 48, 56, 64, 96, 128}
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: Ordinary text has about four characters per token, and invented or foreign words over two.
RANDOM_CHARACTERS_PER_TOKEN = 2.0


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def is_random(string: str, encoding, limit: float = RANDOM_CHARACTERS_PER_TOKEN) -> bool:
    """Whether the string has few characters per token and is no known kind of identifier."""
    if not any(map(str.isalpha, string)) or UUID.fullmatch(string):
        return False
    if len(string) in DIGEST_LENGTHS and re.fullmatch(r"[0-9a-fA-F]+", string):
        return False
    return len(string) < limit * len(encoding.encode_ordinary(string))


def find_spans(text: str, encoding) -> list[Span]:
    """All findings by start, then kind; positions count characters, ends are exclusive."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_CHARACTERS]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    starts, reach = [s.start for s in spans], [0, *accumulate((s.end for s in spans), max)]
    # A string is free of known findings if all that start before its end have ended before it.
    free = (m for m in CANDIDATE.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start())
    return sorted([*spans, *(Span(m.start(), 3, m.end()) for m in free if is_random(m[0], encoding))])


def secret_spans(text: Column, ranks_file: str) -> Column:
    """Findings of a whole text as an array of kind, start and end; null texts have none."""
    @pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def of(texts: pd.Series) -> pd.Series:
        encoding, _ = load_encoding(ranks_file)
        return pd.Series([[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_spans(text or "", encoding)] for text in texts])

    return of(text)


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(documents: DataFrame, ranks_file: str) -> DataFrame:
    """One row per document: doc_id and its findings."""
    return documents.select("doc_id", secret_spans(F.col("text"), ranks_file).alias("findings"))
