"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A long text is halved until its parts are short; parts are encoded alone and
joined up the tree.  Where two neighbours meet, a window of text around the cut
is encoded again.  It grows on both sides until it ends between a visible
character and a blank or line feed: the split pattern never matches across such
a place, so no token outside the window can change.  Decoding halves the token
sequence in the same way and joins the bytes.

Matching the split pattern takes memory that grows with a run of white space, so
long runs are cut out beforehand, where the pattern would cut them too.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

#: How the vocabulary's texts are split before merging; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters, or tokens, that are encoded or decoded in one go.
LEAF = 8192

#: A run of what the split pattern counts as white space, too long to be matched by it.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a ``.tiktoken`` rank file and the length in bytes of each of its tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding(ranks_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def _encode_part(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Token numbers of a text in one go.

    A run of white space is one match, without its last character if something
    visible follows; that one may belong to the next match.
    """
    found, start = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [encoding.encode_ordinary(text[start:run.start()]), encoding._encode_single_piece(text[run.start():end])]
        start = end
    return np.concatenate([np.array(ids, dtype="<u4") for ids in (*found, encoding.encode_ordinary(text[start:]))])


def _splits_always(text: str, at: int) -> bool:
    """Whether tokens end before `at` whatever stands around it."""
    return text[at] in " \n" and not text[at - 1].isspace()


def _window(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
    """The part of text[start:end] to encode again after joining at `middle`."""
    low = high = middle
    while low > start and not _splits_always(text, low):
        low -= 1
    if low < middle:
        while high < end and not (high > middle and _splits_always(text, high)):
            high += 1
    return low, high


def encode_text(text: str, encoding: tiktoken.Encoding, lengths: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Token numbers of the whole text, as if it were encoded in one go."""
    def encode(start: int, end: int) -> np.ndarray:
        if end - start <= leaf:
            return _encode_part(text[start:end], encoding)
        middle = (start + end) // 2
        left, right = encode(start, middle), encode(middle, end)
        low, high = _window(text, start, middle, end)
        if low == high:
            return np.concatenate([left, right])
        # Tokens on either side that cover the window's bytes give way to the new ones.
        before, after = len(text[low:middle].encode()), len(text[middle:high].encode())
        left = left[: len(left) - np.searchsorted(np.cumsum(lengths[left[::-1]]), before, "left") - 1] if before else left
        right = right[np.searchsorted(np.cumsum(lengths[right]), after, "left") + 1:] if after else right
        return np.concatenate([left, _encode_part(text[low:high], encoding), right])

    return encode(0, len(text))


def decode_tokens(tokens: np.ndarray, encoding: tiktoken.Encoding, leaf: int = LEAF) -> bytes:
    if len(tokens) <= leaf:
        return encoding.decode_bytes(tokens.tolist())
    middle = len(tokens) // 2
    return decode_tokens(tokens[:middle], encoding, leaf) + decode_tokens(tokens[middle:], encoding, leaf)


def encode(text: Column, ranks_file: str) -> Column:
    """Token numbers of each text as little-endian unsigned 32-bit integers; null counts as empty."""
    @pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        encoding, lengths = load_encoding(ranks_file)
        return pd.Series([encode_text(text or "", encoding, lengths).tobytes() for text in texts], dtype=object)

    return of(text)


def restores(tokens: np.ndarray, text: str, encoding: tiktoken.Encoding) -> bool:
    """Whether the tokens decode to the text."""
    return decode_tokens(tokens, encoding) == text.encode()


def encode_checked(text: Column, ranks_file: str) -> Column:
    """Struct of `tokens` as `encode` gives them and `restored`, whether they decode to the text.

    Both happen in one Python worker, which holds the vocabulary once.
    """
    @pandas_udf("tokens binary, restored boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        encoding, lengths = load_encoding(ranks_file)
        rows = ((encode_text(text or "", encoding, lengths), text or "") for text in texts)
        return pd.DataFrame([(tokens.tobytes(), restores(tokens, text, encoding)) for tokens, text in rows], columns=["tokens", "restored"])

    return of(text)


def decode(tokens: Column, ranks_file: str) -> Column:
    """The bytes that packed token numbers stand for; null counts as no tokens."""
    @pandas_udf("binary")
    def of(packed: pd.Series) -> pd.Series:
        encoding, _ = load_encoding(ranks_file)
        return pd.Series([decode_tokens(np.frombuffer(tokens or b"", dtype="<u4"), encoding) for tokens in packed], dtype=object)

    return of(tokens)
