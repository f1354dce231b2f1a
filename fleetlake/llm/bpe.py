"""Byte-level BPE encoding and decoding with a bitmap rank queue."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.merging import GAP, WORD, PairMerges, PieceTable, assemble

# Contractions, then words, numbers and other signs with one leading space, then blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = [1 << k for k in range(1 << WORD)]
LAST = (1 << WORD) - 1


class Codec:
    """Encodes and decodes by the ranks of a vocabulary."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = dict(zip(self.ranks.values(), self.ranks.keys()))
        self.filled = [0] * ((max(self.ranks.values()) >> WORD) + 1)
        self.split = regex.compile(PATTERN).findall
        # A pair merges if its bytes are a token, whichever two tokens they are cut into.
        find = self.ranks.get
        cuts = [(find(t[:k]), find(t[k:]), r) for t, r in self.ranks.items() for k in range(1, len(t))]
        left, right, rank = np.array([c for c in cuts if None not in c]).T
        self.merges = PairMerges(left, right, rank, rank)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.table = PieceTable(self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each piece has."""
        data = [p.encode() for p in pieces]
        others = {k: [self.ranks[d]] for k, d in enumerate(data) if d in self.ranks}
        rest = np.array([k for k in range(len(data)) if k not in others], np.int64)
        own = [data[k] for k in rest.tolist()]
        ends = np.cumsum([len(d) for d in own], dtype=np.int64)
        symbols = np.insert(self.bytes[np.frombuffer(b"".join(own), np.uint8)], np.append(0, ends), GAP)
        ids, sizes, singly = self.merges.merge(symbols)
        others |= {k: self.merge(data[k]) for k in rest[list(singly)].tolist()}
        return assemble(len(data), rest, ids, sizes, others)

    def merge(self, data: bytes) -> list[int]:
        """Join neighbours, lowest rank first and leftmost among equals, until no
        pair is a token.

        Places wait in buckets by rank. Two levels of bits say which buckets hold
        any, so two find-first-set steps give the lowest rank. Places whose pair is
        gone by then are skipped. The queue is part of the loop: most pieces are
        short, and calls would take longer than the work.
        """
        find, filled, n = self.ranks.get, self.filled, len(data)
        after, before, pair = list(range(1, n + 2)), list(range(-1, n)), [None] * n
        buckets: dict[int, list[int]] = {}
        top, touched = 0, range(n - 1)
        while True:
            for i in touched:
                end = after[i]
                pair[i] = rank = find(data[i:after[end]]) if end < n else None
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    filled[rank >> WORD] |= BITS[rank & LAST]
                    top |= BITS[rank >> WORD]
            while top:
                word = (top & -top).bit_length() - 1
                bits = filled[word]
                rank = word << WORD | (bits & -bits).bit_length() - 1
                i = heappop(buckets[rank])
                if not buckets[rank]:
                    del buckets[rank]
                    filled[word] = bits = bits & (bits - 1)
                    if not bits:
                        top &= top - 1
                if pair[i] == rank:
                    break
            else:
                break
            gone = after[i]
            end = after[i] = after[gone]
            before[end], pair[gone] = i, None
            touched = (before[i], i) if i else (i,)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        return self.table.join(map(self.split, (t or "" for t in texts)))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_codecs: dict[str, Codec] = {}


def codec(rank_file: bytes) -> Codec:
    """The worker's codec for a rank file; it outlives single tasks."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(rank_file)
    return _codecs[key]


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of every text as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Pieces of the split pattern are encoded
    apart from each other, and no text is read as a special token.
    """
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        own = codec(rank_file)
        return pd.Series(own.encode(texts), dtype=object)

    return ids(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed token ids stand for; null means none."""
    @F.pandas_udf("binary")
    def data(packed: pd.Series) -> pd.Series:
        own = codec(rank_file)
        return pd.Series([own.decode(p) for p in packed], dtype=object)

    return data(ids)


def read_ranks(path: str) -> bytes:
    """A vocabulary's rank file: a token in base64 and its rank on each line.
    It is read once, where the job starts, and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()
