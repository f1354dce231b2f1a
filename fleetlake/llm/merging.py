"""Byte-pair merges over many pieces of text at once, by a bitmap rank queue."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

WORD = 8  # a word of the rank queue has two to this power bits
NONE = 1 << 40  # rank of pairs that don't merge
GAP = -1  # stands between pieces
PIECES = 300_000  # pieces that a worker remembers
CHARS = 8_000_000  # characters of the pieces that it remembers
AT_ONCE = 60_000  # new pieces that are merged together
BLOCK = 1 << 21  # ids put together at a time


class PairMerges:
    """Merge rules: neighbours ``left`` and ``right`` become ``product``, lowest
    ``rank`` first and leftmost among equals."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, product: np.ndarray):
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(rank[order], NONE)
        self.product = np.zeros(rank.max() + 1, np.int64)
        self.product[rank] = product

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, set[int]]:
        """Merge pieces, each with a GAP before and after it. Returns the ids that
        are left, the number of ids of each piece, and pieces to merge singly.

        The ids are a linked list. Places wait in buckets by the rank of their pair,
        and two levels of bits say which buckets hold any, so two find-first-set
        steps give the lowest rank. A whole bucket merges in one step, for pieces
        don't touch each other. Places whose pair is gone by then are skipped. A
        piece in which several places merge at once, one of them giving a pair of
        lower rank, is the exception: there the next place might have had to wait.
        """
        ids, n = ids.copy(), len(ids)
        gaps = np.flatnonzero(ids == GAP)
        after, before, pair = np.arange(1, n + 1), np.arange(-1, n - 1), np.full(n, NONE)
        pair[:-1] = self.find(ids[:-1], ids[1:])
        first = np.flatnonzero(pair < NONE)
        first = first[np.argsort(pair[first], kind="stable")]
        ranks, cuts = np.unique(pair[first], return_index=True)
        waiting = dict(zip(ranks.tolist(), np.split(first, cuts[1:])))
        added: dict[int, list[int]] = {}
        filled, top, singly = [0] * ((len(self.product) >> WORD) + 1), 0, set()
        for rank in waiting:
            filled[rank >> WORD] |= 1 << (rank & (1 << WORD) - 1)
            top |= 1 << (rank >> WORD)
        while top:
            word = (top & -top).bit_length() - 1
            bits = filled[word]
            rank = word << WORD | (bits & -bits).bit_length() - 1
            filled[word] = bits & bits - 1
            if not filled[word]:
                top &= top - 1
            at = waiting.pop(rank, None)
            if rank in added:
                late = np.array(added.pop(rank))
                at = np.unique(late if at is None else np.concatenate((at, late)))
            at = at[pair[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            if len(at) > 1 and (gone[:-1] == at[1:]).any():  # a run like "aaaa": every second place merges
                place = np.arange(len(at))
                place -= np.maximum.accumulate(np.where(np.append(False, gone[:-1] == at[1:]), 0, place))
                at = at[place % 2 == 0]
                gone = after[at]
            end = after[gone]
            after[at], before[end], ids[at] = end, at, self.product[rank]
            ids[gone], pair[gone] = GAP - 1, NONE
            touched = np.concatenate((before[at], at))
            pair[touched] = new = self.find(ids[touched], ids[after[touched]])
            some = new < NONE
            touched, new = touched[some], new[some]
            if len(at) > 1 and len(new) and new.min() < rank:
                pieces, times = np.unique(np.searchsorted(gaps, at), return_counts=True)
                lower = np.searchsorted(gaps, touched[new < rank])
                singly.update((np.intersect1d(pieces[times > 1], lower) - 1).tolist())
            for i, r in zip(touched.tolist(), new.tolist()):
                if r in added:
                    added[r].append(i)
                else:
                    added[r] = [i]
                    filled[r >> WORD] |= 1 << (r & (1 << WORD) - 1)
                    top |= 1 << (r >> WORD)
        left = ids >= 0
        return ids[left], np.diff(np.cumsum(left)[gaps]), singly


def assemble(n: int, merged: np.ndarray, ids: np.ndarray, sizes: np.ndarray,
             others: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and sizes of ``n`` pieces in order. ``others`` has the ids of some; the
    remaining ones, whose numbers are in ``merged``, have ``ids``, ``sizes`` each."""
    apart, counts = np.zeros(n, bool), np.zeros(n, np.int64)
    apart[list(others)] = True
    counts[merged] = sizes
    counts[list(others)] = [len(own) for own in others.values()]
    other = np.repeat(apart, counts)
    out = np.empty(len(other), np.int64)
    out[~other] = ids[np.repeat(~apart[merged], sizes)]
    out[other] = [i for k in sorted(others) for i in others[k]]
    return out, counts


class PieceTable(dict):
    """Numbers pieces of text as they come up and holds the ids of each.

    ``encode`` gives the ids of a list of pieces, one array each. Pieces are
    forgotten between calls once there are many.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        super().__init__()
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.ends, self.chars = np.empty(0, np.uint32), np.zeros(1, np.int64), 0

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number

    def learn(self) -> None:
        ids, sizes = self.encode(self.new)
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        self.chars += sum(map(len, self.new))
        self.new = []

    def join(self, texts: Iterable[Iterable[str]]) -> list[bytes]:
        """The ids of each text, given as its pieces, as little-endian 32-bit integers."""
        if len(self) > PIECES or self.chars > CHARS:
            self.forget()
        numbers = []
        for pieces in texts:
            numbers.append(np.fromiter(map(self.__getitem__, pieces), np.int32))
            if len(self.new) > AT_ONCE:
                self.learn()
        if self.new:
            self.learn()
        return [self._ids(n) for n in numbers]

    def _ids(self, numbers: np.ndarray) -> bytes:
        parts = []
        for k in range(0, len(numbers), BLOCK):
            first, end = self.ends[numbers[k:k + BLOCK]], self.ends[numbers[k:k + BLOCK] + 1]
            sizes = end - first
            total = np.cumsum(sizes)
            at = np.arange(total[-1]) + np.repeat(first - total + sizes, sizes)
            parts.append(self.ids[at].astype("<u4").tobytes())
        return b"".join(parts)
