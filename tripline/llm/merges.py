"""Byte-pair merging for many pieces at once.

A batch of texts holds far fewer distinct pieces than pieces, and the distinct
ones can all be merged together: in every round each piece merges its pair of
lowest rank, as array operations over the symbols of all pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np

from tripline.llm.texts import Numbering, gather

NEVER = np.int64(1 << 40)


class Pairs:
    """Rank and outcome of joining two symbols, in a hash table of arrays (linear probing)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, joined: np.ndarray):
        keys = self._key(left, right)
        size = 1 << int(np.ceil(np.log2(max(len(keys), 1) * 6)))
        self.mask, self.keys = size - 1, np.full(size, -1, np.int64)
        self.rank, self.joined = np.full(size, NEVER), np.zeros(size, np.int64)
        waiting, at = np.arange(len(keys)), self._first(keys)
        while len(waiting):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[waiting[free]]
            placed = self.keys[at] == keys[waiting]
            self.rank[at[placed]], self.joined[at[placed]] = rank[waiting[placed]], joined[waiting[placed]]
            waiting, at = waiting[~placed], (at[~placed] + 1) & self.mask

    @staticmethod
    def _key(left, right):
        return (left.astype(np.int64) << 24) | right

    def _first(self, keys):
        return ((keys * 0x5851F42D4C957F2D) >> 33) & self.mask

    def slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair is kept; an unused slot (rank ``NEVER``) for a pair that never joins."""
        keys = self._key(left, right)
        at = self._first(keys)
        held = self.keys[at]
        search = np.flatnonzero((held != keys) & (held >= 0))
        while len(search):
            at[search] = (at[search] + 1) & self.mask
            held = self.keys[at[search]]
            search = search[(held != keys[search]) & (held >= 0)]
        return at


def merge(symbols: np.ndarray, lengths: np.ndarray, pairs: Pairs, at_once: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each piece (``lengths`` symbols, at least one) to the end: all ids, and ids per piece."""
    ends = np.concatenate(([0], np.cumsum(lengths)))
    parts = [
        _merge_part(symbols[ends[a] : ends[min(a + at_once, len(lengths))]], lengths[a : a + at_once], pairs)
        for a in range(0, len(lengths), at_once)  # arrays that stay in the processor's cache
    ]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *(ids for ids, _ in parts)]), np.concatenate([empty, *(counts for _, counts in parts)])


def _merge_part(symbols: np.ndarray, lengths: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    symbol, piece = symbols.astype(np.int64), np.repeat(np.arange(len(lengths)), lengths)
    slot = np.zeros(len(symbol), np.int64)
    rank = np.full(len(symbol), NEVER)

    def look_up(at):
        at = at[(at >= 0) & (at + 1 < len(symbol))]
        at = at[piece[at] == piece[at + 1]]
        slot[at] = pairs.slots(symbol[at], symbol[at + 1])
        rank[at] = pairs.rank[slot[at]]

    look_up(np.arange(len(symbol)))
    done_symbols, done_pieces = [], []
    while len(symbol):
        first = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        sizes = np.diff(np.append(first, len(piece)))
        lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
        open_ = lowest < NEVER
        done_symbols.append(symbol[~open_]), done_pieces.append(piece[~open_])
        chosen = np.flatnonzero((rank == lowest) & open_)
        if not len(chosen):
            break
        # Of overlapping pairs (as in "aaa") every second one joins, from the left.
        run = np.concatenate(([True], np.diff(chosen) != 1))
        offset = chosen - chosen[run][np.cumsum(run) - 1]
        chosen = chosen[offset % 2 == 0]
        symbol[chosen] = pairs.joined[slot[chosen]]
        keep = open_
        keep[chosen + 1] = False
        changed = np.zeros(len(symbol), bool)
        changed[chosen] = True
        symbol, piece, slot, rank, changed = symbol[keep], piece[keep], slot[keep], rank[keep], changed[keep]
        at = np.flatnonzero(changed)
        rank[at] = NEVER
        before = at[at > 0] - 1
        rank[before] = NEVER
        changed[before] = True
        look_up(np.flatnonzero(changed))
    ids, owner = np.concatenate(done_symbols or [symbol]), np.concatenate(done_pieces or [piece])
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


class PieceIds:
    """Ids of pieces, worked out once per distinct piece while it is remembered.

    ``encode`` takes new pieces and returns their ids and the ids per piece.
    At ``most`` remembered pieces the memory starts afresh, which bounds it
    and changes no result.
    """

    def __init__(self, encode: Callable[[Sequence], tuple[np.ndarray, np.ndarray]], most: int = 300_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self):
        self.numbers, self.ids, self.lengths = Numbering(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __call__(self, pieces: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` in order, and the number of ids of each."""
        if len(self.numbers) > self.most:
            self._forget()
        known = len(self.numbers)
        index = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        if len(self.numbers) > known:
            ids, lengths = self.encode(list(islice(self.numbers, known, None)))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.lengths = np.concatenate((self.lengths, lengths))
        starts = np.cumsum(self.lengths) - self.lengths
        return gather(self.ids, starts[index], self.lengths[index]), self.lengths[index]
