"""Sorting suffixes by their first bytes: shallow by words, deep by blind tries.

All suffixes are first ordered by their leading eight-byte words, a few words
deep, regrouping only those that still agree.  Suffixes that agree beyond that
depth mostly agree for long, so comparing them word by word would read the
same bytes again and again.  Each such group goes into a blind trie, which
looks only at the bytes where its members part.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 3


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    pairs = padded[:-1] << np.uint64(8) | padded[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    return (fours[:-4] << np.uint64(32) | fours[4:])[: len(data)]


class BlindTrie:
    """Strings of one length. An inner node is ``[depth, {byte: child}]``, a leaf ``(string, members)``."""

    def __init__(self):
        self.root = None
        self.leaves: dict[bytes, list[int]] = {}

    def add(self, string: bytes, member: int) -> None:
        if (members := self.leaves.get(string)) is not None:
            members.append(member)
            return
        leaf = (string, [member])
        self.leaves[string] = leaf[1]
        if self.root is None:
            self.root = leaf
            return
        node = self.root
        while isinstance(node, list):  # blindly down to some leaf, by parting bytes only
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(string) ^ int.from_bytes(node[0])
        depth = len(string) - 1 - (differ.bit_length() - 1) // 8
        above, node = None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][string[depth]] = leaf
            return
        other = node
        while isinstance(other, list):
            other = next(iter(other[1].values()))
        parted = [depth, {string[depth]: leaf, other[0][depth]: node}]
        if above is None:
            self.root = parted
        else:
            above[1][string[above[0]]] = parted

    def classes(self) -> list[list[int]]:
        """Members of each distinct string, in the order of the strings."""
        found, waiting = [], [self.root] if self.root is not None else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                found.append(node[1])
            else:
                waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        return found


def _regroup(order: np.ndarray, group: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group by ``words`` and split it where they differ."""
    by = np.lexsort((words, group))
    order, group, words = order[by], group[by], words[by]
    opens = np.concatenate(([True], (group[1:] != group[:-1]) | (words[1:] != words[:-1])))
    return order, np.cumsum(opens) - 1


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` ordered by their first ``length`` bytes, as indexes into ``starts``, and a number per distinct string.

    Every suffix must have ``length`` bytes.
    """
    words = _words(data)
    depth = 8 * min(SHALLOW_WORDS, length // 8)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    place = np.zeros(len(starts), np.int64)  # where an index stands in the final order
    for at in range(0, depth, 8):
        if not len(order):
            break
        spots = np.sort(place[order])
        order, group = _regroup(order, group, words[starts[order] + at]) if at else _regroup(order, group, words[starts])
        place[order] = spots if at else np.arange(len(order))
        alike = np.concatenate((group[1:] == group[:-1], [False]))
        alike[1:] |= group[1:] == group[:-1]
        order, group = order[alike], group[alike]
    distinct = place.copy()  # a lone suffix is numbered by its place, a class by that of its first
    held = data.tobytes()
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))[: len(group)]
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(group)]):
        trie, members = BlindTrie(), order[a:b].tolist()
        at = int(place[members[0]])
        for member, start in zip(members, starts[order[a:b]].tolist()):
            trie.add(held[start : start + length], member)
        for same in trie.classes():
            distinct[same] = at
            place[same] = np.arange(at, at + len(same))
            at += len(same)
    by_place = np.argsort(place)
    return by_place, distinct[by_place]
