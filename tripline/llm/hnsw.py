"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Every step of a search runs for a whole batch of queries at once as array
operations: the best open entries of each beam are expanded and the beams keep
the closest vectors seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BATCH = 256


class SmallWorld:
    """``vectors`` (rows of length one, float32) and, per layer, the neighbours of each row (-1: none)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, entry: int = 0, beam: int = 32):
        self.vectors, self.entry, self.beam = vectors, entry, beam
        self.layers = layers if layers is not None else self._build()
        if layers is None:
            self._audit()

    def _build(self) -> list[np.ndarray]:
        size = len(self.vectors)
        draw = np.random.default_rng(size).random(size)
        level = np.minimum((-np.log(np.maximum(draw, 1e-12)) / np.log(LINKS)).astype(int), 6)
        level[0] = level.max()
        self.layers = [np.full((size, LINKS * 2 if layer == 0 else LINKS), -1, np.int32) for layer in range(level.max() + 1)]
        for start in range(0, size, BATCH):
            new = np.arange(start, min(start + BATCH, size))
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -2)
            entry = np.full((len(new), 1), self.entry)
            for layer in reversed(range(len(self.layers))):
                if start:
                    entry = self._search(self.vectors[new], layer, entry, BUILD_BEAM if layer == 0 else 8)[0]
                inside = level[new] >= layer
                if not inside.any():
                    continue
                peers = np.where(inside[None, :], among[inside], -2)
                near = np.argsort(-peers, 1)[:, :LINKS]
                fellow = np.where(np.take_along_axis(peers, near, 1) > -2, new[near], -1)
                found = entry[inside] if start else fellow[:, :0]
                self._connect(layer, new[inside], np.concatenate([found, fellow], 1))
        return self.layers

    def _connect(self, layer: int, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Choose neighbours for new ``nodes``, and offer the nodes to those as neighbours in turn."""
        table = self.layers[layer]
        table[nodes] = chosen = self._choose(nodes, candidates, table.shape[1])
        source, column = np.nonzero(chosen >= 0)
        target, source = chosen[source, column], nodes[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        met, first, count = np.unique(target, return_index=True, return_counts=True)
        if not len(met):
            return
        offered = np.full((len(met), count.max()), -1, np.int64)
        offered[np.repeat(np.arange(len(met)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for at in range(0, len(met), BATCH):
            part = met[at : at + BATCH]
            table[part] = self._choose(part, np.concatenate([table[part], offered[at : at + BATCH]], 1), table.shape[1])

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Close neighbours in different directions first: those closer to the node than to one chosen before."""
        own = np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[candidates])
        own = np.where((candidates >= 0) & (candidates != nodes[:, None]), own, -2)
        order = np.argsort(-own, 1)[:, : 3 * most]
        ids, own = np.take_along_axis(candidates, order, 1), np.take_along_axis(own, order, 1)
        repeated = np.zeros(ids.shape, bool)
        repeated[:, 1:] = (ids[:, 1:] == ids[:, :-1])
        own[repeated] = -2
        held = self.vectors[ids]
        mutual = held @ held.transpose(0, 2, 1)
        closest = np.full(ids.shape, -2.0, np.float32)
        diverse = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            diverse[:, c] = own[:, c] > closest[:, c]
            closest = np.where(diverse[:, c, None], np.maximum(closest, mutual[:, c]), closest)
        rank = np.argsort(np.where(own > -2, np.where(diverse, 0, 1), 2), 1, kind="stable")[:, :most]
        chosen = np.where(np.take_along_axis(own, rank, 1) > -2, np.take_along_axis(ids, rank, 1), -1)
        padded = np.full((len(nodes), most), -1, np.int32)
        padded[:, : chosen.shape[1]] = chosen
        return padded

    def _search(self, queries: np.ndarray, layer: int, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and cosines of the closest ``beam`` rows found for each query, closest first."""
        size, near = len(self.vectors), self.layers[layer]
        ids = np.full((len(queries), beam), -1, np.int64)
        cosine = np.full((len(queries), beam), -2, np.float32)
        seen = np.zeros((len(queries), size), bool)
        is_open = np.zeros(ids.shape, bool)
        rows, columns = np.nonzero(entry >= 0)
        fresh = (rows, entry[rows, columns])
        while len(fresh[0]):
            rows, found = fresh
            seen[rows, found] = True
            close = np.einsum("nd,nd->n", queries[rows], self.vectors[found])
            better = close > cosine[rows, -1]
            rows, found, close = rows[better], found[better], close[better]
            met, first, count = np.unique(rows, return_index=True, return_counts=True)
            if len(met):
                column = beam + np.arange(len(rows)) - np.repeat(first, count)
                at = np.repeat(np.arange(len(met)), count)
                wide = [np.full((len(met), beam + count.max()), fill, kind) for fill, kind in ((-1, np.int64), (-2, np.float32), (False, bool))]
                for table, old, new in zip(wide, (ids, cosine, is_open), (found, close, True)):
                    table[:, :beam] = old[met]
                    table[at, column] = new
                order = np.argsort(-wide[1], 1)[:, :beam]
                ids[met], cosine[met], is_open[met] = (np.take_along_axis(table, order, 1) for table in wide)
            # Expand the best open entries; more at a time in a wide beam.
            expand = is_open & (np.cumsum(is_open, 1) <= max(1, beam // 16))
            rows, columns = np.nonzero(expand)
            is_open[expand] = False
            next_ids = near[ids[rows, columns]]
            row, column = np.nonzero((next_ids >= 0) & ~seen[rows[:, None], next_ids])
            packed = np.unique(rows[row] * size + next_ids[row, column])
            fresh = packed // size, packed % size
        return ids, cosine

    def nearest(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The closest rows found from the top layer down."""
        entry = np.full((len(queries), 1), self.entry)
        for layer in reversed(range(1, len(self.layers))):
            entry = self._search(queries, layer, entry, 4)[0]
        return self._search(queries, 0, entry, min(beam or self.beam, len(self.vectors)))

    def within(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, row, cosine) of the rows found at cosine ``least`` or more, some queries at a time.

        Beams widen until none is filled by such rows.
        """
        waiting, beam = np.arange(len(queries)), self.beam
        while len(waiting):
            full = []
            at_once = max(1, min(BATCH, (1 << 19) // beam))
            for at in range(0, len(waiting), at_once):
                part = waiting[at : at + at_once]
                ids, cosine = self.nearest(queries[part], beam)
                filled = (cosine[:, -1] >= least) & (beam < len(self.vectors))
                full.append(part[filled])
                row, column = np.nonzero((cosine >= least) & ~filled[:, None])
                yield part[row], ids[row, column], cosine[row, column]
            waiting, beam = np.concatenate(full), beam * 4

    def _audit(self, cosine: float = 0.9, probes: int = 256, least_recall: float = 0.99) -> None:
        """Widen the beam until probes at ``cosine`` from known rows find these rows."""
        draw = np.random.default_rng(1)
        rows = draw.choice(len(self.vectors), min(probes, len(self.vectors)), replace=False)
        known = self.vectors[rows]
        aside = draw.standard_normal(known.shape).astype(np.float32)
        aside -= np.einsum("nd,nd->n", aside, known)[:, None] * known
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        probe = cosine * known + np.sqrt(1 - cosine**2) * aside
        while self.beam < len(self.vectors):
            ids, close = self.nearest(probe)
            # A full beam of closer rows is no failure: the search would widen it.
            if ((ids == rows[:, None]).any(1) | (close[:, -1] >= cosine)).mean() >= least_recall:
                break
            self.beam *= 2
