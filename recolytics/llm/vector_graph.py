"""Hierarchical navigable small-world graph over unit vectors, built and searched in NumPy.

Many queries walk the graph together: in each step every query expands the best
vector of its beam that it has not expanded yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS = 12
BUILD_BEAM = 48
TOGETHER = 512


def _blocks(n: int, size: int = TOGETHER) -> Iterator[slice]:
    return (slice(i, i + size) for i in range(0, n, size))


class VectorGraph:
    """`layers` lists, from the top, the neighbours of every vector (-1: none); the last layer holds all vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        self.vectors = vectors
        heights = np.random.default_rng(seed).geometric(1 - 1 / LINKS, len(vectors)) if len(vectors) else np.empty(0, int)
        self.layers: list[np.ndarray] = []
        self.entry = np.flatnonzero(heights == heights.max(initial=0))[:8]
        for height in range(heights.max(initial=0), 0, -1):
            self._add_layer(np.flatnonzero(heights >= height))

    def _add_layer(self, members: np.ndarray) -> None:
        """Link the members, in batches that double in size; each batch searches what is linked before it."""
        links = np.full((len(self.vectors), 2 * LINKS), -1, np.int32)
        starts = self._descend(self.vectors[members])
        self.layers.append(links)
        done = min(len(members), 2 * LINKS)
        for i in range(done):
            links[members[i], : done - 1] = np.delete(members[:done], i)
        present = np.zeros(len(self.vectors), bool)
        present[members[:done]] = True
        while done < len(members):
            batch = members[done : done + min(done, TOGETHER)]
            entry = np.where(present[starts[done : done + len(batch)]], starts[done : done + len(batch)], -1)
            entry = np.concatenate([entry, np.broadcast_to(members[:4], (len(batch), 4))], axis=1)
            near, score = self._walk(links, self.vectors[batch], entry, BUILD_BEAM)
            chosen = self._spread(near, score, LINKS)
            links[batch, :LINKS] = chosen
            self._link_back(links, batch, chosen)
            present[batch] = True
            done += len(batch)

    def _spread(self, near: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Neighbours that are closer to the vector than to any neighbour chosen before, filled up with the nearest."""
        x = self.vectors[near]
        mutual = x @ x.transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            crowded = (taken[:, :k] & (mutual[:, k, :k] > score[:, k, None])).any(axis=1)
            taken[:, k] = ~crowded & (near[:, k] >= 0) & (taken.sum(axis=1) < most)
        order = np.argsort(~taken, axis=1, kind="stable")[:, :most]
        out = np.take_along_axis(near, order, axis=1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, batch: np.ndarray, chosen: np.ndarray) -> None:
        """Let the chosen neighbours point back; each keeps a spread of its old and new links."""
        target, source = chosen.ravel(), np.repeat(batch, chosen.shape[1])
        order = np.argsort(target[target >= 0], kind="stable")
        target, source = target[target >= 0][order], source[target >= 0][order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(first, count)
        few = nth < links.shape[1]  # of very many new links to one vector, more than it can keep are of no use
        new = np.full((len(nodes), min(count.max(initial=0), links.shape[1])), -1, np.int32)
        new[np.repeat(np.arange(len(nodes)), count)[few], nth[few]] = source[few]
        near = np.concatenate([links[nodes], new], axis=1)
        score = np.where(near < 0, -np.inf, np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[near]))
        best = np.argsort(-score, axis=1, kind="stable")
        near, score = np.take_along_axis(near, best, 1), np.take_along_axis(score, best, 1)
        for block in _blocks(len(nodes)):
            links[nodes[block]] = self._spread(near[block], score[block], links.shape[1])

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Starting points for the next layer: the best vectors that a small beam finds from the top."""
        at = np.broadcast_to(self.entry, (len(queries), len(self.entry)))
        for links in self.layers:
            at = np.concatenate([self._walk(links, queries[b], at[b], 4)[0] for b in _blocks(len(queries))])
        return at

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest vectors each query meets, nearest first, with their cosines (-1 and -inf: none)."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column takes the -1s
        seen[:, -1] = True

        def fresh(found: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = np.sort(found, axis=1)
            repeated = np.pad(found[:, 1:] == found[:, :-1], ((0, 0), (1, 0)))
            found = np.where(seen[asking[:, None], found] | repeated, -1, found)
            seen[asking[:, None], found] = True
            score = np.einsum("qd,qnd->qn", queries[asking], self.vectors[found])
            return found, np.where(found < 0, -np.inf, score)

        beam, score = fresh(entry, rows[:, 0])
        pad = ((0, 0), (0, max(0, width - beam.shape[1])))
        beam, score = np.pad(beam, pad, constant_values=-1), np.pad(score, pad, constant_values=-np.inf)
        open_ = beam >= 0
        while True:
            best = np.where(open_, score, -np.inf).argmax(axis=1)
            asking = np.flatnonzero(open_[rows[:, 0], best])
            if not len(asking):
                order = np.argsort(-score, axis=1, kind="stable")[:, :width]
                return np.take_along_axis(beam, order, 1), np.take_along_axis(score, order, 1)
            open_[asking, best[asking]] = False
            found, cosines = fresh(links[beam[asking, best[asking]]], asking)
            beam_, score_ = np.concatenate([beam[asking], found], 1), np.concatenate([score[asking], cosines], 1)
            still = np.concatenate([open_[asking], found >= 0], 1)
            top = np.argpartition(-score_, beam.shape[1] - 1, axis=1)[:, : beam.shape[1]]
            beam[asking], score[asking] = np.take_along_axis(beam_, top, 1), np.take_along_axis(score_, top, 1)
            open_[asking] = np.take_along_axis(still, top, 1)

    def _flood(self, query: np.ndarray, near: np.ndarray, least: float) -> np.ndarray:
        """All vectors within reach of the query that links between such vectors lead to."""
        seen = np.zeros(len(self.vectors) + 1, bool)
        seen[-1] = seen[near] = True
        reached = [near]
        while len(reached[-1]):
            next_ = np.unique(self.layers[-1][reached[-1]])
            next_ = next_[~seen[next_]]
            seen[next_] = True
            reached.append(next_[self.vectors[next_] @ query >= least])
        return np.concatenate(reached)

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) numbers of the pairs with at least that cosine that beams of `width` find.

        From a beam that is full of such vectors, the search goes on along their links.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        starts = self._descend(queries)
        for block in _blocks(len(queries)):
            near, score = self._walk(self.layers[-1], queries[block], starts[block], width)
            full = score[:, -1] >= least
            q, k = np.nonzero((score >= least) & ~full[:, None])
            found.append((q + block.start, near[q, k]))
            for i in np.flatnonzero(full):
                reached = self._flood(queries[block.start + i], near[i], least)
                found.append((np.full(len(reached), block.start + i), reached))
        return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])
