"""Exact search for the highest inner products with two cover trees.

In a cover tree every node stands for points within a radius of its centre, and
its children cover them with a smaller radius, their centres further apart than
that.  Queries and candidates each get a tree, which are descended together.  A
pair of nodes is left out when even the best product that their radii allow is
below the worst kth score of all queries in the query node.

Points that lie about equally far from each other, as random directions do in
many dimensions, have no small cover.  A node that would take more than
``CHILDREN`` children stays a leaf, and its points are compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

SHRINK = 1.3
LEAF = 32
CHILDREN = 64
_AT_ONCE = 256


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf  # of the kth scores of a query node's points


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = vectors - centre
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def build(vectors: np.ndarray, points: np.ndarray | None = None, centre: int = 0,
          away: np.ndarray | None = None) -> Node:
    """The tree over ``points``, rows of ``vectors``, whose distances from row ``centre`` are ``away``."""
    if points is None:
        points = np.arange(len(vectors))
        away = _distances(vectors, vectors[centre])
    node = Node(vectors[centre], float(away.max()), points)
    if len(points) <= LEAF or node.radius == 0:
        return node
    reach = node.radius / SHRINK
    cover = []
    while len(points):
        if len(cover) == CHILDREN:
            return node
        near = away <= reach
        cover.append((points[near], centre, away[near]))
        points = points[~near]
        if len(points):
            # The point furthest from the last centre opens the next child.
            centre = int(points[np.argmax(away[~near])])
            away = _distances(vectors[points], vectors[centre])
    node.children = [build(vectors, *part) for part in cover]
    return node


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0)))


class Search:
    """The ``k`` highest products of each query with the candidates, ties to the smaller id.

    Vectors hold whole numbers.  Their products are exact: computed as doubles while these can
    hold them, and as 64-bit integers above.  ``NONE`` is the score of a place without candidate."""

    NONE = -(2 ** 63 - 1)

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids = queries, query_ids, vectors, ids
        highest = _longest(queries) * _longest(vectors)
        if highest >= 2 ** 63:
            raise ValueError("products of these vectors do not fit in 64 bits")
        self.number = np.float64 if highest < 2 ** 53 else np.int64
        self.scores = np.full((len(queries), k), self.NONE, self.number)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.compared = 0
        if len(queries) and len(vectors):
            self._descend(build(queries), build(vectors))

    def _compare(self, q: Node, r: Node) -> None:
        for k in range(0, len(r.points), _AT_ONCE):
            self._compare_some(q.points, r.points[k:k + _AT_ONCE])
        q.worst = self.scores[q.points, -1].min()

    def _compare_some(self, asked: np.ndarray, held: np.ndarray) -> None:
        self.compared += len(asked) * len(held)
        ids = self.ids[held]
        products = self.queries[asked].astype(self.number, copy=False) @ self.vectors[held].astype(self.number, copy=False).T
        products[self.query_ids[asked][:, None] == ids] = self.NONE
        better = products.max(axis=1) >= self.scores[asked, -1]
        rows = asked[better]
        scores = np.concatenate([self.scores[rows], products[better]], axis=1)
        found = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.found[rows] = np.take_along_axis(found, order, axis=1)

    def _descend(self, q: Node, r: Node) -> None:
        if not q.children and not r.children:
            self._compare(q, r)
            return
        below = q.children if q.children and (q.radius >= r.radius or not r.children) else None
        if below:
            for child in below:
                child.worst = max(child.worst, q.worst)
                if self._best(child, [r])[0] >= child.worst:
                    self._descend(child, r)
            q.worst = min(child.worst for child in below)
            return
        best = self._best(q, r.children)
        for k in np.argsort(-best, kind="stable"):
            if best[k] < q.worst:
                break
            self._descend(q, r.children[k])

    @staticmethod
    def _best(q: Node, nodes: list[Node]) -> np.ndarray:
        """The highest product that any query below ``q`` can have below each of ``nodes``."""
        centres = np.stack([r.centre for r in nodes])
        radii = np.array([r.radius for r in nodes])
        lengths, length = np.sqrt(np.einsum("ij,ij->i", centres, centres)), np.linalg.norm(q.centre)
        best = centres @ q.centre + q.radius * lengths + radii * (length + q.radius)
        return best + 1e-12 * (lengths + radii) * (length + q.radius)  # covers rounding
