"""A hierarchical k-means tree over vectors, searched best bin first.

Largest inner product is turned into smallest distance: with ``M`` the
largest norm, every vector gets one more component, ``sqrt(M^2 - |x|^2)``, so
that all lie on a sphere, and a query gets a 0 there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def lift(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    """``vectors`` with the component that gives all of them the same norm."""
    rest = largest_norm**2 - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack((vectors, np.sqrt(np.maximum(rest, 0))))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T * 2 - np.einsum("ij,ij->i", centres, centres)).argmax(axis=1)


def _k_means(points: np.ndarray, k: int, random: np.random.Generator, passes: int = 8) -> np.ndarray:
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(passes):
        own = _nearest(points, centres)
        n = np.bincount(own, minlength=k)
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centres)
    return centres[np.unique(_nearest(points, centres))]


@dataclass
class VectorTree:
    """Inner nodes with their children's centres; a leaf is a number from 0."""

    largest_norm: float
    centres: list[np.ndarray] = field(default_factory=list)  # per inner node
    children: list[list[int]] = field(default_factory=list)  # node number, or -1 - leaf
    n_leaves: int = 0

    @staticmethod
    def fit(sample: np.ndarray, largest_norm: float, leaf_rows: float, branching: int = 12, seed: int = 5) -> VectorTree:
        """Split ``sample`` until a node holds at most ``leaf_rows`` of its rows."""
        tree = VectorTree(largest_norm)
        random = np.random.default_rng(seed)
        tree._split(lift(sample, largest_norm), max(leaf_rows, 4), branching, random)
        return tree

    def _split(self, points: np.ndarray, leaf_rows: float, branching: int, random: np.random.Generator) -> int:
        k = min(branching, int(np.ceil(len(points) / leaf_rows)))
        centres = _k_means(points, k, random) if k > 1 else points[:1]
        if len(centres) < 2 and self.centres:
            self.n_leaves += 1
            return -self.n_leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        if len(centres) < 2:
            self.n_leaves += 1
            self.children[node] = [-self.n_leaves] * len(centres)
            return node
        own = _nearest(points, centres)
        self.children[node] = [self._split(points[own == i], leaf_rows, branching, random) for i in range(len(centres))]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector is stored in."""
        points = lift(vectors, self.largest_norm)
        leaf = np.zeros(len(points), np.int64)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            own = _nearest(points[rows], self.centres[node])
            for i, child in enumerate(self.children[node]):
                part = rows[own == i]
                if child < 0:
                    leaf[part] = -1 - child
                elif len(part):
                    todo.append((child, part))
        return leaf

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """When the search for each query (row) comes to each leaf (column).

        A best-bin-first search follows the nearest branch seen but not taken,
        wherever in the tree it hangs. So it reaches leaves in the order of the
        farthest centre on the way to them, which is what is returned.
        """
        directions = queries * (self.largest_norm / np.sqrt(np.einsum("ij,ij->i", queries, queries)))[:, None]
        points = np.concatenate(self.centres)
        far = np.einsum("ij,ij->i", points, points) - 2 * (directions @ points[:, :-1].T)
        found = np.empty((len(queries), self.n_leaves))
        first = np.cumsum([0, *map(len, self.centres)])
        for node, children in enumerate(self.children):  # a node comes before its children
            for place, child in enumerate(children, first[node]):
                if child < 0:
                    found[:, -1 - child] = far[:, place]
                else:
                    below = slice(first[child], first[child + 1])
                    far[:, below] = np.maximum(far[:, below], far[:, place, None])
        return found
