"""A search tree of split points that stores how far each one lies from its siblings' subtrees.

Each level divides its vectors among split points, every vector going to the nearest. For
each split point the least and the greatest distance to the vectors of each sibling are
kept. A search for vectors within a range of distances from a query passes over every
sibling that these ranges rule out by the triangle inequality, and looks at all vectors of
the leaves that remain, so nothing is missed.

Searches here go by inner product. With one more coordinate all stored vectors get the
same length, and a query's distance to them then only depends on the inner product.
"""

from __future__ import annotations

import numpy as np

#: Split points of a node at most; two levels, so the tree has at most the square of it leaves.
MOST_SPLITS = 32
#: Distances may be off by rounding.
SLACK = 1e-3


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :] - 2 * a @ np.swapaxes(b, -1, -2)
    return np.sqrt(np.maximum(squares, 0))


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the points that lie far from each other, the last repeated if there are fewer."""
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen + chosen[-1:] * (n - len(chosen))]


class SplitTree:
    """Two levels of split points, chosen from a sample of vectors of length ``radius`` at most."""

    def __init__(self, sample: np.ndarray, radius: float, splits: int):
        self.radius, self.splits = radius, splits
        sample = self.stored(sample)
        self.top = spread_out(sample, splits)
        home = distances(sample, self.top).argmin(1)
        self.below = np.stack([spread_out(sample[home == i] if (home == i).any() else self.top[i:i + 1], splits)
                               for i in range(splits)])
        self.low = np.full((splits + 1, splits, splits), np.inf)
        self.high = np.full((splits + 1, splits, splits), -np.inf)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.radius ** 2 - (vectors.astype(float) ** 2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        points = self.stored(vectors)
        top = distances(points, self.top).argmin(1)
        leaf = np.zeros(len(points), np.int64)
        for i in np.unique(top):
            leaf[top == i] = i * self.splits + distances(points[top == i], self.below[i]).argmin(1)
        return leaf

    def ranges_of(self, leaf: int, vectors: np.ndarray) -> list[tuple[int, int, int, float, float]]:
        """Least and greatest distance from a leaf's vectors to the split points of both levels.

        Rows are node, split point, child, low, high; the node 0 is the root.
        """
        above, child = divmod(leaf, self.splits)
        points, found = self.stored(vectors), []
        for node, splits, inside in ((0, self.top, above), (above + 1, self.below[above], child)):
            d = distances(points, splits)
            found += [(node, i, inside, float(a), float(b)) for i, (a, b) in enumerate(zip(d.min(0), d.max(0)))]
        return found

    def keep_ranges(self, rows) -> None:
        for node, split, child, low, high in rows:
            self.low[node, split, child], self.high[node, split, child] = low, high

    def leaves_within(self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Leaves that may hold a vector whose inner product with a query lies in one of its windows.

        ``lows`` and ``highs`` have a row for each query and a column for each window.
        """
        queries = np.column_stack([queries, np.zeros(len(queries))])
        squares = (queries ** 2).sum(1)[:, None] + self.radius ** 2
        near = np.sqrt(np.maximum(squares - 2 * highs, 0)) - SLACK
        far = np.sqrt(np.maximum(squares - 2 * lows, 0)) + SLACK

        def reached(node: int, splits: np.ndarray) -> np.ndarray:
            d = distances(queries, splits)[:, :, None]
            least = np.maximum(d - self.high[node], self.low[node] - d).max(1)
            most = (d + self.high[node]).min(1)
            return ((least[:, None] <= far[:, :, None]) & (most[:, None] >= near[:, :, None])
                    & (lows <= highs)[:, :, None])

        top = reached(0, self.top)
        return np.concatenate([i * self.splits + np.flatnonzero((top[:, :, i, None] & reached(i + 1, self.below[i])).any((0, 1)))
                               for i in range(self.splits) if top[:, :, i].any()] or [np.zeros(0, np.int64)])
