"""Group vectors around centres (k-means).

Centres start from a bounded sample, spread out at random with odds that grow with the
distance to those already chosen. Then every pass over the packed rows gives each centre
the mean of the vectors nearest to it, as one small sum, until hardly any vector would
change its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.blocks import Block, Design, PackedRows

#: Vectors from which the centres start. All vectors are grouped and move the centres.
SAMPLE = 10_000
STARTS = 8


def square_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T, 0.0)


def means_of(x: np.ndarray, group: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The mean of each group's vectors; a group without any keeps its centre."""
    n = np.bincount(group, minlength=len(centres))
    sums = np.stack([np.bincount(group, weights=column, minlength=len(centres)) for column in x.T], axis=1)
    return np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)


def starting_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of a few random starts, each improved on the sample."""
    rng, best = np.random.default_rng(seed), (np.inf, None)
    for _ in range(STARTS):
        centres = sample[rng.integers(len(sample), size=1)]
        while len(centres) < k:
            near = square_distances(sample, centres).min(1)
            odds = near / near.sum() if near.sum() > 0 else None
            centres = np.vstack([centres, sample[rng.choice(len(sample), p=odds)]])
        for _ in range(20):
            centres = means_of(sample, square_distances(sample, centres).argmin(1), centres)
        best = min(best, (square_distances(sample, centres).min(1).sum(), centres), key=lambda b: b[0])
    return best[1]


def fit_centres(vectors: DataFrame, width: int, k: int, seed: int = 7, settled: float = 0.001,
                max_passes: int = 300) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres that divide the vectors, the means of the groups that they make, and the groups' sizes.

    Takes a table with ``features``. Stops when at most a share ``settled`` of the vectors is
    nearer to another group's mean than to its own; fails if that takes too many passes.
    """
    chosen = vectors.select("features").orderBy(F.xxhash64("features"), "features").limit(SAMPLE).toArrow()
    sample = np.array(chosen["features"].to_pylist(), float).reshape(-1, width)
    if not len(sample):
        return np.zeros((k, width)), np.zeros((k, width)), np.zeros(k, np.int64)
    rows = PackedRows(vectors, Design(width), label=None)
    try:
        centres, before = starting_centres(sample, k, seed), None
        for _ in range(max_passes):
            def of(block: Block) -> np.ndarray:
                group = square_distances(block.x, centres).argmin(1)
                moved = group != (group if before is None else square_distances(block.x, before).argmin(1))
                sums = np.zeros((k, width + 2))
                np.add.at(sums, group, np.column_stack([block.x, np.ones(len(group)), moved]))
                return sums

            found = rows.sum(of, k * (width + 2)).reshape(k, -1)
            sizes = found[:, width]
            if before is not None and found[:, -1].sum() <= settled * sizes.sum():
                return before, centres, before_sizes
            means = np.where(sizes[:, None] > 0, found[:, :width] / np.maximum(sizes, 1)[:, None], centres)
            for empty in np.flatnonzero(sizes == 0):
                # A group that lost all its vectors starts anew, far from the others.
                distance = square_distances(sample, means).min(1)
                if distance.max() > 0:
                    means[empty] = sample[distance.argmax()]
            before, before_sizes, centres = centres, sizes.astype(np.int64), means
        raise RuntimeError(f"groups did not settle within {max_passes} passes")
    finally:
        rows.release()


def with_group(vectors: DataFrame, dividing: np.ndarray, means: np.ndarray) -> DataFrame:
    """``id``, ``segment`` (the nearest of the ``dividing`` centres) and ``distance`` to that group's mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dividing.shape[1])
            group = square_distances(x, dividing).argmin(1)
            yield pa.record_batch({"id": batch["id"], "segment": pa.array(group, pa.int32()),
                                   "distance": np.sqrt(((x - means[group]) ** 2).sum(1))})

    return vectors.select("id", "features").mapInArrow(run, "id string, segment int, distance double")
