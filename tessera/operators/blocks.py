"""Training rows packed into matrices, and sums over all of them.

Iterative fits read the same rows again and again. They are packed once, some
thousand to a block, and cached; an iteration hands each block to NumPy as it is
instead of turning every row into Arrow anew. A pass adds up one array over all
blocks: each partition returns its own sum as a single row, and sums of sums keep
what reaches the driver small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "label binary, fold binary, x binary, indices binary, sizes binary"


class Design:
    """How a training table stores its feature vectors."""

    def __init__(self, width: int, features: str = "features", indices: str | None = None,
                 values: str | None = None):
        self.width = width
        self.features = features
        self.indices = indices
        self.values = values

    @property
    def sparse(self) -> bool:
        return self.indices is not None

    def columns(self) -> list[str]:
        return [self.indices, self.values] if self.sparse else [self.features]


@dataclass(frozen=True)
class Block:
    """Rows of one width: ``label`` and ``fold`` of each, and the features as a matrix or as their non-zeros."""

    label: np.ndarray
    fold: np.ndarray
    x: np.ndarray
    indices: np.ndarray | None
    sizes: np.ndarray | None

    def rows(self) -> int:
        return len(self.label)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each row's product with the weights of one model."""
        if self.indices is None:
            return self.x @ weights
        owner = np.repeat(np.arange(self.rows()), self.sizes)
        return np.bincount(owner, weights=self.x * weights[self.indices], minlength=self.rows())

    def weighted_sum(self, factors: np.ndarray, width: int) -> np.ndarray:
        """The sum of all rows, each times its factor."""
        if self.indices is None:
            return self.x.T @ factors
        return np.bincount(self.indices, weights=self.x * np.repeat(factors, self.sizes), minlength=width)


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(kind)


def _packer(design: Design):
    width, sparse = design.width, design.sparse

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["values" if sparse else "features"]
            sizes = _numbers(vectors.value_lengths(), np.int64)
            x = _numbers(vectors.flatten(), float)
            if not sparse and (sizes != width).any():
                raise ValueError(f"feature vectors must all have {width} values")
            yield pa.record_batch({
                "label": [_numbers(batch["label"], float).tobytes()], "fold": [_numbers(batch["fold"], np.int64).tobytes()],
                "x": [x.tobytes()],
                "indices": pa.array([_numbers(batch["indices"].flatten(), np.int64).tobytes() if sparse else None], pa.binary()),
                "sizes": pa.array([sizes.tobytes() if sparse else None], pa.binary())})

    return run


def read_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_pylist():
            label, x = np.frombuffer(row["label"]), np.frombuffer(row["x"])
            sparse = row["indices"] is not None
            yield Block(label, np.frombuffer(row["fold"], np.int64), x if sparse else x.reshape(len(label), width),
                        np.frombuffer(row["indices"], np.int64) if sparse else None,
                        np.frombuffer(row["sizes"], np.int64) if sparse else None)


def _dealt_out(blocks: DataFrame) -> DataFrame:
    """Cached blocks, dealt over the cores if they lie in few partitions, as those of a file with few row groups do."""
    filled, total = (blocks.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
                     .agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first())
    n = min(total, blocks.sparkSession.sparkContext.defaultParallelism)
    if 2 * filled > n:
        return blocks
    dealt = blocks.repartition(n).persist()
    dealt.count()
    blocks.unpersist()
    return dealt


class PackedRows:
    """A table's rows as cached blocks. Fails on feature vectors of another width than the design's."""

    #: Partial sums that one task, or the driver, adds up at most; with more partitions there are more levels.
    FAN_IN = 1000

    def __init__(self, points: DataFrame, design: Design, label: str | None = "label", fold: str | None = None):
        self.width = design.width
        names = ["indices", "values"] if design.sparse else ["features"]
        rows = points.select(*(F.col(c).alias(n) for c, n in zip(design.columns(), names)),
                             (F.col(label) if label else F.lit(0)).cast("double").alias("label"),
                             (F.col(fold) if fold else F.lit(0)).cast("long").alias("fold"))
        self.blocks = _dealt_out(rows.mapInArrow(_packer(design), SCHEMA).persist())
        self.partitions = self.blocks.rdd.getNumPartitions()

    def release(self) -> None:
        self.blocks.unpersist()

    def sum(self, of: Callable[[Block], np.ndarray], size: int) -> np.ndarray:
        """The sum of an array of ``size`` numbers over all blocks."""
        width = self.width

        def partial(batches):
            total = np.zeros(size)
            for block in read_blocks(batches, width):
                total += of(block).ravel()
            yield pa.record_batch({"total": [total.tobytes()]})

        def added(batches):
            yield pa.record_batch({"total": [sum((np.frombuffer(t) for b in batches for t in b["total"].to_pylist()),
                                                 np.zeros(size)).tobytes()]})

        sums, left = self.blocks.mapInArrow(partial, "total binary"), self.partitions
        while left > self.FAN_IN:
            left = math.ceil(left / self.FAN_IN)
            sums = sums.repartition(left).mapInArrow(added, "total binary")
        return sum((np.frombuffer(r["total"]) for r in sums.collect()), np.zeros(size))
