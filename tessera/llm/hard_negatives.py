"""Mine hard negatives: vectors of another label that are close to an anchor, but less close than its positives.

All vectors are sorted into the leaves of a search tree and packed, some thousand to a
row. Anchors are packed too, neighbours together. A block of anchors meets the leaves that
the tree can't rule out for it, and one matrix product scores all its pairs with a block of
a leaf, so scores are exact. Each task keeps only the best rows of each anchor.

There are three searches: each anchor's own leaf gives a first bound on its positives, the
second finds the true positives, and the third finds negatives in a window under each one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.split_tree import MOST_SPLITS, SplitTree
from tessera.session import written

#: Vectors from which the split points are chosen. Every vector is indexed.
SAMPLE = 4096
LEAF_ROWS = 2048
ANCHOR_ROWS = 1024


class Shape:
    """How vectors become matrices: scaled, rounded down, short ones filled up with zeros."""

    def __init__(self, scale: float, width: int = 0, radius: float = 0.0):
        self.scale, self.width, self.radius = scale, width, radius
        # No sum within an inner product exceeds the squared radius, so these floats hold it exactly.
        self.kind = "<f4" if radius ** 2 < 1 << 24 else "<f8"

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        out = np.zeros((len(vectors), max(self.width, int(sizes.max(initial=0)))))
        out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(self.scale * vectors.flatten().to_numpy().astype(float))
        return out


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that have all three, with finite numbers only; one row per id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    one = F.min(F.struct("label", "vector")).alias("one")
    return (rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
            .groupBy(F.col("id").cast("long").alias("id")).agg(one).select("id", F.col("one.label").cast("long").alias("label"), "one.vector"))


def measured(vectors: DataFrame, scale: float) -> tuple[int, Shape]:
    """The number of vectors, their width and the length of the longest."""
    def run(batches):
        for batch in batches:
            x = Shape(scale).matrix(batch["vector"])
            yield pa.record_batch({"n": [len(x)], "width": [x.shape[1]], "square": [float((x * x).sum(1).max(initial=0))]})

    found = vectors.select("vector").mapInArrow(run, "n long, width long, square double")
    n, width, square = found.agg(F.sum("n"), F.max("width"), F.max("square")).first()
    return n or 0, Shape(scale, width or 0, math.sqrt(square or 0))


def by_leaf(vectors: DataFrame, tree: SplitTree, shape: Shape) -> DataFrame:
    """``vectors`` with their ``leaf``, neighbours in one partition; a large leaf may fill several."""
    def run(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(shape.matrix(batch["vector"]))))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{schema}, leaf long").repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id")


def packed_leaves(vectors: DataFrame, tree: SplitTree, shape: Shape) -> DataFrame:
    """Blocks of vectors of one leaf: ``leaf`` and, as bytes, ``ids``, ``labels`` and ``vectors``."""
    def run(batches):
        for batch in batches:
            leaf = batch["leaf"].to_numpy()
            starts = np.flatnonzero(np.diff(leaf, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(leaf)]):
                for a in range(start, stop, LEAF_ROWS):
                    part = batch.slice(a, min(LEAF_ROWS, stop - a))
                    yield pa.record_batch({"leaf": [int(leaf[start])], **{
                        f"{c}s": [part[c].to_numpy().astype("<i8").tobytes()] for c in ("id", "label")},
                        "vectors": [shape.matrix(part["vector"]).astype(shape.kind).tobytes()]})

    return written(by_leaf(vectors, tree, shape).mapInArrow(run, "leaf long, ids binary, labels binary, vectors binary"), "leaves")


def sibling_ranges(leaves: DataFrame, tree: SplitTree, shape: Shape) -> list:
    """The distances from each split point to its siblings' vectors; at most one row for each two siblings."""
    def run(batches):
        for batch in batches:
            for leaf, vectors in zip(batch["leaf"].to_pylist(), batch["vectors"].to_pylist()):
                rows = tree.ranges_of(leaf, np.frombuffer(vectors, shape.kind).reshape(-1, shape.width))
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["node", "split", "child", "low", "high"])

    found = leaves.select("leaf", "vectors").mapInArrow(run, "node long, split long, child long, low double, high double")
    return found.groupBy("node", "split", "child").agg(F.min("low"), F.max("high")).collect()


def packed_anchors(anchors: DataFrame, tree: SplitTree, shape: Shape, at_home: bool) -> DataFrame:
    """Blocks of anchors with their windows, and the leaves to ``visit``: their own, or all that the tree leaves over."""
    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, ANCHOR_ROWS):
                part = batch.slice(a, ANCHOR_ROWS)
                x = shape.matrix(part["vector"])
                lows, highs = (np.array(part[c].to_pylist(), float).reshape(len(x), -1) for c in ("lows", "highs"))
                visit = np.unique(part["leaf"].to_numpy()) if at_home else tree.leaves_within(x, lows, highs)
                yield pa.record_batch({
                    **{f"{c}s": [part[c].to_numpy().astype("<i8").tobytes()] for c in ("id", "label")},
                    "vectors": [x.astype(shape.kind).tobytes()], "lows": [lows.tobytes()], "highs": [highs.tobytes()],
                    "visit": pa.array([visit.tolist()], pa.list_(pa.int64()))})

    packed = by_leaf(anchors, tree, shape).mapInArrow(
        run, "ids binary, labels binary, vectors binary, lows binary, highs binary, visit array<long>")
    return written(packed.select(*(F.col(c).alias(f"anchor_{c}") for c in packed.columns)), "anchors")


class Best:
    """The best ``k`` vectors that a block of anchors has met so far, for each window."""

    def __init__(self, block: dict, shape: Shape, same_label: bool, k: int):
        self.ids, self.labels = (np.frombuffer(block[f"anchor_{c}"], "<i8") for c in ("ids", "labels"))
        self.vectors = np.frombuffer(block["anchor_vectors"], shape.kind).reshape(len(self.ids), -1)
        self.lows, self.highs = (np.frombuffer(block[f"anchor_{c}"]).reshape(len(self.ids), -1) for c in ("lows", "highs"))
        self.same_label, self.k = same_label, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))] * self.lows.shape[1]
        self.bounds = self.lows.copy()

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors @ vectors.T
        fits = ((self.labels[:, None] == labels) == self.same_label) & (self.ids[:, None] != ids)
        for w in range(len(self.found)):
            row, column = np.nonzero(fits & (scores >= self.bounds[:, w, None]) & (scores <= self.highs[:, w, None]))
            row, score, other = (np.concatenate(p) for p in zip(
                self.found[w], (row, scores[row, column].astype(float), ids[column])))
            order = np.lexsort((other, -score, row))
            row, score, other = row[order], score[order], other[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            self.bounds[row[place == self.k - 1], w] = score[place == self.k - 1]
            self.found[w] = tuple(x[place < self.k] for x in (row, score, other))

    def rows(self) -> pa.RecordBatch:
        window = np.repeat(np.arange(len(self.found)), [len(f[0]) for f in self.found])
        row, score, other = (np.concatenate(p) for p in zip(*self.found))
        return pa.record_batch({"anchor_id": self.ids[row], "window": window, "id": other, "score": score.astype(np.int64)})


def search(anchors: DataFrame, leaves: DataFrame, tree: SplitTree, shape: Shape, same_label: bool, k: int,
           at_home: bool = False) -> DataFrame:
    """The best ``k`` vectors in each window of each anchor: ``anchor_id``, ``window``, ``id``, ``score``, ``rank``.

    ``anchors`` has ``id``, ``label``, ``vector`` and equally long arrays ``lows`` and ``highs``.
    """
    def run(batches):
        best = {}
        for batch in batches:
            for pair in batch.to_pylist():
                block = best.get(pair["anchor_ids"])
                if block is None:
                    block = best[pair["anchor_ids"]] = Best(pair, shape, same_label, k)
                ids, labels = (np.frombuffer(pair[c], "<i8") for c in ("ids", "labels"))
                block.add(ids, labels, np.frombuffer(pair["vectors"], shape.kind).reshape(len(ids), -1))
        for block in best.values():
            yield block.rows()

    blocks = packed_anchors(anchors, tree, shape, at_home)
    met = leaves.join(blocks, F.array_contains("anchor_visit", F.col("leaf"))).drop("leaf", "anchor_visit")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return (met.mapInArrow(run, "anchor_id long, window long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: float = 256.0) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Takes ``id``, ``label`` and ``vector`` (an array of numbers) and a condition on ``id``
    that tells the anchors. Numbers become ``floor(scale * x)``, and the score of two vectors
    is their inner product. An anchor's positives are the best ``positives`` other rows of its
    label. Negatives have another label and a score between ``least_percent`` and
    ``most_percent`` of the positive's. Returns the best ``negatives`` for each anchor and
    positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; equal scores go by id.

    Rows with a null id, label or vector, or with a null or infinite number in it, take no part.
    Of rows with the same id the one with the least label and vector counts. Missing numbers of
    a shorter vector are zeros. Scores are exact up to 2^53. An empty table gives an empty result.
    """
    vectors = written(usable_vectors(rows), "vectors")
    n, shape = measured(vectors, scale)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    points = shape.matrix(sample) if n else np.zeros((1, shape.width))
    tree = SplitTree(points, shape.radius, min(MOST_SPLITS, max(2, math.ceil(math.sqrt(n / LEAF_ROWS)))))
    leaves = packed_leaves(vectors, tree, shape)
    tree.keep_ranges(sibling_ranges(leaves, tree, shape))

    anchors = vectors.where(is_anchor)
    every = F.array(F.lit(float("inf")))
    first = search(anchors.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", every),
                   leaves, tree, shape, True, positives, at_home=True)
    bound = first.where(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), F.col("score").cast("double").alias("bound"))
    bounded = anchors.join(bound, "id", "left").select(
        "id", "label", "vector", F.array(F.coalesce("bound", F.lit(float("-inf")))).alias("lows"), every.alias("highs"))
    closest = written(search(bounded, leaves, tree, shape, True, positives).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")

    scores = closest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("best"))

    def ends(percent: int, rounded, missing: float) -> Column:
        # An anchor with fewer positives has empty windows in their place.
        return F.expr(f"transform(sequence(0, {positives - 1}), i -> coalesce(CAST({rounded}("
                      f"get(best, i).positive_score * {percent} / 100.0D) AS DOUBLE), {missing}D))")

    windows = anchors.join(scores, "id").select(
        "id", "label", "vector", ends(least_percent, "ceil", 1.0).alias("lows"), ends(most_percent, "floor", 0.0).alias("highs"))
    found = search(windows, leaves, tree, shape, False, negatives)
    return found.join(closest, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
