"""Training binary linear classifiers by gradient descent on DataFrames.

Each iteration is one pass over the cached training rows: every row
contributes ``residual * x`` for the current weights, partitions sum their rows,
and only per-feature sums come back to the driver, which applies the update
rule:

    eta = step / sqrt(t)
    w'  = w * (1 - eta * reg) - eta * mean_gradient
    stop from t = 2 on when |w' - w| < tol * max(|w'|, 1)    (Euclidean norms)

Losses: ``logistic`` (residual sigmoid(w.x) - label) and ``hinge`` (residual
-y when y * w.x < 1, y = 2 * label - 1). An intercept is a trailing constant
feature 1.0 whose weight starts at 1.0 and is penalised like the others.

The rows are packed into matrices once (see :mod:`tessera.operators.blocks`), dense
``features ARRAY<DOUBLE>`` or sparse ``indices``/``values``, where the work follows the
non-zeros. The plan is the same at every iteration (the weights travel with the task
closure), so Spark compiles it once instead of once per iteration.

With ``state_path`` the weights are appended to a small table every
``persist_every`` iterations, and a rerun with the same path resumes from the
last saved iteration. The state is tied to the parameters and to ``source``, the table
that the points were made from: standardised features may differ in their last digits
from run to run, as sums depend on how files are split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import dense_dot, sigmoid
from tessera.operators.blocks import Block, Design, PackedRows
from tessera.session import bind_state, glob_paths

LOSSES = ("logistic", "hinge")


@dataclass(frozen=True)
class TrainResult:
    weights: tuple[float, ...]
    intercept: float
    iterations: int


def residual(loss: str, margin: Column, label: Column) -> Column:
    """Per-row factor of the loss gradient: gradient = residual * x."""
    if loss == "logistic":
        return sigmoid(margin) - label
    if loss == "hinge":
        y = label * 2.0 - 1.0
        return F.when(y * margin < 1.0, -y).otherwise(F.lit(0.0))
    if loss == "summed_logistic":
        y = label * 2.0 - 1.0
        return y * (sigmoid(y * margin) - 1.0)
    raise ValueError(f"unknown loss {loss!r}")


def _residual_np(loss: str, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    if loss == "logistic":
        return 1.0 / (1.0 + np.exp(-margin)) - label
    y = label * 2.0 - 1.0
    if loss == "hinge":
        return np.where(y * margin < 1.0, -y, 0.0)
    if loss == "summed_logistic":
        return y * (1.0 / (1.0 + np.exp(-y * margin)) - 1.0)
    raise ValueError(f"unknown loss {loss!r}")


def gradient_sums(rows: PackedRows, loss: str, weights: Sequence[float], intercept: float | None,
                  share: float = 1.0, seed: int = 0) -> tuple[np.ndarray, float, int]:
    """``(sum of residual * x, sum of residual, rows)`` for the given weights.

    With a ``share`` below 1, each row takes part with this chance.
    """
    w, b, width = np.asarray(weights, dtype=float), float(intercept or 0.0), rows.width

    def of(block: Block) -> np.ndarray:
        r = _residual_np(loss, block.times(w) + b, block.label)
        n = len(r)
        if share < 1.0:
            # The rows themselves seed the choice, so each block and partition draws its own.
            drawn = np.random.default_rng([seed, crc32(block.x.tobytes())]).random(len(r)) < share
            r, n = r * drawn, drawn.sum()
        return np.concatenate([block.weighted_sum(r, width), [r.sum(), n]])

    *g, rs, n = rows.sum(of, width + 2)
    return np.array(g), float(rs), int(n)


def _load_state(spark: SparkSession, state_path: str | None):
    if not state_path or not glob_paths(spark, f"{state_path}/part-*"):
        return None
    return spark.read.parquet(state_path).orderBy(F.desc("t")).first()


def _save_state(spark: SparkSession, state_path: str, t: int, w: np.ndarray, b: float | None,
                converged: bool) -> None:
    df = spark.createDataFrame([(t, [float(v) for v in w], b, converged)],
                               "t int, weights array<double>, intercept double, converged boolean")
    df.coalesce(1).write.mode("append").parquet(state_path)


def gradient_descent(points: DataFrame, design: Design, loss: str = "logistic",
                     iterations: int = 100, step: float = 1.0, reg: float = 0.0,
                     tol: float = 1e-3, intercept: bool = False, batch_fraction: float = 1.0,
                     seed: int = 42, label: str = "label", state_path: str | None = None,
                     persist_every: int = 25, source: DataFrame | None = None) -> TrainResult:
    """Full-batch (or mini-batch) gradient descent with the schedule above."""
    if loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}")
    spark = points.sparkSession
    rows = PackedRows(points, design, label)
    try:
        w = np.zeros(design.width)
        b = 1.0 if intercept else None
        start, done = 1, False
        if state_path:
            bind_state(points if source is None else source, state_path, loss=loss, width=design.width, step=step, reg=reg, tol=tol,
                       intercept=intercept, batch_fraction=batch_fraction, seed=seed)
        state = _load_state(spark, state_path)
        if state is not None:
            w = np.array(state["weights"], dtype=float)
            b = state["intercept"] if intercept else None
            start, done = state["t"] + 1, bool(state["converged"])
        t = start - 1
        while not done and t < iterations:
            t += 1
            g, gb, n = gradient_sums(rows, loss, w, b, batch_fraction, seed + t)
            if n == 0:
                if batch_fraction >= 1.0:  # no rows at all: nothing to update
                    t -= 1
                    break
                continue
            eta = step / math.sqrt(t)
            shrink = 1.0 - eta * reg
            w_new = w * shrink - eta * (g / n)
            b_new = None if b is None else b * shrink - eta * (gb / n)
            if t > 1:
                old = np.append(w, b) if b is not None else w
                new = np.append(w_new, b_new) if b_new is not None else w_new
                done = bool(np.linalg.norm(new - old) < tol * max(np.linalg.norm(new), 1.0))
            w, b = w_new, b_new
            if state_path and (done or t % persist_every == 0 or t == iterations):
                _save_state(spark, state_path, t, w, b, done)
        return TrainResult(tuple(float(v) for v in w), float(b) if b is not None else 0.0, t)
    finally:
        rows.release()


def summed_gradient_descent(points: DataFrame, design: Design, rounds: int = 5,
                            initial: Sequence[float] | None = None, label: str = "label") -> TrainResult:
    """Rounds of ``w -= sum(x * y * (sigmoid(y * w.x) - 1))``: no averaging, step or stopping."""
    packed = PackedRows(points, design, label)
    try:
        w = np.zeros(design.width) if initial is None else np.array(initial, dtype=float)
        for _ in range(rounds):
            g, _, _ = gradient_sums(packed, "summed_logistic", w, None)
            w = w - g
        return TrainResult(tuple(float(v) for v in w), 0.0, rounds)
    finally:
        packed.release()


def gradient_table(points: DataFrame, width: int, weights: Sequence[float], loss: str = "summed_logistic",
                   features: str = "features", label: str = "label") -> DataFrame:
    """``feature_idx, gradient, rows``: the summed gradient as a table, one lazy aggregate.

    Every feature has a row, with gradient 0.0 when there are no rows.
    """
    r = residual(loss, dense_dot(features, weights), F.col(label))
    x = F.col(features)
    agg = points.select(r.alias("r"), x.alias("x")).agg(
        F.count("*").alias("rows"),
        F.array(*[F.coalesce(F.sum(F.col("r") * F.col("x")[i]), F.lit(0.0)) for i in range(width)]).alias("g"))
    return agg.select(F.posexplode("g").alias("feature_idx", "gradient"), "rows").select(
        F.col("feature_idx").cast("int"), "gradient", "rows")
