"""Logistic regression with an L2 penalty, many models at once.

A model minimises (mean loss of its rows) + penalty / 2 * |w|^2, without a penalty on the
intercept. Newton's method needs a handful of passes. Each pass gives every model its loss,
gradient and curvature over the same packed rows, so twenty models for cross-validation
read the table as often as one. The curvature has a number for each two features, so this
is for tables of some hundred features at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tessera.operators.blocks import Block, PackedRows


@dataclass(frozen=True)
class Fit:
    """A penalty, and the fold whose rows the model doesn't see (None: it sees all)."""

    penalty: float
    left_out: int | None = None


def row_losses(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """``-ln`` of the probability that a margin gives to the row's label."""
    return np.logaddexp(0.0, np.where(label == 1.0, -margin, margin))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _seen(block: Block, fit: Fit) -> np.ndarray:
    return np.ones(block.rows(), bool) if fit.left_out is None else block.fold != fit.left_out


def _require_both_labels(rows: PackedRows, fits: Sequence[Fit]) -> np.ndarray:
    """Rows of each fit; fails if all of them have one label."""
    def count(block: Block) -> np.ndarray:
        seen = np.array([_seen(block, f) for f in fits])
        return np.stack([seen.sum(1), seen @ block.label])

    n, positive = rows.sum(count, 2 * len(fits)).reshape(2, -1)
    for fit, total, ones in zip(fits, n, positive):
        if ones in (0, total):
            raise ValueError(f"all {int(total)} rows have one label (fold {fit.left_out} left out)")
    return n


def fit_penalised(rows: PackedRows, fits: Sequence[Fit], tolerance: float = 1e-12, max_passes: int = 100) -> np.ndarray:
    """Weights of each fit, the intercept last. Fails if a fit has rows of one label only, or doesn't settle."""
    n, width = _require_both_labels(rows, fits), rows.width + 1
    penalties = np.array([f.penalty for f in fits])[:, None] * (np.arange(width) < rows.width)
    w = np.zeros((len(fits), width))
    good, good_loss, step = w.copy(), np.full(len(fits), np.inf), np.zeros_like(w)
    size = 1 + width + width * width
    for _ in range(max_passes):
        at = w.copy()

        def of(block: Block) -> np.ndarray:
            x, out = _with_one(block.x), np.zeros((len(fits), size))
            for m, fit in enumerate(fits):
                seen = _seen(block, fit)
                margin = x @ at[m]
                chance = 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))
                out[m, 0] = row_losses(margin, block.label)[seen].sum()
                out[m, 1:width + 1] = x.T @ (seen * (chance - block.label))
                out[m, width + 1:] = (x.T @ (x * (seen * chance * (1 - chance))[:, None])).ravel()
            return out

        found = rows.sum(of, len(fits) * size).reshape(len(fits), size) / n[:, None]
        loss = found[:, 0] + (penalties * w * w).sum(1) / 2
        left = 0.0
        for m in range(len(fits)):
            if loss[m] > good_loss[m] * (1 + 1e-13):  # too far: take half of the last step
                step[m] /= 2
                left = max(left, np.abs(step[m]).max())
            else:
                good[m], good_loss[m] = w[m], loss[m]
                gradient = found[m, 1:width + 1] + penalties[m] * w[m]
                curvature = found[m, width + 1:].reshape(width, width) + np.diag(penalties[m])
                step[m] = -np.linalg.lstsq(curvature, gradient, rcond=None)[0]
                left = max(left, float(-gradient @ step[m]))
            w[m] = good[m] + step[m]
        if left < tolerance:
            return good
    raise RuntimeError(f"the fit did not settle within {max_passes} passes")


def unseen_losses(rows: PackedRows, fits: Sequence[Fit], weights: np.ndarray) -> np.ndarray:
    """For each fit, the number of rows that it didn't see and the sum of their losses."""
    def of(block: Block) -> np.ndarray:
        x = _with_one(block.x)
        unseen = [~_seen(block, f) for f in fits]
        return np.array([[u.sum(), row_losses(x[u] @ w, block.label[u]).sum()] for u, w in zip(unseen, weights)])

    return rows.sum(of, 2 * len(fits)).reshape(-1, 2)
