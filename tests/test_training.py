"""Trainers: small cases with known weights, resume from saved state, quality."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import linear, metrics
from tessera.plans import training as T

# label 1: [1, 2] and [2, 0]; label 0: [-1, -1] and [0, -2]
SMALL = [([1.0, 2.0], 1.0), ([2.0, 0.0], 1.0), ([-1.0, -1.0], 0.0), ([0.0, -2.0], 0.0)]

KNOWN = [
    # loss, iterations, step, reg, intercept, weights, intercept value, iterations made
    ("logistic", 1, 1.0, 0.0, False, [0.5, 0.625], 0.0, 1),
    ("logistic", 2, 1.0, 0.0, False, [0.664582, 0.799404], 0.0, 2),
    ("logistic", 10, 0.1, 0.0, False, [0.220216, 0.269139], 0.0, 10),
    ("logistic", 1000, 1.0, 0.0, False, [1.764203, 1.855670], 0.0, 140),
    ("logistic", 10, 0.01, 0.01, False, [0.024763, 0.030883], 0.0, 10),
    ("logistic", 1, 0.01, 0.01, True, [0.003845, 0.006828], 0.997589, 1),
    ("hinge", 2, 1.0, 0.01, False, [0.992929, 1.241161], 0.0, 2),
    ("hinge", 1000, 1.0, 0.01, False, [0.837695, 1.047119], 0.0, 101),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "features array<double>, label double")


@pytest.mark.parametrize("loss,it,step,reg,icpt,w,b,made", KNOWN)
def test_known_weights(small, loss, it, step, reg, icpt, w, b, made):
    r = linear.gradient_descent(small, linear.Design(2), loss, it, step, reg, 1e-3, intercept=icpt)
    assert np.allclose(r.weights, w, atol=1e-6)
    assert r.intercept == pytest.approx(b, abs=1e-6)
    assert r.iterations == made


def test_sparse_design_equals_dense(spark, small):
    sparse = small.select(F.array(F.lit(0), F.lit(1)).alias("indices"), F.col("features").alias("values"), "label")
    a = linear.gradient_descent(small, linear.Design(2), "logistic", 20, 1.0, 0.0, 0.0)
    b = linear.gradient_descent(sparse, linear.Design(2, indices="indices", values="values"), "logistic",
                                20, 1.0, 0.0, 0.0)
    assert np.allclose(a.weights, b.weights, atol=1e-12)


def test_summed_rounds(small):
    assert linear.summed_gradient_descent(small, linear.Design(2), 1).weights == (2.0, 2.5)
    assert linear.summed_gradient_descent(small, linear.Design(2), 0).weights == (0.0, 0.0)


def test_resume_from_saved_state(small):
    state = os.path.join(tempfile.mkdtemp(prefix="state-"), "w")
    first = linear.gradient_descent(small, linear.Design(2), "logistic", 30, 1.0, 0.0, 0.0,
                                    state_path=state, persist_every=10)
    # A rerun on the same state resumes at iteration 30 and has nothing left to do.
    again = linear.gradient_descent(small, linear.Design(2), "logistic", 30, 1.0, 0.0, 0.0,
                                    state_path=state, persist_every=10)
    assert again == first
    longer = linear.gradient_descent(small, linear.Design(2), "logistic", 40, 1.0, 0.0, 0.0,
                                     state_path=state, persist_every=10)
    direct = linear.gradient_descent(small, linear.Design(2), "logistic", 40, 1.0, 0.0, 0.0)
    assert np.allclose(longer.weights, direct.weights, atol=1e-12)


def test_gradient_table_empty_is_zero(spark):
    empty = spark.createDataFrame([], "features array<double>, label double")
    rows = linear.gradient_table(empty, 3, [1.0, 2.0, 3.0]).collect()
    assert [(r.feature_idx, r.gradient, r.rows) for r in rows] == [(0, 0.0, 0), (1, 0.0, 0), (2, 0.0, 0)]


def test_converged_classifier_quality(spark, sf001):
    out = T.sex_classifier_converged(spark, sf001)
    assert T.accuracy_of(out) >= 0.85
    assert T.auc_of(out, "score") >= 0.90


def test_converged_svm_quality(spark, sf001):
    out = T.svm_classifier_converged(spark, sf001)
    assert T.accuracy_of(out) >= 0.83
    assert metrics.ranking_auc(out, "margin").first().auc >= 0.88


def test_next_month_quality(spark, sf001):
    assert T.accuracy_of(T.train_month_score_next(spark, sf001)) >= 0.85


def test_minibatch_accuracy_recomputable(spark, sf001):
    from tessera.sources.models import LinearModel

    row = T.train_logistic_minibatch(spark, sf001, iterations=40).first()
    assert row.test_accuracy >= 0.85
    pts, _ = T._standardised_sides(spark, sf001, "20260301")
    again = LinearModel("logistic", tuple(row.weights), 0.0, 0.5).transform(pts.where("side = 'test'"))
    assert T.accuracy_of(again) == pytest.approx(row.test_accuracy)


def test_saved_svm_scores_like_the_trained_one(spark, sf0001):
    from tessera.plans.profiles import snapshot_points
    from tessera.sources.models import LinearModel, load_model

    root = tempfile.mkdtemp(prefix="svm-")
    weights = T.train_save_profile_svm(spark, sf0001, iterations=20, model_path=os.path.join(root, "m"),
                                       state_path=os.path.join(root, "s"))
    trained = LinearModel("svm", tuple(r.weight for r in weights.orderBy("feature_idx").collect()), 0.0, 0.0)
    saved = load_model(spark, os.path.join(root, "m"))
    assert (saved.kind, saved.threshold, saved.weights) == ("svm", 0.0, trained.weights)
    pts = snapshot_points(spark, sf0001, "20260326")
    a = sorted((r.id, r.prediction) for r in trained.transform(pts).collect())
    b = sorted((r.id, r.prediction) for r in saved.transform(pts).collect())
    assert a == b
    with pytest.raises(Exception):
        T.train_save_profile_svm(spark, sf0001, iterations=2, model_path=os.path.join(root, "m"))


def _rows(spark, data, snapshot="20260301", mask_first=False):
    """The snapshot's points standardised with NumPy, labels, and which rows are on the training side."""
    from tessera.plans.profiles import snapshot_points

    rows = snapshot_points(spark, data, snapshot, mask_first).collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    spread = x.std(axis=0, ddof=1)
    x = np.where(spread > 0, (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1), 0.0)
    side = [int(hashlib.md5(f"11:{r.id}".encode()).hexdigest()[:8], 16) / 2**32 < 0.6 for r in rows]
    return x, y, np.array(side)


def _descend(x, y, loss, iterations, step, reg=0.0, tol=1e-3, w=None):
    """The update rule, written out for one machine."""
    w = np.zeros(x.shape[1]) if w is None else w
    for t in range(1, iterations + 1):
        m = x @ w
        r = 1 / (1 + np.exp(-m)) - y if loss == "logistic" else np.where((2 * y - 1) * m < 1, 1 - 2 * y, 0)
        new = w * (1 - step / t ** 0.5 * reg) - step / t ** 0.5 * (x.T @ r) / len(y)
        moved, w = np.linalg.norm(new - w), new
        if t > 1 and moved < tol * max(np.linalg.norm(w), 1):
            break
    return w, t


def test_training_jobs_match_numpy(spark, sf0001):
    x, y, train = _rows(spark, sf0001)
    for job, loss, reg in ((T.train_logistic, "logistic", 0.0), (T.train_svm, "hinge", 0.01)):
        got = job(spark, sf0001, iterations=15).first()
        w, made = _descend(x[train], y[train], loss, 15, 1.0, reg)
        assert np.allclose(got.weights, w, atol=1e-9) and got.iterations == made
    got = T.train_logistic_l2_intercept(spark, sf0001, iterations=15).first()
    one = np.column_stack([x, np.ones(len(y))])[train]
    w, _ = _descend(one, y[train], "logistic", 15, 0.01, 0.01, w=np.append(np.zeros(25), 1.0))
    assert np.allclose([*got.weights, got.intercept], w, atol=1e-9)
    got, w = T.train_logistic_summed(spark, sf0001, rounds=2, initial=[0.1] * 25).first(), np.full(25, 0.1)
    for _ in range(2):
        w = w - x.T @ (1 / (1 + np.exp(-(x @ w))) - y)
    assert np.allclose(got.weights, w, rtol=1e-6)


def test_training_workflow_resumes_and_scores_the_test_side(spark, sf0001, tmp_path):
    paths = {"state_path": f"{tmp_path}/state", "quarantine_path": f"{tmp_path}/rejected"}
    T.train_evaluate_profile_logistic(spark, sf0001, iterations=10, model_path=f"{tmp_path}/first", **paths)
    got = T.train_evaluate_profile_logistic(spark, sf0001, iterations=20, model_path=f"{tmp_path}/m", **paths).first()
    x, y, train = _rows(spark, sf0001, mask_first=True)
    w, _ = _descend(x[train], y[train], "logistic", 20, 1.0)
    guess = x[~train] @ w > 0
    assert np.allclose(got.weights, w, atol=1e-9) and got.weights[0] == 0.0
    assert (got.tp, got.fp) == (int((guess & (y[~train] == 1)).sum()), int((guess & (y[~train] == 0)).sum()))
    assert got.accuracy == pytest.approx((guess == y[~train]).mean())
    with pytest.raises(FileExistsError):
        T.train_evaluate_profile_logistic(spark, sf0001, model_path=f"{tmp_path}/m", **paths)


def test_unknown_sex_is_predicted_for_the_right_records(spark, tmp_path):
    value = "\t".join(["5"] + ["{}"] * 24)
    keys = ["{:016x}\tmale", "{:016x}\tFemale", "{:016x}\tunknown", "{:016x}\t", "{:016x}"]
    rows = [(k.format(i * 5 + j), value.format(*[i % 7 + j * (c % 3) for c in range(24)]), "month", "20260301")
            for i in range(30) for j, k in enumerate(keys)]
    spark.createDataFrame(rows, "key string, value string, period string, snapshot string").write.parquet(
        f"{tmp_path}/profile_records.parquet")
    got = {r.id for r in T.predict_unknown_sex(spark, str(tmp_path)).collect()}
    assert got == {f"{i * 5 + j:016x}" for i in range(30) for j in (2, 3, 4)}


def test_training_resumes_after_files_are_split_anew(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    T.train_logistic(spark, sf0001, iterations=25, tol=0.0, state_path=state)
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        further = T.train_logistic(spark, sf0001, iterations=30, tol=0.0, state_path=state).first()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    direct = T.train_logistic(spark, sf0001, iterations=30, tol=0.0).first()
    assert further.weights == pytest.approx(direct.weights, rel=1e-9)
    with pytest.raises(ValueError, match="other data"):
        T.train_logistic(spark, sf0001, snapshot="20260401", iterations=30, state_path=state)
