"""Model registry, scoring and evaluation against DuckDB, brute force and small cases."""

from __future__ import annotations

import itertools
import os
import tempfile

import pytest

from conftest import assert_same_rows, duck_rows, spark_rows
from tessera.operators import metrics
from tessera.plans import models as M
from tessera.sources import models as mdl

CASES = [
    ("model_catalog", M.model_catalog, M.MODEL_CATALOG_SQL),
    ("model_weights", M.model_weights, M.MODEL_WEIGHTS_SQL),
    ("predict_logistic", M.predict_logistic, M.PREDICT_LOGISTIC_SQL),
    ("predict_svm", M.predict_svm, M.PREDICT_SVM_SQL),
    ("accuracy", M.accuracy, M.ACCURACY_SQL),
    ("confusion_counts", M.confusion_counts, M.CONFUSION_COUNTS_SQL),
    ("roc_auc_hard", M.roc_auc_hard, M.ROC_AUC_HARD_SQL),
    ("roc_auc_scores", M.roc_auc_scores, M.ROC_AUC_SCORES_SQL),
    ("micro_precision", M.micro_precision, M.MICRO_PRECISION_SQL),
    ("evaluate_saved_model_profiles", M.evaluate_saved_model_profiles, M.EVALUATE_SAVED_MODEL_PROFILES_SQL),
    ("evaluate_saved_svm_profiles", M.evaluate_saved_svm_profiles, M.EVALUATE_SAVED_SVM_PROFILES_SQL),
    ("logistic_gradient", M.logistic_gradient, M.LOGISTIC_GRADIENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data)), duck_rows(data, sql))


def test_small_evaluation_case(spark):
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "prediction double, label double")
    c = metrics.binary_counts(df).select(metrics.accuracy_col().alias("a"), metrics.hard_auc_col().alias("auc"),
                                         metrics.positive_precision_col().alias("pp")).first()
    assert c.a == pytest.approx(0.7)
    assert c.auc == pytest.approx((3 / 4 + 4 / 6) / 2)
    assert c.pp == pytest.approx(0.6)


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_ranking_auc_matches_brute_force(spark, buckets):
    import random
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 30)), float(rnd.random() < 0.4)) for _ in range(400)]
    rows += [(5.0, 1.0), (5.0, 0.0)]
    df = spark.createDataFrame(rows, "s double, label double")
    got = metrics.ranking_auc(df, "s", buckets=buckets).first()
    assert got.auc == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert got.positives + got.negatives == len(rows)
    binned = metrics.binned_auc(df, "s", bins=1000).first()
    assert binned.auc_est == pytest.approx(_brute_auc(rows), rel=0.01)


def test_ranking_auc_undefined_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.5, 1.0)], "s double, label double")
    r = metrics.ranking_auc(df, "s").first()
    assert (r.positives, r.negatives, r.auc) == (2, 0, None)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = M.roc_auc_scores(spark, sf001).first().auc
    est = M.approx_auc_binned(spark, sf001).first().auc_est
    assert est == pytest.approx(exact, rel=0.01)


def test_save_round_trip_and_no_overwrite(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    got = M.model_save_round_trip(spark, sf001, path=path).first()
    src = M.saved_model(spark, sf001, M.STANDARDISED_MODEL)
    assert mdl.LinearModel.from_row(got) == src
    with pytest.raises(Exception):
        src.save(spark, path)
    assert mdl.load_model(spark, path) == src


def test_compare_saved_models(spark, sf001):
    rows = {r.model_id: r for r in M.compare_saved_models(spark, sf001).collect()}
    assert "lr-month-narrow" not in rows and "lr-libsvm" not in rows
    raw = M.evaluate_saved_model_profiles(spark, sf001).first()
    assert rows["lr-month-raw"].accuracy == pytest.approx(raw.accuracy)
    assert rows["lr-month-raw"].auc_hard == pytest.approx(raw.auc)
    # Probabilities saturate and tie where margins do not, so compare with the margin's area.
    auc = metrics.ranking_auc(M.held_out_scored(spark, sf001), "margin").first().auc
    assert rows["lr-month-raw"].auc_margin == pytest.approx(auc, abs=1e-6)


def test_write_predictions_round_trip(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="preds-"), "out")
    back = M.write_profile_predictions(spark, sf001, path=path)
    src = M.held_out_scored(spark, sf001).select("features", "prediction")
    assert sorted(spark_rows(back)) == sorted(spark_rows(src))
    with pytest.raises(Exception):
        M.write_profile_predictions(spark, sf001, path=path)


def test_width_is_checked(spark, sf001):
    with pytest.raises(ValueError):
        M.evaluate_saved_model_profiles(spark, sf001, model_id="lr-month-narrow")
    with pytest.raises(ValueError):
        M.predict_logistic(spark, sf001, model_id="svm-week")
