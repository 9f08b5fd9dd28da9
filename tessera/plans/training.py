"""Training jobs: linear classifiers of reported sex from channel shares.

The gradient-descent trainers reproduce the profile jobs' update rule (see
:mod:`tessera.operators.linear`); each iteration is one Spark aggregate over
the cached training side. The ``*_converged`` jobs instead fit regularised
models to convergence with Spark ML's quasi-Newton solvers, which aggregate
gradients across the cluster themselves, and then score with the same
constant-weight projection as every other model.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import key_number
from tessera.operators import linear, metrics, stats
from tessera.operators import split as splits
from tessera.operators.blocks import PackedRows
from tessera.operators.penalised import Fit, fit_penalised, unseen_losses
from tessera.plans.models import WEEKLY_SNAPSHOT
from tessera.plans.profiles import DEFAULT_SNAPSHOT, snapshot_points, snapshot_records
from tessera.session import path_exists, scratch_path
from tessera.sources import profiles as prof
from tessera.sources.models import LinearModel
from tessera.sources.profiles import PROFILE_WIDTH
from tessera.sources.tables import read_table

NEXT_MONTH = "20260401"
DENSE = linear.Design(PROFILE_WIDTH)


def _weights_frame(spark: SparkSession, result: linear.TrainResult, with_intercept: bool = False) -> DataFrame:
    if with_intercept:
        return spark.createDataFrame([(list(result.weights), result.intercept, result.iterations)],
                                     "weights array<double>, intercept double, iterations int")
    return spark.createDataFrame([(list(result.weights), result.iterations)],
                                 "weights array<double>, iterations int")


def _standardised_sides(spark, data_dir, snapshot, mask_first=False):
    """Points standardised on all valid rows, with the keyed split applied."""
    pts = snapshot_points(spark, data_dir, snapshot, mask_first)
    scaler = stats.fit_scaler(pts)
    return splits.with_side(scaler.transform(pts)), scaler


def train_logistic(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                   iterations: int = 100, step: float = 1.0, reg: float = 0.0, tol: float = 1e-3,
                   state_path: str | None = None) -> DataFrame:
    """Full-batch logistic regression on the standardised training side: ``weights, iterations``."""
    pts, _ = _standardised_sides(spark, data_dir, snapshot)
    r = linear.gradient_descent(pts.where(F.col("side") == "train"), DENSE, "logistic", iterations,
                                step, reg, tol, state_path=state_path, source=snapshot_records(spark, data_dir, snapshot))
    return _weights_frame(spark, r)


def train_logistic_l2_intercept(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                                iterations: int = 1000, step: float = 0.01, reg: float = 0.01,
                                tol: float = 1e-3, state_path: str | None = None) -> DataFrame:
    """Logistic regression with L2 penalty and an intercept (its weight starts at 1.0)."""
    pts, _ = _standardised_sides(spark, data_dir, snapshot)
    r = linear.gradient_descent(pts.where(F.col("side") == "train"), DENSE, "logistic", iterations,
                                step, reg, tol, intercept=True, state_path=state_path,
                                source=snapshot_records(spark, data_dir, snapshot))
    return _weights_frame(spark, r, with_intercept=True)


def train_svm(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
              iterations: int = 100, step: float = 1.0, reg: float = 0.01, tol: float = 1e-3,
              state_path: str | None = None) -> DataFrame:
    """Linear SVM by subgradient descent with L2 penalty on the standardised training side."""
    pts, _ = _standardised_sides(spark, data_dir, snapshot)
    r = linear.gradient_descent(pts.where(F.col("side") == "train"), DENSE, "hinge", iterations,
                                step, reg, tol, state_path=state_path, source=snapshot_records(spark, data_dir, snapshot))
    return _weights_frame(spark, r)


def train_logistic_summed(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                          rounds: int = 5, initial: list[float] | None = None) -> DataFrame:
    """Rounds of subtracting the summed, unaveraged logistic gradient, from ``initial`` (else zero) weights."""
    pts, _ = _standardised_sides(spark, data_dir, snapshot)
    r = linear.summed_gradient_descent(pts, DENSE, rounds, initial)
    return spark.createDataFrame([(list(r.weights),)], "weights array<double>")


def train_logistic_minibatch(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                             iterations: int = 200, step: float = 1.0, batch_fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """Mini-batch logistic regression (each step on ~10% of the training side) and test accuracy."""
    pts, _ = _standardised_sides(spark, data_dir, snapshot)
    r = linear.gradient_descent(pts.where(F.col("side") == "train"), DENSE, "logistic", iterations,
                                step, 0.0, 0.0, batch_fraction=batch_fraction, seed=seed)
    model = LinearModel("logistic", r.weights, 0.0, 0.5)
    test = model.transform(pts.where(F.col("side") == "test"))
    c = metrics.binary_counts(test)
    return c.select(F.array(*[F.lit(float(w)) for w in r.weights]).alias("weights"),
                    metrics.accuracy_col().alias("test_accuracy"))


def _require_new(spark: SparkSession, path: str | None) -> None:
    """Fail before a long training run when its model could not be saved."""
    if path and path_exists(spark, path):
        raise FileExistsError(f"{path} exists already; models are saved to new folders")


def _write_quarantine(records: DataFrame, path: str, resumable: bool, mask_first: bool = False) -> None:
    """Write the rejected records once; a resumed run keeps what a stopped one completed."""
    if not (resumable and path_exists(records.sparkSession, f"{path}/_SUCCESS")):
        prof.profile_quarantine(records, mask_first=mask_first).write.mode("error").parquet(path)


def train_evaluate_profile_logistic(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                                    iterations: int = 1000, step: float = 1.0, tol: float = 1e-3,
                                    model_path: str | None = None, quarantine_path: str | None = None,
                                    state_path: str | None = None) -> DataFrame:
    """Standardise masked points, train on the 60% side, save the model with its scaler, evaluate.

    Returns one row: ``tp, tn, fp, fn, accuracy, auc`` (hard), ``weights``.
    """
    _require_new(spark, model_path)
    _write_quarantine(snapshot_records(spark, data_dir, snapshot),
                      quarantine_path or scratch_path(spark, "train-evaluate-quarantine"), bool(state_path), True)
    pts, scaler = _standardised_sides(spark, data_dir, snapshot, mask_first=True)
    state_path = state_path or scratch_path(spark, "train-evaluate-state")
    r = linear.gradient_descent(pts.where(F.col("side") == "train"), DENSE, "logistic", iterations, step, 0.0, tol,
                                state_path=state_path,
                                source=snapshot_records(spark, data_dir, snapshot).withColumn("masked", F.lit(True)))
    model = LinearModel("logistic", r.weights, 0.0, 0.5, scaler.mean, scaler.std, model_id="profile-logistic")
    model.save(spark, model_path or scratch_path(spark, "profile-logistic-model"))
    # The training rows are already standardised; score them with the bare weights.
    bare = LinearModel("logistic", r.weights, 0.0, 0.5)
    c = metrics.binary_counts(bare.transform(pts.where(F.col("side") == "test")))
    return c.select("tp", "tn", "fp", "fn", metrics.accuracy_col().alias("accuracy"),
                    metrics.hard_auc_col().alias("auc"),
                    F.array(*[F.lit(float(w)) for w in r.weights]).alias("weights"))


def train_save_profile_svm(spark: SparkSession, data_dir: str, snapshot: str = WEEKLY_SNAPSHOT,
                           iterations: int = 1000, step: float = 1.0, reg: float = 0.01, tol: float = 1e-3,
                           model_path: str | None = None, quarantine_path: str | None = None,
                           state_path: str | None = None) -> DataFrame:
    """Train a linear SVM on all unscaled points of a weekly snapshot and save it (threshold 0.0)."""
    _require_new(spark, model_path)
    _write_quarantine(snapshot_records(spark, data_dir, snapshot),
                      quarantine_path or scratch_path(spark, "train-svm-quarantine"), bool(state_path))
    pts = snapshot_points(spark, data_dir, snapshot)
    state_path = state_path or scratch_path(spark, "train-svm-state")
    r = linear.gradient_descent(pts, DENSE, "hinge", iterations, step, reg, tol, state_path=state_path,
                                source=snapshot_records(spark, data_dir, snapshot))
    model = LinearModel("svm", r.weights, 0.0, 0.0, model_id="profile-svm")
    model.save(spark, model_path or scratch_path(spark, "profile-svm-model"))
    return spark.createDataFrame(list(enumerate(float(w) for w in r.weights)), "feature_idx int, weight double")


FOLDS = 5


def choose_l2_penalty(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                      penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0), model_path: str | None = None) -> DataFrame:
    """Cross-validate L2 penalties of the sex classifier; save the best one's model, fitted on all rows.

    Users are dealt to five folds by a hash of their id. For each penalty, every row is scored
    by the model that was fitted without its fold, and the smallest mean loss wins (on a tie the
    smallest penalty). All models are fitted together, over one packed copy of the standardised
    rows. Returns ``penalty, rows, log_loss, chosen``.
    """
    _require_new(spark, model_path)
    points = snapshot_points(spark, data_dir, snapshot)
    scaler = stats.fit_scaler(points)
    rows = PackedRows(scaler.transform(points).withColumn("fold", F.pmod(key_number("id", 11), F.lit(FOLDS))), DENSE, fold="fold")
    try:
        fits = [Fit(float(p), fold) for p in sorted(penalties) for fold in range(FOLDS)]
        found = unseen_losses(rows, fits, fit_penalised(rows, fits)).reshape(len(penalties), FOLDS, 2).sum(1)
        losses = found[:, 1] / found[:, 0]
        best = int(losses.argmin())
        weights = fit_penalised(rows, [Fit(float(sorted(penalties)[best]))])[0].tolist()
    finally:
        rows.release()
    model = LinearModel("logistic", tuple(weights[:-1]), weights[-1], 0.5, scaler.mean, scaler.std, model_id="profile-logistic-l2")
    model.save(spark, model_path or scratch_path(spark, "penalty-model"))
    table = [(float(p), int(n), float(loss), i == best) for i, (p, (n, _), loss) in enumerate(zip(sorted(penalties), found, losses))]
    return spark.createDataFrame(table, "penalty double, rows long, log_loss double, chosen boolean")


# ---------------------------------------------------------------------------
# Converged, regularised classifiers (Spark ML solvers).


def require_converged(iterations: int, limit: int) -> None:
    """Fail when a solver stopped at its iteration limit instead of by its tolerance."""
    if iterations >= limit:
        raise RuntimeError(f"the fit did not converge within {limit} iterations")


def fit_logistic_converged(train: DataFrame, reg: float = 0.001, max_iter: int = 1000) -> LinearModel:
    """L2-penalised logistic regression with intercept, fitted to convergence (L-BFGS)."""
    data = train.select(array_to_vector("features").alias("fv"), F.col("label").cast("double"))
    m = LogisticRegression(featuresCol="fv", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           fitIntercept=True, standardization=True, maxIter=max_iter, tol=1e-9).fit(data)
    require_converged(m.summary.totalIterations, max_iter)
    return LinearModel("logistic", tuple(m.coefficients.toArray().tolist()), float(m.intercept), 0.5)


def fit_svm_converged(train: DataFrame, reg: float = 0.001, max_iter: int = 1000) -> LinearModel:
    """L2-penalised linear SVM with intercept, fitted to convergence (OWL-QN)."""
    data = train.select(array_to_vector("features").alias("fv"), F.col("label").cast("double"))
    m = LinearSVC(featuresCol="fv", labelCol="label", regParam=reg, fitIntercept=True,
                  standardization=True, maxIter=max_iter, tol=1e-9).fit(data)
    require_converged(m.summary().totalIterations, max_iter)
    return LinearModel("svm", tuple(m.coefficients.toArray().tolist()), float(m.intercept), 0.0)


def sex_classifier_converged(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Converged regularised logistic classifier; scores of the held-out users."""
    pts = splits.with_side(snapshot_points(spark, data_dir, snapshot)).persist()
    model = fit_logistic_converged(pts.where(F.col("side") == "train"))
    out = model.transform(pts.where(F.col("side") == "test"))
    return out.select("id", "label", "score", "prediction")


def svm_classifier_converged(spark: SparkSession, data_dir: str, snapshot: str = WEEKLY_SNAPSHOT) -> DataFrame:
    """Converged linear SVM on a weekly snapshot; margins of the held-out users."""
    pts = splits.with_side(snapshot_points(spark, data_dir, snapshot)).persist()
    model = fit_svm_converged(pts.where(F.col("side") == "train"))
    out = model.transform(pts.where(F.col("side") == "test"))
    return out.select("id", "label", "margin", "prediction")


def train_month_score_next(spark: SparkSession, data_dir: str, train_snapshot: str = DEFAULT_SNAPSHOT,
                           score_snapshot: str = NEXT_MONTH) -> DataFrame:
    """Train on one monthly snapshot, score every valid row of the next month."""
    model = fit_logistic_converged(snapshot_points(spark, data_dir, train_snapshot))
    out = model.transform(snapshot_points(spark, data_dir, score_snapshot))
    return out.select("id", "label", "score", "prediction")


def _normalised_sex():
    return F.lower(F.trim(prof.sex_field("key")))


def predict_unknown_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sex for records whose sex field is unknown, empty or missing.

    Trains on every record that states 'male' or 'female' in any spelling
    (case and surrounding spaces ignored), one row per distinct record, then
    scores every record with a readable value but no stated sex.
    Returns ``snapshot, id, sex_field, score, prediction`` (1.0 = male).
    """
    recs = read_table(spark, data_dir, "profile_records").select("key", "value", "snapshot")
    parsed = (prof.classify_records(recs).where(F.col("value_reason").isNull())
              .withColumn("sex", _normalised_sex())
              .withColumn("sex_field", prof.sex_field("key")))
    known = (parsed.where(F.col("sex").isin("male", "female"))
             .dropDuplicates(["key", "value", "snapshot"])
             .select("features", (F.col("sex") == "male").cast("double").alias("label")))
    model = fit_logistic_converged(known)
    unknown = parsed.where(F.col("sex").isNull() | ~F.col("sex").isin("male", "female"))
    out = model.transform(unknown)
    return out.select("snapshot", "id", "sex_field", "score", "prediction")


def auc_of(df: DataFrame, score: str) -> float | None:
    """Ranking AUC of a scored table, for quality checks."""
    return metrics.ranking_auc(df, score).first().auc


def accuracy_of(df: DataFrame) -> float | None:
    return metrics.binary_counts(df).select(metrics.accuracy_col().alias("a")).first().a

