"""Model jobs: the registry of saved models, scoring profile points, evaluation.

Scoring inlines one model's weights as constants, so applying a model is a
narrow projection of the points: no join and no broadcast of model tables.
Evaluations are single aggregates over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linear, metrics
from tessera.operators import split as splits
from tessera.plans.profiles import DEFAULT_SNAPSHOT, PROFILE_POINTS_CTE, SPLIT_SIDE_EXPR, snapshot_points
from tessera.session import scratch_path
from tessera.sources import models as mdl
from tessera.sources.profiles import PROFILE_WIDTH
from tessera.sources.tables import read_table

RAW_MODEL = "lr-month-raw"
STANDARDISED_MODEL = "lr-month-standardised"
WEEKLY_SVM = "svm-week"
WEEKLY_SNAPSHOT = "20260326"


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def saved_model(spark: SparkSession, data_dir: str, model_id: str) -> mdl.LinearModel:
    """The registry's latest save of ``model_id``, or the model in a folder when it is a path."""
    if "/" in model_id:
        return mdl.load_model(spark, model_id)
    return mdl.registry_model(registry(spark, data_dir), model_id)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model id from its latest save, validated for scoring."""
    latest = mdl.latest_saves(registry(spark, data_dir))
    return latest.select(
        "model_id", "kind", "num_features", "saved_at", "saves",
        (F.col("scaler_mean").isNotNull() & F.col("scaler_std").isNotNull()).alias("has_scaler"),
        F.col("threshold").isNull().alias("raw_scores"),
        mdl.model_problem().alias("problem"))


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weight of every model's latest save."""
    latest = mdl.latest_saves(registry(spark, data_dir))
    return (latest.select("model_id", "kind", F.posexplode("weights").alias("feature_idx", "weight"))
            .withColumn("feature_idx", F.col("feature_idx").cast("int")))


def model_save_round_trip(spark: SparkSession, data_dir: str, model_id: str = STANDARDISED_MODEL,
                          path: str | None = None) -> DataFrame:
    """Save a registry model to a new folder, load it back, and return what was loaded.

    Saving twice to one path fails and leaves the first save intact.
    """
    model = saved_model(spark, data_dir, model_id)
    path = path or scratch_path(spark, "model-save")
    model.save(spark, path)
    return mdl.load_model(spark, path).to_frame(spark)


def _scored_snapshot(spark, data_dir, model: mdl.LinearModel, snapshot: str,
                     side: str | None = None, default_threshold: bool = False) -> DataFrame:
    pts = snapshot_points(spark, data_dir, snapshot)
    if side is not None:
        pts = splits.with_side(pts).where(F.col("side") == side)
    model.check_width(PROFILE_WIDTH)
    return model.transform(pts, default_threshold=default_threshold)


def predict_logistic(spark: SparkSession, data_dir: str, model_id: str = STANDARDISED_MODEL,
                     snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Margin, probability and thresholded prediction of a saved logistic model."""
    model = saved_model(spark, data_dir, model_id).require_kind("logistic")
    s = _scored_snapshot(spark, data_dir, model, snapshot)
    return s.select("id", "label", "margin", "score", "prediction")


def predict_svm(spark: SparkSession, data_dir: str, model_id: str = WEEKLY_SVM,
                snapshot: str = WEEKLY_SNAPSHOT) -> DataFrame:
    """Margin and thresholded prediction of a saved linear SVM."""
    model = saved_model(spark, data_dir, model_id).require_kind("svm")
    s = _scored_snapshot(spark, data_dir, model, snapshot)
    return s.select("id", "label", "margin", "prediction")


def held_out_scored(spark: SparkSession, data_dir: str, model_id: str = RAW_MODEL,
                    snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The test side of a snapshot scored by a saved model (as predict_logistic does)."""
    return _scored_snapshot(spark, data_dir, saved_model(spark, data_dir, model_id), snapshot, "test")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rows, correct, accuracy`` of the raw monthly model on held-out rows."""
    c = metrics.binary_counts(held_out_scored(spark, data_dir))
    return c.select("rows", (F.col("tp") + F.col("tn")).alias("correct"),
                    metrics.accuracy_col().alias("accuracy"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(held_out_scored(spark, data_dir))


def roc_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the hard 0/1 predictions: the mean of TPR and TNR."""
    c = metrics.binary_counts(held_out_scored(spark, data_dir))
    return c.select(metrics.hard_auc_col().alias("auc"))


def roc_auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ranking ROC area of the held-out probabilities, ties counting half."""
    a = metrics.ranking_auc(held_out_scored(spark, data_dir), "score")
    return a.select("positives", "negatives", "auc")


def approx_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area of the held-out probabilities over at most ``bins`` score ranges."""
    a = metrics.binned_auc(held_out_scored(spark, data_dir), "score", bins=bins)
    return a.select("positives", "negatives", "auc_est")


def micro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision pooled over both classes (equal to accuracy) and of class 1 alone."""
    c = metrics.binary_counts(held_out_scored(spark, data_dir))
    return c.select(metrics.accuracy_col().alias("precision"),
                    F.when(F.col("rows") > 0, metrics.positive_precision_col()).alias("positive_precision"))


def evaluate_saved_model_profiles(spark: SparkSession, data_dir: str, model_id: str = RAW_MODEL,
                                  snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Load a saved model of either kind, check its width, evaluate it on held-out rows."""
    model = saved_model(spark, data_dir, model_id).check_width(PROFILE_WIDTH)
    s = _scored_snapshot(spark, data_dir, model, snapshot, "test", default_threshold=True)
    c = metrics.binary_counts(s)
    acc = metrics.accuracy_col()
    return c.select(F.lit(model_id).alias("model_id"), "tp", "tn", "fp", "fn",
                    acc.alias("accuracy"), metrics.hard_auc_col().alias("auc"),
                    acc.alias("precision"))


def evaluate_saved_svm_profiles(spark: SparkSession, data_dir: str, model_id: str = WEEKLY_SVM,
                                snapshot: str = WEEKLY_SNAPSHOT) -> DataFrame:
    """The weekly SVM evaluated on the held-out rows of the last weekly snapshot."""
    return evaluate_saved_model_profiles(spark, data_dir, model_id, snapshot)


def usable_models(spark: SparkSession, data_dir: str, width: int = PROFILE_WIDTH) -> list[mdl.LinearModel]:
    """Latest saves without problems and of the given width (registry metadata only)."""
    latest = mdl.latest_saves(registry(spark, data_dir)).withColumn("problem", mdl.model_problem())
    rows = latest.where(F.col("problem").isNull() & (F.col("num_features") == width)).collect()
    return [mdl.LinearModel.from_row(r) for r in sorted(rows, key=lambda r: r.model_id)]


def scored_by_each(rows: DataFrame, models: list[mdl.LinearModel]) -> DataFrame:
    """Every row once per model: ``label, model_id, kind, margin, prediction``."""
    each = []
    for m in models:
        margin = m.margin("features")
        each.append(F.struct(F.lit(m.model_id).alias("model_id"), F.lit(m.kind).alias("kind"), margin.alias("margin"),
                             m.decision(margin, m.effective_threshold(True)).alias("prediction")))
    return rows.select("label", F.explode(F.array(*each)).alias("m")).select("label", "m.*")


def compare_saved_models(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                         models_per_pass: int = 32) -> DataFrame:
    """Every usable 25-wide model evaluated side by side on the same held-out rows.

    The held-out rows are read once per group of ``models_per_pass`` models:
    each row is expanded into one (model, margin, prediction) row per model,
    and accuracy, hard AUC and ranking AUC of the margin are aggregated per model.
    """
    models = usable_models(spark, data_dir)
    test = (splits.with_side(snapshot_points(spark, data_dir, snapshot)).where(F.col("side") == "test")
            .select("label", "features").persist())
    results = []
    for start in range(0, len(models), models_per_pass):
        long = scored_by_each(test, models[start:start + models_per_pass])
        counts = metrics.binary_counts(long, by=["model_id", "kind"])
        aucs = metrics.ranking_auc(long, "margin", by=["model_id"])
        results.append(counts.join(aucs, "model_id", "left").select(
            "model_id", "kind", "rows", metrics.accuracy_col().alias("accuracy"),
            metrics.hard_auc_col().alias("auc_hard"), F.col("auc").alias("auc_margin")))
    if not results:
        return spark.createDataFrame([], "model_id string, kind string, rows bigint, accuracy double, "
                                         "auc_hard double, auc_margin double")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    # One row per model: collected so the cached held-out rows can be released.
    rows, schema = out.collect(), out.schema
    test.unpersist()
    return spark.createDataFrame(rows, schema)


def logistic_gradient(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                      model_id: str = RAW_MODEL) -> DataFrame:
    """Summed logistic gradient of a saved raw-feature model over a snapshot's points."""
    model = saved_model(spark, data_dir, model_id).check_width(PROFILE_WIDTH)
    g = linear.gradient_table(snapshot_points(spark, data_dir, snapshot), PROFILE_WIDTH, model.weights)
    return g.select("feature_idx", "gradient", "rows")


def write_profile_predictions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write held-out features and predictions as ``[f0,f1,...],prediction`` lines, read them back.

    Numbers are written in Java's shortest round-tripping decimal form, so the
    lines parse back to the same doubles. The folder must not exist yet.
    """
    scored = held_out_scored(spark, data_dir)
    line = F.concat(F.lit("["), F.array_join(F.transform("features", lambda v: v.cast("string")), ","),
                    F.lit("],"), F.coalesce(F.col("prediction").cast("string"), F.lit("null")))
    path = path or scratch_path(spark, "profile-predictions")
    scored.select(line.alias("value")).write.mode("error").text(path)
    back = spark.read.text(path)
    body = F.regexp_extract("value", r"^\[(.*)\],([^,]*)$", 1)
    pred = F.regexp_extract("value", r"^\[(.*)\],([^,]*)$", 2)
    return back.select(
        F.transform(F.split(body, ",", -1), lambda v: v.cast("double")).alias("features"),
        pred.try_cast("double").alias("prediction"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

LATEST_MODELS_CTE = """
latest AS (
  SELECT *, count(*) OVER (PARTITION BY model_id) AS saves FROM saved_models
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY saved_at DESC) = 1)
"""

MODEL_CATALOG_SQL = f"""
WITH {LATEST_MODELS_CTE}
SELECT model_id, kind, num_features, saved_at, saves,
       scaler_mean IS NOT NULL AND scaler_std IS NOT NULL AS has_scaler,
       threshold IS NULL AS raw_scores,
       CASE WHEN kind NOT IN ('logistic', 'svm') THEN 'bad_kind'
            WHEN len(weights) <> num_features THEN 'width_mismatch'
            WHEN (scaler_mean IS NULL) <> (scaler_std IS NULL)
              OR len(scaler_mean) <> num_features OR len(scaler_std) <> num_features THEN 'scaler_width'
            WHEN list_bool_or(list_transform(weights, lambda w: w IS NULL OR NOT isfinite(w))) THEN 'bad_weight'
       END AS problem
FROM latest
"""

MODEL_WEIGHTS_SQL = f"""
WITH {LATEST_MODELS_CTE}
SELECT model_id, kind, (unnest(range(len(weights))))::INTEGER AS feature_idx, unnest(weights) AS weight
FROM latest
"""


def _scored_cte(model_id: str, snapshot: str, test_only: bool, default_threshold: bool = False) -> str:
    points = PROFILE_POINTS_CTE.replace("'20260301'", f"'{snapshot}'")
    where = f"WHERE {SPLIT_SIDE_EXPR} = 'test'" if test_only else ""
    thr = ("coalesce(m.threshold, CASE WHEN m.kind = 'logistic' THEN 0.5 ELSE 0.0 END)"
           if default_threshold else "m.threshold")
    return f"""
{points},
m AS (SELECT * FROM saved_models WHERE model_id = '{model_id}'
      QUALIFY row_number() OVER (ORDER BY saved_at DESC) = 1),
mg AS (
  SELECT p.id, p.label, p.features, m.kind, {thr} AS threshold,
         list_sum(list_transform(range(1, 26), lambda i:
           (CASE WHEN m.scaler_mean IS NULL THEN p.features[i]
                 WHEN m.scaler_std[i] = 0 THEN 0.0
                 ELSE (p.features[i] - m.scaler_mean[i]) / m.scaler_std[i] END) * m.weights[i]))
           + m.intercept AS margin
  FROM pts p CROSS JOIN m {where}),
sc AS (
  SELECT *, 1.0 / (1.0 + exp(-margin)) AS score,
         CASE WHEN threshold IS NULL THEN NULL
              WHEN (CASE WHEN kind = 'logistic' THEN 1.0 / (1.0 + exp(-margin)) ELSE margin END) > threshold
              THEN 1.0 ELSE 0.0 END AS prediction
  FROM mg)
"""


PREDICT_LOGISTIC_SQL = f"""
WITH {_scored_cte(STANDARDISED_MODEL, DEFAULT_SNAPSHOT, False)}
SELECT id, label, margin, score, prediction FROM sc
"""

PREDICT_SVM_SQL = f"""
WITH {_scored_cte(WEEKLY_SVM, WEEKLY_SNAPSHOT, False)}
SELECT id, label, margin, prediction FROM sc
"""

_HELD_OUT = _scored_cte(RAW_MODEL, DEFAULT_SNAPSHOT, True)

_COUNTS = """
counts AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
  count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
  count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
  count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn FROM sc)
"""

ACCURACY_SQL = f"""
WITH {_HELD_OUT}, {_COUNTS}
SELECT rows, tp + tn AS correct, CASE WHEN rows > 0 THEN (tp + tn) / rows END AS accuracy
FROM counts
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_HELD_OUT}
SELECT prediction, label, count(*) AS n FROM sc GROUP BY ALL
"""

ROC_AUC_HARD_SQL = f"""
WITH {_HELD_OUT}, {_COUNTS}
SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0
            THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc FROM counts
"""

ROC_AUC_SCORES_SQL = f"""
WITH {_HELD_OUT},
per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM sc GROUP BY score),
cum AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
          AS below FROM per)
SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM cum
"""

MICRO_PRECISION_SQL = f"""
WITH {_HELD_OUT}, {_COUNTS}
SELECT CASE WHEN rows > 0 THEN (tp + tn) / rows END AS precision,
       CASE WHEN rows > 0 AND tp + fp > 0 THEN tp / (tp + fp) END AS positive_precision
FROM counts
"""


def _evaluate_sql(model_id: str, snapshot: str) -> str:
    return f"""
WITH {_scored_cte(model_id, snapshot, True, default_threshold=True)}, {_COUNTS}
SELECT '{model_id}' AS model_id, tp, tn, fp, fn,
       CASE WHEN rows > 0 THEN (tp + tn) / rows END AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0
            THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc,
       CASE WHEN rows > 0 THEN (tp + tn) / rows END AS precision
FROM counts
"""


EVALUATE_SAVED_MODEL_PROFILES_SQL = _evaluate_sql(RAW_MODEL, DEFAULT_SNAPSHOT)
EVALUATE_SAVED_SVM_PROFILES_SQL = _evaluate_sql(WEEKLY_SVM, WEEKLY_SNAPSHOT)

LOGISTIC_GRADIENT_SQL = f"""
WITH {_scored_cte(RAW_MODEL, DEFAULT_SNAPSHOT, False)},
g AS (SELECT label * 2 - 1 AS y, features,
             list_sum(list_transform(range(1, 26), lambda i: features[i] * m.weights[i])) AS wx
      FROM pts CROSS JOIN m),
ex AS (SELECT unnest(range(25)) AS i, unnest(list_transform(features, lambda x: x * y * (1.0 / (1.0 + exp(-y * wx)) - 1.0))) AS term
       FROM g)
SELECT r.i::INTEGER AS feature_idx, coalesce(sum(term), 0.0) AS gradient,
       (SELECT count(*) FROM pts) AS rows
FROM range(25) r(i) LEFT JOIN ex ON ex.i = r.i GROUP BY r.i
"""
