"""LIBSVM jobs: sparse points, their statistics, and logistic models on them.

Vectors stay sparse throughout: statistics and gradients touch only stored
entries, and scoring sums ``w[i] * v`` over them. The split key of a LIBSVM
row is its trimmed line, since the rows carry no id.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linear, metrics, stats
from tessera.operators import split as splits
from tessera.plans.models import saved_model
from tessera.plans.profiles import DEFAULT_SNAPSHOT, snapshot_points
from tessera.plans.training import require_converged
from tessera.session import scratch_path
from tessera.sources import libsvm as ls
from tessera.sources.models import LinearModel, load_model
from tessera.sources.tables import read_table, spread

SPARSE = linear.Design(ls.LIBSVM_WIDTH, indices="indices", values="values")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "libsvm_lines").select("line"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.libsvm_points(lines(spark, data_dir))


def libsvm_points(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid LIBSVM lines as sparse points; invalid lines are written with a reason.

    Without ``quarantine_path`` they go to a new folder under the session's checkpoint folder.
    """
    ls.libsvm_quarantine(lines(spark, data_dir)).write.mode("error").parquet(
        quarantine_path or scratch_path(spark, "libsvm-quarantine"))
    return points(spark, data_dir)


def libsvm_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and feature: count, mean, sample variance, non-zeros (absent entries are 0.0)."""
    s = stats.sparse_feature_summary(points(spark, data_dir), ls.LIBSVM_WIDTH)
    return s.select("label", "feature_idx", "n", "mean", "variance", "nonzero")


def _sides(spark, data_dir):
    return splits.with_side(points(spark, data_dir), "id")


def libsvm_logistic_weights(spark: SparkSession, data_dir: str, iterations: int = 10,
                            step: float = 0.1, tol: float = 1e-3) -> DataFrame:
    """A short logistic regression on the training side: one weight per feature."""
    train = _sides(spark, data_dir).where(F.col("side") == "train")
    r = linear.gradient_descent(train, SPARSE, "logistic", iterations, step, 0.0, tol)
    return spark.createDataFrame(list(enumerate(r.weights)), "feature_idx int, weight double")


def _precision(scored: DataFrame) -> DataFrame:
    c = metrics.binary_counts(scored)
    return c.select(F.col("rows").alias("n_test"), metrics.accuracy_col().alias("precision"))


def libsvm_logistic_round_trip(spark: SparkSession, data_dir: str, iterations: int = 1000,
                               step: float = 1.0, tol: float = 1e-3, model_path: str | None = None,
                               state_path: str | None = None) -> DataFrame:
    """Split 60/40, train, save, reload, and report the reloaded model's pooled precision."""
    sides = _sides(spark, data_dir).persist()
    train = sides.where(F.col("side") == "train")
    r = linear.gradient_descent(train, SPARSE, "logistic", iterations, step, 0.0, tol, state_path=state_path)
    model_path = model_path or scratch_path(spark, "libsvm-logistic-model")
    LinearModel("logistic", r.weights, 0.0, 0.5, model_id="libsvm-logistic").save(spark, model_path)
    reloaded = load_model(spark, model_path).check_width(ls.LIBSVM_WIDTH)
    test = reloaded.transform(sides.where(F.col("side") == "test"), sparse=True)
    n_train = train.count()
    return _precision(test).select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "precision")


def libsvm_evaluate_saved_logistic(spark: SparkSession, data_dir: str, model_id: str = "lr-libsvm") -> DataFrame:
    """Pooled precision of a saved 1,000-wide logistic model on the test side."""
    model = saved_model(spark, data_dir, model_id).require_kind("logistic").check_width(ls.LIBSVM_WIDTH)
    test = _sides(spark, data_dir).where(F.col("side") == "test")
    scored = model.transform(test, default_threshold=True, sparse=True)
    return _precision(scored).select(F.lit(model_id).alias("model_id"), "n_test", "precision")


def libsvm_classifier_converged(spark: SparkSession, data_dir: str, reg: float = 0.01,
                                max_iter: int = 1000) -> DataFrame:
    """Converged L2 logistic regression with intercept on sparse vectors; test-side scores."""
    sides = _sides(spark, data_dir)
    train = ls.write_sparse_vectors(sides.where(F.col("side") == "train"),
                                    scratch_path(spark, "libsvm-train"), ls.LIBSVM_WIDTH, ["label"])
    m = LogisticRegression(regParam=reg, elasticNetParam=0.0, fitIntercept=True, standardization=True,
                           maxIter=max_iter, tol=1e-9).fit(train)
    require_converged(m.summary.totalIterations, max_iter)
    model = LinearModel("logistic", tuple(m.coefficients.toArray().tolist()), float(m.intercept), 0.5)
    out = model.transform(sides.where(F.col("side") == "test"), sparse=True)
    return out.select("id", "label", "score", "prediction")


def export_profile_libsvm(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                          path: str | None = None) -> DataFrame:
    """Write a snapshot's points as LIBSVM text to a new folder and read it back (width 25)."""
    path = path or scratch_path(spark, "profile-libsvm")
    ls.to_libsvm_lines(snapshot_points(spark, data_dir, snapshot)).write.mode("error").text(path)
    back = ls.libsvm_points(spark.read.text(path), width=25, line="value")
    return back.select("label", "indices", "values")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

LIBSVM_POINTS_CTE = r"""
lt AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS id FROM libsvm_lines),
tk AS (SELECT id, string_split_regex(id, '\s+') AS tok FROM lt WHERE id <> '' AND NOT starts_with(id, '#')),
pr AS (SELECT id, tok,
              CASE WHEN regexp_matches(tok[1], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN TRY_CAST(tok[1] AS DOUBLE) END AS label,
              tok[2:] AS ent FROM tk),
ck AS (SELECT *, list_transform(ent, lambda e: TRY_CAST(split_part(e, ':', 1) AS INTEGER)) AS idx,
              list_transform(ent, lambda e: TRY_CAST(split_part(e, ':', 2) AS DOUBLE)) AS val FROM pr),
ok AS (SELECT * FROM ck
       WHERE label IN (0.0, 1.0)
         AND NOT list_bool_or(list_transform(ent, lambda e: NOT coalesce(regexp_matches(e, '^[0-9]+:[^:]+$')
              AND regexp_matches(split_part(e, ':', 2), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(split_part(e, ':', 2) AS DOUBLE)), false)))
         AND NOT list_bool_or(list_transform(idx, lambda i: i IS NULL OR i < 1 OR i > 1000))
         AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)),
pts AS (SELECT id, label, list_transform(idx, lambda i: i - 1) AS indices, val AS "values",
               1000 AS width FROM ok)
"""

LIBSVM_POINTS_SQL = f"WITH {LIBSVM_POINTS_CTE} SELECT id, label, indices, \"values\", width FROM pts"

LIBSVM_FEATURE_SUMMARY_SQL = f"""
WITH {LIBSVM_POINTS_CTE},
cnt AS (SELECT label, count(*) AS n FROM pts GROUP BY label),
ex AS (SELECT label, unnest(indices) AS i, unnest("values") AS v FROM pts),
st AS (SELECT label, i, sum(v) AS s1, sum(v * v) AS s2, count(*) FILTER (WHERE v <> 0) AS nz FROM ex GROUP BY ALL),
grid AS (SELECT label, n, unnest(range(1000)) AS i FROM cnt),
dense AS (SELECT g.label, g.i, g.n, coalesce(st.s1, 0) AS s1, coalesce(st.s2, 0) AS s2, coalesce(st.nz, 0) AS nz
          FROM grid g LEFT JOIN st ON st.label = g.label AND st.i = g.i)
SELECT label, i::INTEGER AS feature_idx, n, s1 / n AS mean,
       CASE WHEN n > 1 THEN greatest(0.0, (s2 - s1 * s1 / n) / (n - 1)) ELSE 0.0 END AS variance,
       nz::BIGINT AS nonzero
FROM dense
"""

LIBSVM_EVALUATE_SAVED_LOGISTIC_SQL = f"""
WITH {LIBSVM_POINTS_CTE},
m AS (SELECT * FROM saved_models WHERE model_id = 'lr-libsvm' QUALIFY row_number() OVER (ORDER BY saved_at DESC) = 1),
te AS (SELECT p.* FROM pts p
       WHERE ('0x' || substr(md5('11:' || p.id), 1, 8))::BIGINT / 4294967296.0 >= 0.6),
sc AS (SELECT te.label,
              list_sum(list_transform(range(1, len(te.indices) + 1),
                   lambda k: te."values"[k] * m.weights[te.indices[k] + 1])) + m.intercept AS margin,
              coalesce(m.threshold, 0.5) AS t
       FROM te CROSS JOIN m)
SELECT 'lr-libsvm' AS model_id, count(*) AS n_test,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE
            (CASE WHEN 1 / (1 + exp(-coalesce(margin, 0.0))) > t THEN 1.0 ELSE 0.0 END) = label) / count(*)
       END AS precision
FROM sc
"""
