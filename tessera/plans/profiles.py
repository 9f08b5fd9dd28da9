"""Profile jobs: parse a snapshot of profile records, profile its features.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. ``data_dir`` holds ``profile_records.parquet``. The ``*_SQL``
constants state the same results in DuckDB's dialect over the raw tables, for
tests that compare the two engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import split as splits
from tessera.operators import stats
from tessera.session import scratch_path
from tessera.sources import profiles as prof
from tessera.sources.tables import read_table

DEFAULT_SNAPSHOT = "20260301"


def snapshot_records(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The raw records of one snapshot (the filter reaches the Parquet scan)."""
    return (read_table(spark, data_dir, "profile_records")
            .where(F.col("snapshot") == snapshot)
            .select("key", "value"))


def snapshot_points(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                    mask_first: bool = False) -> DataFrame:
    return prof.profile_points(snapshot_records(spark, data_dir, snapshot), mask_first=mask_first)


def _write_points_and_quarantine(classified: DataFrame, points_path: str, quarantine_path: str) -> None:
    classified = classified.persist()
    try:
        (classified.where(F.col("reason").isNotNull()).select("key", "value", "reason")
         .write.mode("error").parquet(quarantine_path))
        (classified.where(F.col("reason").isNull()).select("id", "label", "features", "width")
         .write.mode("error").parquet(points_path))
    finally:
        classified.unpersist()


def profile_points(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                   points_path: str | None = None, quarantine_path: str | None = None,
                   mask_first: bool = False) -> DataFrame:
    """Valid records of a snapshot as ``id, label, features, width``.

    The snapshot is parsed once and written as a points table and a quarantine of
    rejected records with their reason (without paths, to new folders under the
    session's checkpoint folder); the points table is returned.
    """
    points_path = points_path or scratch_path(spark, "profile-points")
    classified = prof.classify_records(snapshot_records(spark, data_dir, snapshot), mask_first)
    _write_points_and_quarantine(classified, points_path, quarantine_path or scratch_path(spark, "profile-quarantine"))
    return spark.read.parquet(points_path)


def profile_points_masked(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                          points_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """As :func:`profile_points`, with feature 0 forced to 0.0 and never parsed."""
    return profile_points(spark, data_dir, snapshot, points_path, quarantine_path, mask_first=True)


def profile_quarantine(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Rejected records of a snapshot: ``key, value, reason``."""
    return prof.profile_quarantine(snapshot_records(spark, data_dir, snapshot))


def profile_class_statistics(spark: SparkSession, data_dir: str,
                             snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """How do the channel shares of the two classes differ?

    Per label (1.0 = male, 0.0 = everyone else) and feature: row count, mean,
    sample variance and non-zero count.
    """
    s = stats.feature_summary(snapshot_points(spark, data_dir, snapshot))
    return s.select("label", "feature_idx", "n", "mean", "variance", "nonzero")


def profile_class_counts(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                         seed: int = 11, train_share: float = 0.6) -> DataFrame:
    """Rows per ``(label, side)`` of the keyed 60/40 split."""
    pts = splits.with_side(snapshot_points(spark, data_dir, snapshot), "id", seed, train_share)
    return stats.group_counts(pts, ["label", "side"])


def train_test_split(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                     seed: int = 11, train_share: float = 0.6) -> DataFrame:
    """Every valid point with its ``side``, 'train' or 'test'."""
    pts = snapshot_points(spark, data_dir, snapshot)
    return splits.with_side(pts, "id", seed, train_share).select("id", "label", "features", "side")


def class_features(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                   label: float = 1.0) -> DataFrame:
    """The ``id, features`` of the points of one class."""
    return (snapshot_points(spark, data_dir, snapshot)
            .where(F.col("label") == F.lit(float(label))).select("id", "features"))


def scaler_fit(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per feature: mean, sample standard deviation (0.0 when constant) and row count."""
    t = stats.scaler_table(snapshot_points(spark, data_dir, snapshot))
    return t.select("feature_idx", "mean", "std", "n")


def standardized_points(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                        mask_first: bool = False) -> DataFrame:
    """Valid points standardised with a scaler fitted on all of them."""
    pts = snapshot_points(spark, data_dir, snapshot, mask_first)
    scaler = stats.fit_scaler(pts)
    return scaler.transform(pts)


def scaler_transform(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """``id, label, features`` standardised with the snapshot's own scaler."""
    return standardized_points(spark, data_dir, snapshot).select("id", "label", "features")


def hit_rate(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
             predicate=None, scale: float = 4.0) -> DataFrame:
    """Scaled share of points meeting a predicate.

    The default predicate puts channels 1 and 2, read as fractions, inside a
    circle of radius 0.1: ``(x1/100)^2 + (x2/100)^2 < 0.01``.
    """
    if predicate is None:
        x = F.col("features")
        predicate = (x[1] / 100.0) * (x[1] / 100.0) + (x[2] / 100.0) * (x[2] / 100.0) < F.lit(0.01)
    return stats.hit_rate(snapshot_points(spark, data_dir, snapshot), predicate, scale)


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Approximate quartiles of each feature per class (rank error <= 1e-4 * n)."""
    return stats.feature_quantiles(snapshot_points(spark, data_dir, snapshot))


def reported_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per snapshot and sex field as written, with the label it maps to."""
    recs = read_table(spark, data_dir, "profile_records").select("snapshot", "key")
    sex = prof.sex_field("key")
    return (recs.groupBy("snapshot", sex.alias("sex_field"))
            .agg(F.count("*").alias("records"))
            .withColumn("label", F.when(F.col("sex_field") == F.lit(prof.POSITIVE_SEX), F.lit(1.0))
                        .otherwise(F.lit(0.0))))


def profile_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with their copy count, flagging users with conflicting records.

    ``conflict`` is true when another distinct record of the same snapshot has
    the same user id. Both steps are aggregations (no self-join), so a user
    with many records costs one group, not all pairs of its records.
    """
    recs = read_table(spark, data_dir, "profile_records").select("key", "value", "period", "snapshot")
    distinct = recs.groupBy("key", "value", "period", "snapshot").agg(F.count("*").alias("copies"))
    uid = prof.user_id("key")
    per_user = (distinct.groupBy("snapshot", uid.alias("_uid"))
                .agg(F.count("*").alias("_records")))
    return (distinct.withColumn("_uid", uid)
            .join(per_user, ["snapshot", "_uid"])
            .select("key", "value", "period", "snapshot", "copies",
                    (F.col("_records") > 1).alias("conflict")))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

PROFILE_POINTS_CTE = r"""
rec AS (
  SELECT key, value, snapshot, period,
         string_split(rtrim(key, chr(9)), chr(9)) AS kf,
         rtrim(value, chr(9)) AS v,
         string_split(rtrim(value, chr(9)), chr(9)) AS vf
  FROM profile_records WHERE snapshot = '20260301'),
chk AS (
  SELECT *, CASE
      WHEN len(kf) < 2 THEN 'no_label_field'
      WHEN v = '' THEN 'empty_value'
      WHEN list_bool_or(list_transform(vf, lambda f: NOT coalesce(
             regexp_matches(trim(f), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             AND isfinite(TRY_CAST(trim(f) AS DOUBLE)), false))) THEN 'bad_number'
      WHEN len(vf) <> 25 THEN 'bad_width' END AS reason
  FROM rec),
pts AS (
  SELECT kf[1] AS id, CASE WHEN kf[2] = 'male' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
         list_transform(vf, lambda f: CAST(trim(f) AS DOUBLE)) AS features,
         len(vf)::INTEGER AS width
  FROM chk WHERE reason IS NULL)
"""

PROFILE_POINTS_SQL = f"WITH {PROFILE_POINTS_CTE} SELECT id, label, features, width FROM pts"

PROFILE_QUARANTINE_SQL = f"WITH {PROFILE_POINTS_CTE} SELECT key, value, reason FROM chk WHERE reason IS NOT NULL"

PROFILE_CLASS_STATISTICS_SQL = f"""
WITH {PROFILE_POINTS_CTE},
ex AS (SELECT label, unnest(features) AS x, unnest(range(len(features))) AS i FROM pts)
SELECT label, i::INTEGER AS feature_idx, count(*) AS n,
       avg(x) AS mean,
       coalesce(var_samp(x), 0.0) AS variance,
       count(*) FILTER (WHERE x <> 0) AS nonzero
FROM ex GROUP BY label, i
"""

SPLIT_SIDE_EXPR = ("CASE WHEN ('0x' || substr(md5('11:' || id), 1, 8))::BIGINT / 4294967296.0 < 0.6 "
                   "THEN 'train' ELSE 'test' END")

TRAIN_TEST_SPLIT_SQL = f"""
WITH {PROFILE_POINTS_CTE}
SELECT id, label, features, {SPLIT_SIDE_EXPR} AS side FROM pts
"""

PROFILE_CLASS_COUNTS_SQL = f"""
WITH {PROFILE_POINTS_CTE}
SELECT label, {SPLIT_SIDE_EXPR} AS side, count(*) AS n FROM pts GROUP BY ALL
"""

CLASS_FEATURES_SQL = f"WITH {PROFILE_POINTS_CTE} SELECT id, features FROM pts WHERE label = 1.0"

SCALER_FIT_SQL = f"""
WITH {PROFILE_POINTS_CTE},
ex AS (SELECT unnest(features) AS x, unnest(range(len(features))) AS i FROM pts)
SELECT i::INTEGER AS feature_idx, avg(x) AS mean,
       coalesce(stddev_samp(x), 0.0) AS std, count(*) AS n
FROM ex GROUP BY i
"""

HIT_RATE_SQL = f"""
WITH {PROFILE_POINTS_CTE}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE (features[2] / 100) * (features[2] / 100)
                            + (features[3] / 100) * (features[3] / 100) < 0.01) AS hits,
       CASE WHEN count(*) > 0 THEN 4.0 * hits / count(*) END AS rate
FROM pts
"""

REPORTED_SEX_COUNTS_SQL = r"""
WITH r AS (SELECT snapshot, string_split(rtrim(key, chr(9)), chr(9)) AS kf FROM profile_records)
SELECT snapshot, CASE WHEN len(kf) >= 2 THEN kf[2] END AS sex_field, count(*) AS records,
       CASE WHEN CASE WHEN len(kf) >= 2 THEN kf[2] END = 'male' THEN 1.0 ELSE 0.0 END AS label
FROM r GROUP BY ALL
"""

PROFILE_DEDUP_SQL = r"""
WITH d AS (SELECT key, value, period, snapshot, count(*) AS copies
           FROM profile_records GROUP BY ALL),
u AS (SELECT *, split_part(key, chr(9), 1) AS uid FROM d)
SELECT key, value, period, snapshot, copies,
       count(*) OVER (PARTITION BY snapshot, uid) > 1 AS conflict
FROM u
"""
