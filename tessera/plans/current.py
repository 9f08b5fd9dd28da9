"""Current-profile jobs: merge snapshots, materialise points, publish predictions.

The current-profile merge is an aggregation: per user, the record of the
latest snapshot wins, ties broken by the smallest ``(value, key)``. Because it
is a minimum over a set, merging is order-independent and idempotent:
re-merging a snapshot, or merging snapshots in another order, changes nothing.
It runs as one aggregate with map-side partial aggregation, so a user with a
great many records is reduced per partition before the shuffle.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.plans.models import STANDARDISED_MODEL, saved_model
from tessera.plans.profiles import PROFILE_POINTS_CTE
from tessera.plans.readlogs import EVENTS_CTE, events
from tessera.session import glob_paths, path_exists, scratch_path
from tessera.sources import profiles as prof
from tessera.sources.profiles import PROFILE_WIDTH
from tessera.sources.tables import read_table


POINTS_TABLE_SCHEMA = "period string, id string, label double, features array<double>, snapshot string"


def valid_period_records(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    """Valid records of one period with ``id, snapshot, label, features, key, value``."""
    recs = (read_table(spark, data_dir, "profile_records").where(F.col("period") == period)
            .select("key", "value", "snapshot"))
    return (prof.classify_records(recs).where(F.col("reason").isNull())
            .select("id", "snapshot", "label", "features", "key", "value"))


def latest_per_id(records: DataFrame) -> DataFrame:
    """One row per id from its latest snapshot; ties go to the smallest ``(value, key)``.

    Only the raw record is shuffled; the winner is parsed again afterwards.
    """
    order = F.struct((-F.col("snapshot").cast("bigint")).alias("age"), "value", "key", "snapshot")
    winners = records.groupBy("id").agg(F.min(order).alias("w")).select("w.key", "w.value", "w.snapshot")
    return prof.classify_records(winners).select("id", "snapshot", "label", "features", "key", "value")


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of valid records into a current-profile table (same columns)."""
    cols = ["id", "snapshot", "label", "features", "key", "value"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return latest_per_id(rows)


def current_profiles(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    """Every user's latest valid record of a period: ``id, snapshot, label, features``."""
    return latest_per_id(valid_period_records(spark, data_dir, period)).select("id", "snapshot", "label", "features")


def profile_latest_upsert(spark: SparkSession, data_dir: str, period: str = "month",
                          table_path: str | None = None) -> DataFrame:
    """The current profile of every user of a period: ``id, snapshot, label, features``.

    The records are merged into the table stored at ``table_path`` (by default a new
    one under the session's checkpoint folder): a new version is written and
    published; see :func:`publish`.
    """
    table_path = table_path or scratch_path(spark, "current-profiles")
    merged = merge_current(read_published(spark, table_path), valid_period_records(spark, data_dir, period))
    publish(merged, table_path, {"source": data_dir})
    return read_published(spark, table_path).select("id", "snapshot", "label", "features")


def publish(df: DataFrame, table_path: str, meta: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of a table and make it current.

    Readers follow the version log, so they see the previous version until
    the new one is complete: the switch is one small append.
    """
    spark = df.sparkSession
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(f"{table_path}/versions/{version}")
    entry = [(version, datetime.now(timezone.utc), *(str(v) for v in (meta or {}).values()))]
    schema = "version string, published_at timestamp" + "".join(f", {k} string" for k in (meta or {}))
    spark.createDataFrame(entry, schema).coalesce(1).write.mode("append").parquet(f"{table_path}/_log")
    return version


def current_version(spark: SparkSession, table_path: str):
    """The log entry of the current version, or None before the first publish."""
    if not path_exists(spark, f"{table_path}/_log"):
        return None
    return spark.read.parquet(f"{table_path}/_log").orderBy(F.desc("published_at"), F.desc("version")).first()


def read_published(spark: SparkSession, table_path: str) -> DataFrame | None:
    v = current_version(spark, table_path)
    return None if v is None else spark.read.parquet(f"{table_path}/versions/{v['version']}")


def score_latest_profiles(spark: SparkSession, data_dir: str, output_path: str | None = None,
                          model_id: str = STANDARDISED_MODEL) -> DataFrame:
    """Score every user's current monthly profile and publish the predictions table.

    The model id and save time used are recorded with the published version.
    """
    model = saved_model(spark, data_dir, model_id).require_kind("logistic").check_width(PROFILE_WIDTH)
    current = current_profiles(spark, data_dir)
    scored = model.transform(current).select(
        "id", "snapshot", F.col("label").alias("reported_label"), "score", "prediction")
    output_path = output_path or scratch_path(spark, "profile-predictions")
    publish(scored, output_path, {"model_id": model_id, "saved_at": str(model.saved_at)})
    return read_published(spark, output_path)


def materialize_profile_points(spark: SparkSession, data_dir: str, points_path: str | None = None,
                               quarantine_path: str | None = None, snapshots: list[str] | None = None) -> DataFrame:
    """Parse every snapshot into a points table partitioned by snapshot, with a quarantine.

    A rerun of a snapshot replaces its partition in both tables, also when it
    has no rows for one of them any more; other snapshots stay as they are.
    """
    recs = read_table(spark, data_dir, "profile_records").select("key", "value", "period", "snapshot")
    if snapshots:
        recs = recs.where(F.col("snapshot").isin(*snapshots))
    classified = prof.classify_records(recs)
    points_path = points_path or scratch_path(spark, "profile-points")
    quarantine_path = quarantine_path or scratch_path(spark, "profile-quarantine")
    classified = classified.persist()
    try:
        (classified.where(F.col("reason").isNull())
         .select("snapshot", "period", "id", "label", "features")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot").parquet(points_path))
        (classified.where(F.col("reason").isNotNull())
         .select("snapshot", "period", "key", "value", "reason")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot").parquet(quarantine_path))
        # The writes above leave the partitions alone for which they have no rows.
        found = {r.snapshot: r for r in classified.groupBy("snapshot").agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected")).collect()}
        nothing = classified.where(F.lit(False))
        for snapshot in {*found, *(snapshots or [])}:
            row = found.get(snapshot)
            for path, columns, rows in (
                    (points_path, ["period", "id", "label", "features"], row.valid if row else 0),
                    (quarantine_path, ["period", "key", "value", "reason"], row.rejected if row else 0)):
                if not rows and path_exists(spark, f"{path}/snapshot={snapshot}"):
                    nothing.select(*columns).write.mode("overwrite").parquet(f"{path}/snapshot={snapshot}")
    finally:
        classified.unpersist()
    # Partition values look numeric; the schema keeps the snapshot a string.
    return (spark.read.schema(POINTS_TABLE_SCHEMA).parquet(points_path)
            .select("snapshot", "period", "id", "label", "features"))


def all_snapshot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = read_table(spark, data_dir, "profile_records").select("key", "value", "period", "snapshot")
    return (prof.classify_records(recs).where(F.col("reason").isNull())
            .select("snapshot", "period", "id", "label", "features"))


def feature_summary_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, class and feature: row count, mean and sample variance."""
    s = stats.feature_summary(all_snapshot_points(spark, data_dir), by=["snapshot", "period", "label"])
    return s.select("snapshot", "period", "label", "feature_idx", "n", "mean", "variance")


SUMMARY_SCHEMA = "period string, label double, feature_idx int, n long, total double, snapshot string"


def update_summaries(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Row counts and sums per snapshot, class and feature, kept in a table at ``path``.

    Only snapshots that the table lacks are parsed. Each has a folder of its own; to have a
    snapshot summarised again after a new export, delete its folder.
    """
    records = read_table(spark, data_dir, "profile_records").select("key", "value", "period", "snapshot")
    kept = {p.rstrip("/").rsplit("=", 1)[1] for p in glob_paths(spark, f"{path}/snapshot=*")}
    missing = [r.snapshot for r in records.select("snapshot").distinct().collect() if r.snapshot not in kept]
    if missing:
        points = (prof.classify_records(records.where(F.col("snapshot").isin(missing))).where(F.col("reason").isNull())
                  .select("period", "snapshot", "label", F.posexplode("features").alias("feature_idx", "value")))
        (points.groupBy("period", "snapshot", "label", "feature_idx").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
         .repartition("snapshot").write.mode("append").partitionBy("snapshot").parquet(path))
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def feature_drift_by_snapshot(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                              summary_path: str | None = None) -> DataFrame:
    """How the class means of the channel shares change from each snapshot to the next of its period.

    Returns ``period, label, feature_idx, snapshot, previous_snapshot, previous_mean, mean,
    change, drifted``; ``drifted`` marks changes beyond the ``threshold`` (percentage points).
    With a lasting ``summary_path``, a new snapshot costs only its own parsing.
    """
    summaries = update_summaries(spark, data_dir, summary_path or scratch_path(spark, "snapshot-summaries"))
    # One row per snapshot, class and feature: each window holds as many rows as there are snapshots.
    order = Window.partitionBy("period", "label", "feature_idx").orderBy("snapshot")
    means = summaries.where("feature_idx > 0").withColumn("mean", F.col("total") / F.col("n"))
    change = F.col("mean") - F.col("previous_mean")
    return (means.withColumn("previous_snapshot", F.lag("snapshot").over(order)).withColumn("previous_mean", F.lag("mean").over(order))
            .where("previous_snapshot IS NOT NULL")
            .select("period", "label", "feature_idx", "snapshot", "previous_snapshot", "previous_mean", "mean",
                    change.alias("change"), (F.abs(change) > threshold).alias("drifted")))


def daily_reads_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and readers per event day and the reader's current monthly label.

    Events are first reduced to one row per (day, user), so a heavy account
    becomes a handful of rows before the join with the profiles.
    """
    per_user = events(spark, data_dir).groupBy("event_day", "user_id").agg(F.count("*").alias("reads"))
    current = current_profiles(spark, data_dir).select(F.col("id").alias("user_id"), "label")
    joined = per_user.join(current, "user_id", "left")
    return joined.groupBy("event_day", "label").agg(F.sum("reads").alias("reads"), F.count("*").alias("readers"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

MONTH_POINTS_CTE = (PROFILE_POINTS_CTE
                 .replace("FROM profile_records WHERE snapshot = '20260301'",
                          "FROM profile_records WHERE period = 'month'")
                 .replace("SELECT kf[1] AS id,", "SELECT kf[1] AS id, snapshot, key, value,"))

PROFILE_LATEST_UPSERT_SQL = f"""
WITH {MONTH_POINTS_CTE}
SELECT id, snapshot, label, features FROM pts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot DESC, value, key) = 1
"""

_ALL_POINTS = (PROFILE_POINTS_CTE
               .replace("FROM profile_records WHERE snapshot = '20260301'", "FROM profile_records")
               .replace("SELECT kf[1] AS id,", "SELECT kf[1] AS id, snapshot, period,"))

FEATURE_SUMMARY_BY_SNAPSHOT_SQL = f"""
WITH {_ALL_POINTS},
ex AS (SELECT snapshot, period, label, unnest(features) AS x, unnest(range(len(features))) AS i FROM pts)
SELECT snapshot, period, label, i::INTEGER AS feature_idx, count(*) AS n,
       avg(x) AS mean, coalesce(var_samp(x), 0.0) AS variance
FROM ex GROUP BY ALL
"""

FEATURE_DRIFT_BY_SNAPSHOT_SQL = f"""
WITH {_ALL_POINTS},
ex AS (SELECT snapshot, period, label, unnest(features) AS x, unnest(range(len(features))) AS i FROM pts),
m AS (SELECT period, label, i::INTEGER AS feature_idx, snapshot, avg(x) AS mean FROM ex WHERE i > 0 GROUP BY ALL),
d AS (SELECT *, lag(snapshot) OVER w AS previous_snapshot, lag(mean) OVER w AS previous_mean
      FROM m WINDOW w AS (PARTITION BY period, label, feature_idx ORDER BY snapshot))
SELECT period, label, feature_idx, snapshot, previous_snapshot, previous_mean, mean, mean - previous_mean AS change,
       abs(mean - previous_mean) > 0.5 AS drifted
FROM d WHERE previous_snapshot IS NOT NULL
"""

MATERIALIZE_PROFILE_POINTS_SQL = f"WITH {_ALL_POINTS} SELECT snapshot, period, id, label, features FROM pts"

DAILY_READS_BY_SEX_SQL = f"""
WITH {MONTH_POINTS_CTE.rstrip()},
{EVENTS_CTE.strip()},
cur AS (SELECT id, label FROM pts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot DESC, value, key) = 1)
SELECT ev.event_day, cur.label, count(*) AS reads, count(DISTINCT ev.user_id) AS readers
FROM ev LEFT JOIN cur ON cur.id = ev.user_id GROUP BY ALL
"""
