"""Reading-log jobs: line counts, read events and reader analytics.

Distinct-reader counts aggregate ``(key, user_id)`` pairs map-side first, so
the crawler account (a tenth of all lines) and the headline documents are
collapsed per partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import trim_space
from tessera.session import scratch_path
from tessera.sources import readlogs as rl
from tessera.sources.tables import RAW_TEXT_TABLES, read_table


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "read_logs").select("day", "line")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.read_events(read_logs(spark, data_dir))


def read_log_line_count(spark: SparkSession, data_dir: str, day: str = "20260302") -> DataFrame:
    """Lines of one folder day, blank, junk and repeated lines included (0 when absent)."""
    n = read_logs(spark, data_dir).where(F.col("day") == day).agg(F.count("*").alias("lines"))
    return n.select(F.lit(day).alias("day"), "lines")


def read_log_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and blank lines per folder day."""
    return (read_logs(spark, data_dir).groupBy("day")
            .agg(F.count("*").alias("lines"),
                 F.count_if(trim_space("line") == "").alias("blank")))


def read_log_events(spark: SparkSession, data_dir: str, events_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Valid lines as typed read events; invalid lines set aside with their folder day.

    Events are written partitioned by event day and the invalid lines go to the
    quarantine (without paths, both to new folders under the session's checkpoint folder).
    """
    events_path = events_path or scratch_path(spark, "read-events")
    classified = rl.classify_lines(read_logs(spark, data_dir)).persist()
    try:
        (classified.where(F.col("reason").isNotNull()).select("day", "line", "reason")
         .write.mode("error").parquet(quarantine_path or scratch_path(spark, "read-log-quarantine")))
        found = classified.where(F.col("reason").isNull()).select(
            "user_id", "doc_id", "event_time", "event_day", "client", "folder_day")
        found.write.mode("error").partitionBy("event_day").parquet(events_path)
    finally:
        classified.unpersist()
    return spark.read.schema(found.schema).parquet(events_path).select(*found.columns)


def daily_active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers and reads per event day."""
    return (events(spark, data_dir).groupBy("event_day")
            .agg(F.count_distinct("user_id").alias("readers"), F.count("*").alias("reads")))


def approx_daily_readers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact reads and HyperLogLog++ distinct-reader estimates per event day."""
    return (events(spark, data_dir).groupBy("event_day")
            .agg(F.count("*").alias("reads"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("readers_est")))


def _top(counts: DataFrame, key: str, value: str, top: int, rank_name: str) -> DataFrame:
    best = counts.orderBy(F.desc(value), F.asc(key)).limit(top)
    # The window sees at most `top` rows.
    pos = F.row_number().over(Window.orderBy(F.desc(value), F.asc(key)))
    return best.withColumn(rank_name, pos.cast("int"))


def top_readers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The users with the most read events, with their share of all events."""
    per_user = events(spark, data_dir).groupBy("user_id").agg(F.count("*").alias("reads"))
    total = per_user.agg(F.sum("reads")).scalar()  # Spark reuses the shuffle of per_user
    best = _top(per_user, "user_id", "reads", top, "rank")
    return best.select("rank", "user_id", "reads", (F.col("reads") / total).alias("share"))


def doc_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads, distinct readers, first and last read of every document."""
    return (events(spark, data_dir).groupBy("doc_id")
            .agg(F.count("*").alias("reads"), F.count_distinct("user_id").alias("readers"),
                 F.min("event_time").alias("first_read"), F.max("event_time").alias("last_read")))


def approx_top_docs(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most-read documents with their read counts.

    Counts are aggregated map-side (hash aggregation spills to disk, so memory
    per task stays bounded) and only the top rows are kept per partition
    before the final merge; the counts reported are exact, which is within
    any error bound.
    """
    per_doc = events(spark, data_dir).groupBy("doc_id").agg(F.count("*").alias("reads_est"))
    return per_doc.orderBy(F.desc("reads_est"), F.asc("doc_id")).limit(top)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events by the days between their event day and folder day."""
    lags = (events(spark, data_dir)
            .groupBy(F.datediff("folder_day", "event_day").cast("int").alias("lag_days"))
            .agg(F.count("*").alias("events")))
    # One row per distinct lag: a handful of rows, so one unpartitioned window is bounded.
    total = F.sum("events").over(Window.partitionBy())
    return lags.select("lag_days", "events", (F.col("events") / total).alias("share"))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw text table, blank, malformed and repeated rows included."""
    parts = [read_table(spark, data_dir, t).agg(F.count("*").alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in RAW_TEXT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

EVENTS_CTE = r"""
lt AS (SELECT day, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM read_logs),
tk AS (SELECT day, string_split_regex(t, '\s+') AS tok FROM lt WHERE t <> ''),
ok AS (SELECT day, tok FROM tk
       WHERE len(tok) = 4 AND regexp_matches(tok[1], '^[0-9A-Fa-f]{16}$')
         AND regexp_matches(tok[2], '^[0-9A-Fa-f]{16}$') AND regexp_matches(tok[3], '^[0-9]+$')
         AND TRY_CAST(tok[3] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
         AND tok[4] IN ('android', 'iphone', 'web', 'ipad')),
ev AS (SELECT lower(tok[1]) AS user_id, upper(tok[2]) AS doc_id,
              make_timestamp(CAST(tok[3] AS BIGINT) * 1000) AS event_time,
              CAST(make_timestamp(CAST(tok[3] AS BIGINT) * 1000) AS DATE) AS event_day,
              tok[4] AS client, CAST(strptime(day, '%Y%m%d') AS DATE) AS folder_day
       FROM ok)
"""

READ_LOG_LINE_COUNT_SQL = "SELECT '20260302' AS day, count(*) AS lines FROM read_logs WHERE day = '20260302'"

READ_LOG_DAILY_COUNTS_SQL = r"""
SELECT day, count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') = '') AS blank
FROM read_logs GROUP BY day
"""

READ_LOG_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM ev"

DAILY_ACTIVE_READERS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_day, count(DISTINCT user_id) AS readers, count(*) AS reads FROM ev GROUP BY event_day
"""

TOP_READERS_SQL = f"""
WITH {EVENTS_CTE},
u AS (SELECT user_id, count(*) AS reads FROM ev GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY reads DESC, user_id))::INTEGER AS rank, user_id, reads,
       reads / (SELECT count(*) FROM ev) AS share
FROM u ORDER BY reads DESC, user_id LIMIT 10
"""

DOC_POPULARITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT doc_id, count(*) AS reads, count(DISTINCT user_id) AS readers,
       min(event_time) AS first_read, max(event_time) AS last_read
FROM ev GROUP BY doc_id
"""

LATE_ARRIVALS_SQL = f"""
WITH {EVENTS_CTE},
l AS (SELECT (folder_day - event_day)::INTEGER AS lag_days, count(*) AS events FROM ev GROUP BY ALL)
SELECT lag_days, events, events / sum(events) OVER () AS share FROM l
"""

RECORD_COUNT_SQL = """
SELECT 'read_logs' AS table_name, count(*) AS rows FROM read_logs
UNION ALL SELECT 'link_lines', count(*) FROM link_lines
UNION ALL SELECT 'libsvm_lines', count(*) FROM libsvm_lines
UNION ALL SELECT 'profile_records', count(*) FROM profile_records
"""
