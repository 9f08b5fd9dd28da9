"""Reader jobs: what people read next, whether they come back, and how their visits look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.sequences import in_pieces, with_greatest_before, with_next
from tessera.plans.current import MONTH_POINTS_CTE, current_profiles
from tessera.plans.readlogs import EVENTS_CTE, events


#: A user's events in the order in which they happened.
ORDER = ("event_time", "doc_id")


def recommend_next_docs(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """For every document, those that most readers open next: ``doc_id, rank, next_doc, readers``.

    A step leads from one event of a user to the next, if the documents differ. A user counts
    once per pair of documents, however busy.
    """
    reads = events(spark, data_dir).select("user_id", "event_time", "doc_id").distinct()
    steps = with_next(in_pieces(reads, "user_id", ORDER), "user_id", ORDER, "doc_id", "next_doc").where("next_doc <> doc_id")
    pairs = (steps.select("doc_id", "next_doc", "user_id").distinct()
             .groupBy("doc_id", "next_doc").agg(F.count("*").alias("readers")))
    best = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("readers"), "next_doc"))
    return pairs.withColumn("rank", best).where(F.col("rank") <= top).select("doc_id", "rank", "next_doc", "readers")


def reader_visits(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Every reader's visits: ``user_id, visit_start, visit_end, reads, docs``.

    A visit ends when its user reads nothing for more than ``pause_minutes``. It may last for
    days, as a crawler's does. Events repeated in the log count once.
    """
    reads = events(spark, data_dir).select("user_id", "event_time", "doc_id").distinct()
    times = with_next(in_pieces(reads, "user_id", ORDER), "user_id", ORDER, "event_time", "next_time")
    pause = F.unix_micros("next_time") - F.unix_micros("event_time")
    # The last event of a visit knows when the next one starts; the user's later events learn it from there.
    ends = times.withColumn("next_start", F.when(pause > pause_minutes * 60_000_000, F.col("next_time")))
    visits = with_greatest_before(ends, "user_id", ORDER, "next_start", "visit")
    # Documents are counted in two steps, as a crawler's visit may hold millions of events.
    per_doc = visits.groupBy("user_id", "visit", "doc_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("reads"))
    return per_doc.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("reads").alias("reads"),
        F.count("*").alias("docs")).drop("visit")


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers who come back, by week of first read: ``cohort_week, weeks_later, readers, share``.

    A user is reduced to the set of weeks (from Monday) with a read. Such sets merge, so even
    the busiest account leaves each partition as one short list.
    """
    monday = F.date_trunc("week", "event_day").cast("date")
    weeks = events(spark, data_dir).groupBy("user_id").agg(F.collect_set(monday).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("readers"))
    # All users of a cohort read in its first week. One row per two weeks reaches this window.
    cohort = F.max("readers").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("readers") / cohort)


def trending_docs(spark: SparkSession, data_dir: str, top: int = 10, days: int = 7) -> DataFrame:
    """Per day, the documents whose readership rose most against the week before.

    Returns ``event_day, rank, doc_id, readers, readers_before, rise``; ``rise`` is the day's
    readers less the daily mean of the ``days`` before. The log's first days have no such past.
    """
    reads = events(spark, data_dir).select("event_day", "doc_id", "user_id").distinct()
    daily = reads.groupBy("event_day", "doc_id").agg(F.count("*").alias("readers"))
    # A day's readers count towards each of the following days, so no window has to hold a document's whole past.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead")
    spread = daily.select("doc_id", "event_day", "readers", ahead).select(
        "doc_id", F.date_add("event_day", F.col("ahead")).alias("event_day"),
        F.when(F.col("ahead") == 0, F.col("readers")).otherwise(0).alias("now"),
        F.when(F.col("ahead") > 0, F.col("readers")).otherwise(0).alias("before"))
    sums = spread.groupBy("event_day", "doc_id").agg(F.sum("now").alias("readers"), F.sum("before").alias("readers_before"))
    first = daily.agg(F.min("event_day")).first()[0]
    gain = F.col("readers") * days - F.col("readers_before")  # whole numbers, so ties are exact
    rising = sums.where((F.datediff("event_day", F.lit(first)) >= days) & (gain > 0))
    best = F.row_number().over(Window.partitionBy("event_day").orderBy(gain.desc(), "doc_id"))
    return rising.withColumn("rank", best).where(F.col("rank") <= top).select(
        "event_day", "rank", "doc_id", "readers", "readers_before", (gain / days).alias("rise"))


def reader_profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's readers who have a current monthly profile: ``event_day, readers, with_profile, share``."""
    readers = events(spark, data_dir).select("event_day", "user_id").distinct()
    profiles = current_profiles(spark, data_dir, "month").select(F.col("id").alias("user_id"), F.lit(1).alias("known"))
    return (readers.join(profiles, "user_id", "left").groupBy("event_day")
            .agg(F.count("*").alias("readers"), F.count("known").alias("with_profile"))
            .withColumn("share", F.col("with_profile") / F.col("readers")))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

RECOMMEND_NEXT_DOCS_SQL = f"""
WITH {EVENTS_CTE},
s AS (SELECT user_id, doc_id, lead(doc_id) OVER (PARTITION BY user_id ORDER BY event_time, doc_id) AS next_doc FROM ev),
p AS (SELECT doc_id, next_doc, count(DISTINCT user_id) AS readers FROM s WHERE next_doc <> doc_id GROUP BY ALL)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY readers DESC, next_doc))::INTEGER AS rank, next_doc, readers
FROM p QUALIFY rank <= 5
"""

READER_VISITS_SQL = f"""
WITH {EVENTS_CTE},
e AS (SELECT DISTINCT user_id, event_time, doc_id FROM ev),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, doc_id) AS before FROM e),
v AS (SELECT *, count(*) FILTER (before IS NULL OR event_time - before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY event_time, doc_id) AS visit FROM g)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS reads, count(DISTINCT doc_id) AS docs
FROM v GROUP BY user_id, visit
"""

READER_RETENTION_SQL = f"""
WITH {EVENTS_CTE},
w AS (SELECT DISTINCT user_id, date_trunc('week', event_day)::DATE AS week FROM ev),
c AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
n AS (SELECT cohort_week, count(*) AS users FROM c WHERE week = cohort_week GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) / 7)::INTEGER AS weeks_later, count(*) AS readers, count(*) / any_value(users) AS share
FROM c JOIN n USING (cohort_week) GROUP BY cohort_week, week
"""

READER_PROFILE_COVERAGE_SQL = f"""
WITH {EVENTS_CTE.strip()}, {MONTH_POINTS_CTE.strip()},
m AS (SELECT DISTINCT id FROM pts)
SELECT event_day, count(DISTINCT user_id) AS readers, count(DISTINCT id) AS with_profile, count(DISTINCT id) / count(DISTINCT user_id) AS share
FROM ev LEFT JOIN m ON id = user_id GROUP BY event_day
"""

TRENDING_DOCS_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT event_day, doc_id, count(DISTINCT user_id) AS readers FROM ev GROUP BY ALL),
t AS (SELECT a.event_day, a.doc_id, a.readers,
             (SELECT coalesce(sum(b.readers), 0) FROM d b
              WHERE b.doc_id = a.doc_id AND b.event_day BETWEEN a.event_day - 7 AND a.event_day - 1)::BIGINT AS readers_before
      FROM d a WHERE a.event_day >= (SELECT min(event_day) + 7 FROM d))
SELECT event_day, (row_number() OVER (PARTITION BY event_day ORDER BY 7 * readers - readers_before DESC, doc_id))::INTEGER AS rank,
       doc_id, readers, readers_before, (7 * readers - readers_before) / 7 AS rise
FROM t WHERE 7 * readers > readers_before QUALIFY rank <= 10
"""
