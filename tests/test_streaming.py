"""Streaming jobs: final results equal the batch jobs; restarts add nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from tessera.plans import current as C
from tessera.plans import graphs as G
from tessera.plans import models as M
from tessera.plans import readlogs as L
from tessera.streaming import jobs as S


def _dirs():
    root = tempfile.mkdtemp(prefix="stream-")
    return os.path.join(root, "out"), os.path.join(root, "ck")


def test_read_log_counts(spark, odd):
    out, ck = _dirs()
    got = S.stream_read_log_counts(spark, odd, out, ck)
    assert_same_rows(spark_rows(got), spark_rows(L.read_log_daily_counts(spark, odd).drop("blank")))
    again = S.stream_read_log_counts(spark, odd, out, ck)
    assert_same_rows(spark_rows(again), spark_rows(got))


def test_link_edges_dedup(spark, odd):
    out, ck = _dirs()
    got = S.stream_link_edges_dedup(spark, odd, out, ck)
    assert_same_rows(spark_rows(got), spark_rows(G.link_edges(spark, odd).drop("lines")))
    assert_same_rows(spark_rows(S.stream_link_edges_dedup(spark, odd, out, ck)), spark_rows(got))


def test_doc_popularity(spark, odd):
    out, ck = _dirs()
    got = S.stream_doc_popularity(spark, odd, out, ck)
    assert_same_rows(spark_rows(got), spark_rows(L.doc_popularity(spark, odd)))
    assert_same_rows(spark_rows(S.stream_doc_popularity(spark, odd, out, ck)), spark_rows(got))


def test_daily_readers_watermark(spark, odd):
    out, ck = _dirs()
    got = {r.event_day: (r.readers, r.reads) for r in S.stream_daily_readers_watermark(spark, odd, out, ck).collect()}
    ev = L.events(spark, odd).where("folder_day <= date_add(event_day, 2)")
    exp = {r.event_day: (r.readers, r.reads)
           for r in ev.groupBy("event_day").agg(F.count_distinct("user_id").alias("readers"),
                                                F.count("*").alias("reads")).collect()}
    assert got == exp
    full = {r.event_day: (r.readers, r.reads) for r in L.daily_active_readers(spark, odd).collect()}
    assert all(v[0] <= full[k][0] and v[1] <= full[k][1] for k, v in got.items())
    closed = {r.event_day: (r.readers, r.reads) for r in S.closed_days(spark, out).collect()}
    assert closed and all(got[day] == value for day, value in closed.items())
    late = spark.read.parquet(os.path.join(out, "late")).count()
    assert late + sum(v[1] for v in got.values()) == L.events(spark, odd).count()


def test_score_profiles(spark, odd):
    out, ck = _dirs()
    got = S.stream_score_profiles(spark, odd, out, ck)
    raw = M.saved_model(spark, odd, M.RAW_MODEL)
    pts = C.all_snapshot_points(spark, odd)
    exp = raw.transform(pts).selectExpr("snapshot", "id", "label", "score", "prediction")
    assert_same_rows(spark_rows(got), spark_rows(exp))
    assert_same_rows(spark_rows(S.stream_score_profiles(spark, odd, out, ck)), spark_rows(got))


def test_profile_upsert(spark, odd):
    out, ck = _dirs()
    got = S.stream_profile_upsert(spark, odd, out, ck)
    assert_same_rows(spark_rows(got), spark_rows(C.profile_latest_upsert(spark, odd)))


def test_profile_upsert_ignores_older_snapshot_arriving_later(spark, odd):
    records = spark.read.parquet(os.path.join(odd, "profile_records.parquet"))
    data = tempfile.mkdtemp(prefix="upsert-data-")
    table = os.path.join(data, "profile_records.parquet")
    # Newest month first, then the older months: one file per batch.
    months = sorted(r.snapshot for r in records.where("period = 'month'").select("snapshot").distinct().collect())
    for i, snap in enumerate(reversed(months)):
        (records.where(F.col("snapshot") == snap).coalesce(1)
         .write.mode("append").parquet(table))
        assert len([f for f in os.listdir(table) if f.endswith(".parquet")]) == i + 1
    out, ck = _dirs()
    got = S.stream_profile_upsert(spark, data, out, ck, max_files_per_trigger=1)
    assert len(os.listdir(os.path.join(out, "versions"))) == len(months)
    assert_same_rows(spark_rows(C.read_published(spark, out)), spark_rows(got))
    assert_same_rows(spark_rows(got), spark_rows(C.profile_latest_upsert(spark, odd)))


def test_folders_that_arrive_late_or_out_of_order(spark, tmp_path):
    """A first batch of only late lines, then a folder older than the newest: closed days stay right."""
    table = str(tmp_path / "data" / "read_logs.parquet")
    noon = 1772452800000  # 2 March 2026, 12:00 UTC
    # Made-up log lines: (folder day, days after 2 March, user).
    folders = [[("20260310", 0, "a")], [("20260309", 6, "b")], [("20260303", 0, "c"), ("20260302", 0, "d")]]
    out, ck = _dirs()
    for lines in folders:
        rows = [(day, f"{user * 16}\t{'AB' * 8}\t{noon + after * 86_400_000}\tweb") for day, after, user in lines]
        spark.createDataFrame(rows, "day string, line string").coalesce(1).write.mode("append").parquet(table)
        got = S.stream_daily_readers_watermark(spark, str(tmp_path / "data"), out, ck).collect()
    assert sorted((str(r.event_day), r.readers, r.reads) for r in got) == [("2026-03-02", 2, 2), ("2026-03-08", 1, 1)]
    assert [(str(r.event_day), r.readers, r.reads) for r in S.closed_days(spark, out).collect()] == [("2026-03-02", 2, 2)]
