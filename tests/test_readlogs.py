"""Reading-log and current-profile jobs against DuckDB and their laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, spark_rows
from tessera.plans import current as C
from tessera.plans import readlogs as L
from tessera.sources import readlogs as rl

CASES = [
    ("read_log_line_count", L.read_log_line_count, L.READ_LOG_LINE_COUNT_SQL),
    ("read_log_daily_counts", L.read_log_daily_counts, L.READ_LOG_DAILY_COUNTS_SQL),
    ("read_log_events", L.read_log_events, L.READ_LOG_EVENTS_SQL),
    ("daily_active_readers", L.daily_active_readers, L.DAILY_ACTIVE_READERS_SQL),
    ("top_readers", L.top_readers, L.TOP_READERS_SQL),
    ("doc_popularity", L.doc_popularity, L.DOC_POPULARITY_SQL),
    ("late_arrivals", L.late_arrivals, L.LATE_ARRIVALS_SQL),
    ("record_count", L.record_count, L.RECORD_COUNT_SQL),
    ("profile_latest_upsert", C.profile_latest_upsert, C.PROFILE_LATEST_UPSERT_SQL),
    ("feature_summary_by_snapshot", C.feature_summary_by_snapshot, C.FEATURE_SUMMARY_BY_SNAPSHOT_SQL),
    ("daily_reads_by_sex", C.daily_reads_by_sex, C.DAILY_READS_BY_SEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data)), duck_rows(data, sql))


def test_line_rules(spark):
    # Made-up log lines in the layouts the app writes, good and bad.
    rows = [("20260301", "ABCDEF0123456789\tabcdef0123456789\t1772391472896\tweb\r"),
            ("20260301", "abcdef0123456789 ABCDEF0123456789 1772391472896 ipad"),
            ("20260302", ""), ("20260302", "abcdef0123456789\tABCDEF0123456789\tnull\tweb"),
            ("20260302", "abcdef0123456789\tABCDEF0123456789\tweb"),
            ("20260302", "abcdef0123456789\tABCDEF0123456789\t1772391472896\tkindle"),
            ("20260302", "abcdef012345678\tABCDEF0123456789\t1772391472896\tweb")]
    c = rl.classify_lines(spark.createDataFrame(rows, "day string, line string")).collect()
    assert [r.reason for r in c] == [None, None, "blank", "bad_time", "token_count", "bad_client", "bad_user_id"]
    assert c[0].user_id == "abcdef0123456789" and c[0].doc_id == "ABCDEF0123456789"
    assert str(c[0].event_day) == "2026-03-01"


def test_approx_readers_within_bound(spark, sf001):
    exact = {r.event_day: r.readers for r in L.daily_active_readers(spark, sf001).collect()}
    for r in L.approx_daily_readers(spark, sf001).collect():
        assert abs(r.readers_est - exact[r.event_day]) <= 0.05 * exact[r.event_day]


def test_top_docs(spark, sf001):
    pop = sorted(((r.reads, r.doc_id) for r in L.doc_popularity(spark, sf001).collect()), key=lambda t: (-t[0], t[1]))
    got = [(r.reads_est, r.doc_id) for r in L.approx_top_docs(spark, sf001).collect()]
    assert sorted(got, key=lambda t: (-t[0], t[1])) == pop[:20]


def test_latest_upsert_is_idempotent(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="cur-"), "t")
    a = C.profile_latest_upsert(spark, sf001, table_path=path)
    b = C.profile_latest_upsert(spark, sf001, table_path=path)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b)) == sorted(spark_rows(C.profile_latest_upsert(spark, sf001)))
    assert a.groupBy("id").count().where("count > 1").count() == 0


def test_materialize_replaces_only_its_partition(spark, sf001):
    root = tempfile.mkdtemp(prefix="mat-")
    pts, q = os.path.join(root, "p"), os.path.join(root, "q")
    full = C.materialize_profile_points(spark, sf001, pts, q)
    n = full.count()
    again = C.materialize_profile_points(spark, sf001, pts, q, snapshots=["20260301"])
    assert again.count() == n
    total = spark.read.parquet(os.path.join(root, "q")).count() + n
    assert total == spark.read.parquet(os.path.join(sf001, "profile_records.parquet")).count()


def test_score_latest_profiles(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="sc-"), "o")
    out = C.score_latest_profiles(spark, sf001, output_path=path)
    assert out.count() == C.profile_latest_upsert(spark, sf001).count()
    assert out.groupBy("id").count().where("count > 1").count() == 0
    assert out.where(F.col("score").isNull()).count() == 0
    first = sorted(spark_rows(out))
    again = C.score_latest_profiles(spark, sf001, output_path=path)
    assert sorted(spark_rows(again)) == first
    log = spark.read.parquet(os.path.join(path, "_log")).collect()
    assert len(log) == 2 and {r.model_id for r in log} == {"lr-month-standardised"}
    assert all(r.saved_at.startswith("2026-04-01") for r in log)
