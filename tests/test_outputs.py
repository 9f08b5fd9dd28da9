"""Jobs that write their results: every input row lands in exactly one output."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera import session
from tessera.plans import current, graphs, libsvm, profiles, readlogs
from tessera.sources import readlogs as rl


def _dirs():
    root = tempfile.mkdtemp(prefix="outputs-")
    return os.path.join(root, "a"), os.path.join(root, "b")


def test_profile_points_and_quarantine(spark, odd):
    points, quarantine = _dirs()
    got = profiles.profile_points(spark, odd, points_path=points, quarantine_path=quarantine)
    q = spark.read.parquet(quarantine)
    assert got.count() + q.count() == profiles.snapshot_records(spark, odd).count()
    assert got.count() == profiles.profile_points(spark, odd).count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "no_label_field", "empty_value", "bad_number", "bad_width"}
    with pytest.raises(Exception):
        profiles.profile_points(spark, odd, points_path=points)


def test_read_log_events_partitioned_by_day(spark, odd):
    events, quarantine = _dirs()
    got = readlogs.read_log_events(spark, odd, events_path=events, quarantine_path=quarantine)
    assert any(d.startswith("event_day=") for d in os.listdir(events))
    total = readlogs.read_logs(spark, odd).count()
    assert got.count() + spark.read.parquet(quarantine).count() == total
    assert got.count() == rl.read_events(readlogs.read_logs(spark, odd)).count()


def test_link_line_quarantine(spark, odd):
    quarantine, _ = _dirs()
    edges = graphs.link_edges(spark, odd, quarantine_path=quarantine)
    lines = graphs.link_lines(spark, odd).count()
    assert edges.groupBy().sum("lines").first()[0] + spark.read.parquet(quarantine).count() == lines


def test_libsvm_quarantine(spark, odd):
    quarantine, _ = _dirs()
    pts = libsvm.libsvm_points(spark, odd, quarantine_path=quarantine)
    q = spark.read.parquet(quarantine)
    assert q.count() > 0 and pts.count() > 0
    assert q.where("reason IS NULL").count() == 0


def test_rerun_of_a_repaired_snapshot_leaves_no_stale_rows(spark, tmp_path):
    points, quarantine = _dirs()
    good, bad = "\t".join(["1"] * 25), "broken"
    for values in ([good, bad], [good, good], [bad, bad]):
        data = tempfile.mkdtemp(dir=tmp_path)
        rows = [(f"{i:016x}\tmale", value, "month", "20260301") for i, value in enumerate(values)]
        spark.createDataFrame(rows, "key string, value string, period string, snapshot string").write.parquet(
            f"{data}/profile_records.parquet")
        kept = current.materialize_profile_points(spark, data, points, quarantine)
        assert kept.count() == values.count(good)
        rejected = spark.read.schema("key string, snapshot string").parquet(quarantine)
        assert rejected.count() == values.count(bad)


def test_parsing_jobs_set_rows_aside_without_being_given_paths(spark, odd):
    root = session.checkpoint_root(spark)
    written = {"profile-points", "profile-quarantine", "read-events", "read-log-quarantine", "link-line-quarantine",
               "libsvm-quarantine", "current-profiles"}
    before = set(session.glob_paths(spark, f"{root}/*"))
    jobs = (profiles.profile_points, readlogs.read_log_events, graphs.link_edges, libsvm.libsvm_points,
            current.profile_latest_upsert)
    for job in jobs:
        assert job(spark, odd).count() > 0
    new = set(session.glob_paths(spark, f"{root}/*")) - before
    assert {path.rsplit("/", 1)[1].rsplit("-", 1)[0] for path in new} == written
    assert all(spark.read.parquet(path).count() > 0 for path in new if "quarantine" in path)
    assert readlogs.read_log_events(spark, odd).columns == [
        "user_id", "doc_id", "event_time", "event_day", "client", "folder_day"]
