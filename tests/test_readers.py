"""Reader jobs, drift summaries and hubs: against DuckDB, and with histories cut into pieces."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_rows, spark_rows
from tessera.operators import graph, sequences
from tessera.plans import current, graphs, readers

CASES = [
    (readers.recommend_next_docs, readers.RECOMMEND_NEXT_DOCS_SQL),
    (readers.reader_visits, readers.READER_VISITS_SQL),
    (readers.reader_retention, readers.READER_RETENTION_SQL),
    (readers.trending_docs, readers.TRENDING_DOCS_SQL),
    (readers.reader_profile_coverage, readers.READER_PROFILE_COVERAGE_SQL),
    (current.feature_drift_by_snapshot, current.FEATURE_DRIFT_BY_SNAPSHOT_SQL),
    (graphs.hub_pages, graphs.HUB_PAGES_SQL),
    (graphs.doc_link_clusters, graphs.DOC_LINK_CLUSTERS_SQL),
]


@pytest.fixture
def many_pieces(spark):
    """Small sorted tables stay in several partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_tables(spark, odd, many_pieces, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd, sql))


def test_neighbours_across_pieces(spark, many_pieces):
    # One user holds most rows, so its history lies in several pieces; another has a single row.
    rows = [("busy", i, i if i % 7 == 0 else None) for i in range(200)] + [("rare", 5, 1), ("some", 1, None), ("some", 2, 2), ("some", 3, None)]
    table = spark.createDataFrame(rows, "who string, at int, mark int")
    pieces = sequences.in_pieces(table, "who", ["at"])
    assert pieces.where("who = 'busy'").select("piece").distinct().count() > 1
    following = {(r.who, r.at): r.after for r in sequences.with_next(pieces, "who", ["at"], "at", "after").collect()}
    assert following == {("busy", i): i + 1 if i < 199 else None for i in range(200)} | {
        ("rare", 5): None, ("some", 1): 2, ("some", 2): 3, ("some", 3): None}
    latest = {(r.who, r.at): r.last for r in sequences.with_greatest_before(pieces, "who", ["at"], "mark", "last").collect()}
    assert latest == {("busy", i): (i - 1) // 7 * 7 if i else None for i in range(200)} | {
        ("rare", 5): None, ("some", 1): None, ("some", 2): None, ("some", 3): 2}


def test_new_snapshot_parses_only_itself(spark, odd, tmp_path):
    path = str(tmp_path / "summaries")
    whole = spark.read.parquet(f"{odd}/profile_records.parquet")
    whole.where("snapshot <> '20260401'").write.parquet(str(tmp_path / "early" / "profile_records.parquet"))
    current.feature_drift_by_snapshot(spark, str(tmp_path / "early"), summary_path=path)
    files = {f: os.stat(f"{path}/{d}/{f}").st_mtime_ns for d in os.listdir(path) if "=" in d for f in os.listdir(f"{path}/{d}")}
    found = current.feature_drift_by_snapshot(spark, odd, summary_path=path)
    assert_same_rows(spark_rows(found), duck_rows(odd, current.FEATURE_DRIFT_BY_SNAPSHOT_SQL))
    now = {f: os.stat(f"{path}/{d}/{f}").st_mtime_ns for d in os.listdir(path) if "=" in d for f in os.listdir(f"{path}/{d}")}
    assert files.items() <= now.items() and len(now) > len(files)


def plain_depths(edges, start):
    depth, newest = {start: 0}, {start}
    while newest:
        newest = {b for a, b in edges if a in newest and b not in depth}
        depth |= dict.fromkeys(newest, max(depth.values()) + 1)
    return {node: depth.get(node) for edge in edges for node in edge}


def test_depths_match_plain_search(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(graph.SpreadEdges.__init__, "__defaults__", (3,))  # so that most pages count as hubs
    edges = [(f"p{i}", f"p{i * 7 % 40}") for i in range(40)] + [(f"p{i}", f"p{i + 1}") for i in range(0, 30, 2)] + [
        ("p0", f"q{i}") for i in range(20)] + [("far", "away"), ("p3", "p3"), ("p0", "p1"), ("p0", "p1")]
    edges += [(f"q{i}", f"q{i + 1}") for i in range(19, 30)]
    table = spark.createDataFrame(edges, "src string, dst string")
    for start in ("p0", "q19"):
        assert {r.node: r.depth for r in graph.link_depths(table, start).collect()} == plain_depths(edges, start)
    assert graph.link_depths(table, "nowhere").where("depth IS NOT NULL").count() == 0
    state = str(tmp_path / "state")
    with pytest.raises(RuntimeError, match="after 4 rounds"):
        graph.link_depths(table, "p0", max_rounds=4, state_path=state)
    assert {r.node: r.depth for r in graph.link_depths(table, "p0", state_path=state).collect()} == plain_depths(edges, "p0")


def test_known_rows_stay_in_place(spark, tmp_path):
    store = graph.RoundStore(spark, str(tmp_path))
    for r in range(6):
        store.write_round("paths", r, spark.range(r * 10, r * 10 + 10).selectExpr("id AS src", "id AS dst"))
    known = graph.KnownRows(store, "paths", ["src", "dst"], 5)
    assert [(a, b) for a, b, _ in known.pieces] == [(0, 3), (4, 5)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = known.new_among(spark.range(55, 65).selectExpr("id AS src", "id AS dst"))
        assert sorted(r.src for r in new.collect()) == list(range(60, 65))
        plan = new._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        known.release()
    # The joins themselves move only the new rows, once; the other exchanges filled the cache.
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and plan.count("LeftAnti") == 2


def test_kth_largest_counts_ties(spark):
    rows = spark.createDataFrame([(v,) for v in [9, 7, 7, 7, 3, 1]], "v int")
    assert [graph.kth_largest(rows, "v", k) for k in range(1, 8)] == [9, 7, 7, 7, 3, 1, None]
