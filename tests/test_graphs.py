"""Graph jobs against DuckDB, and small graphs with hand-computed results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, spark_rows
from tessera.operators import graph
from tessera.plans import graphs as G
from tessera.sources import links

CASES = [
    ("link_edges", G.link_edges, G.LINK_EDGES_SQL),
    ("link_adjacency", G.link_adjacency, G.LINK_ADJACENCY_SQL),
    ("rank_contributions_round", G.rank_contributions_round, G.RANK_CONTRIBUTIONS_ROUND_SQL),
    ("rank_update_round", G.rank_update_round, G.RANK_UPDATE_ROUND_SQL),
    ("pagerank_link_lines", G.pagerank_link_lines, G.PAGERANK_LINK_LINES_SQL),
    ("pagerank_doc_links", G.pagerank_doc_links, G.PAGERANK_DOC_LINKS_SQL),
    ("pagerank_top_pages", G.pagerank_top_pages, G.PAGERANK_TOP_PAGES_SQL),
    ("doc_link_edges", G.doc_link_edges, G.DOC_LINK_EDGES_SQL),
    ("transitive_closure_pairs", G.transitive_closure_pairs, G.TRANSITIVE_CLOSURE_PAIRS_SQL),
    ("transitive_closure_size", G.transitive_closure_size, G.TRANSITIVE_CLOSURE_SIZE_SQL),
    ("reachable_docs_count", G.reachable_docs_count, G.REACHABLE_DOCS_COUNT_SQL),
    ("extend_paths_once", G.extend_paths_once, G.EXTEND_PATHS_ONCE_SQL),
    ("union_paths_round", G.union_paths_round, G.UNION_PATHS_ROUND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data)), duck_rows(data, sql))


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


SMALL = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("d", "a")]


@pytest.mark.parametrize("rounds,expected", [
    (0, {"a": 1.0, "b": 1.0, "d": 1.0}),
    (1, {"a": 1.85, "b": 0.575, "c": 0.575}),
    (2, {"a": 0.63875, "b": 0.93625, "c": 0.93625}),
])
def test_small_pagerank(spark, rounds, expected):
    got = {r.node: r.rank for r in graph.pagerank(_edges(spark, SMALL), rounds).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_acyclic_pagerank_empties(spark):
    assert graph.pagerank(_edges(spark, [("1", "2"), ("2", "3")]), 3).count() == 0


def test_pagerank_resumes(spark):
    state = os.path.join(tempfile.mkdtemp(prefix="pr-"), "s")
    a = {r.node: r.rank for r in graph.pagerank(_edges(spark, SMALL), 2, state_path=state).collect()}
    b = {r.node: r.rank for r in graph.pagerank(_edges(spark, SMALL), 3, state_path=state).collect()}
    c = {r.node: r.rank for r in graph.pagerank(_edges(spark, SMALL), 3).collect()}
    assert b == pytest.approx(c) and a != b


def test_small_closure(spark):
    e = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (2, 3)], "src int, dst int")
    got = sorted(spark_rows(graph.transitive_closure(e)))
    assert got == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]


def test_closure_round_limit_raises(spark):
    e = spark.createDataFrame([(i, i + 1) for i in range(6)], "src int, dst int")
    with pytest.raises(RuntimeError):
        graph.transitive_closure(e, max_rounds=2)


def test_closure_is_idempotent(spark, sf001):
    c = G.transitive_closure_pairs(spark, sf001)
    again = graph.transitive_closure(c.select(F.col("src_doc").alias("src"), F.col("dst_doc").alias("dst")))
    assert sorted(spark_rows(c)) == sorted(spark_rows(again))


def test_converged_pagerank_is_fixed_point(spark, sf001):
    ranks = {r.node: r.rank for r in G.pagerank_converged(spark, sf001).collect()}
    w = graph.weighted_edges(G.page_edges(spark, sf001)).collect()
    received = {}
    for e in w:
        if e.src in ranks:
            received[e.dst] = received.get(e.dst, 0.0) + ranks[e.src] * e.share
    assert received.keys() == ranks.keys()
    for node, rank in ranks.items():
        assert rank == pytest.approx(0.15 + 0.85 * received[node], rel=1e-6)


def test_plans_of_converging_ranks_do_not_grow(spark, monkeypatch):
    sizes, step = [], graph.SpreadEdges.next_ranks

    def noted(self, ranks, damping):
        sizes.append(len(ranks._jdf.queryExecution().executedPlan().toString()))
        return step(self, ranks, damping)

    monkeypatch.setattr(graph.SpreadEdges, "next_ranks", noted)
    edges = _edges(spark, [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")])
    assert graph.pagerank_until_stable(edges, tolerance=0.05).count() == 3 and len(sizes) > 5
    assert max(sizes[1:]) < 1.5 * min(sizes[1:])


def test_link_line_parsing(spark):
    # Made-up link lines in the export's odd layouts.
    lines = spark.createDataFrame([(" x  y nofollow",), ("x\ty",), ("",), ("   ",), ("solo",), ("x x",)], "line string")
    c = {r.line: (r.src, r.dst, r.reason) for r in links.classify_link_lines(lines).collect()}
    assert c[" x  y nofollow"] == ("x", "y", None)
    assert c["x\ty"] == ("x", "y", None)
    assert c[""][2] == "blank" and c["   "][2] == "blank"
    assert c["solo"][2] == "single_token"
    assert c["x x"] == ("x", "x", None)


def test_pagerank_rewrites_an_unfinished_round(spark):
    state = os.path.join(tempfile.mkdtemp(prefix="pr-"), "s")
    graph.pagerank(_edges(spark, SMALL), 2, state_path=state)
    # A stopped run leaves round 3 half-written: a folder without its commit marker.
    broken = os.path.join(state, "ranks", "round=3")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "w") as f:
        f.write("not parquet")
    got = {r.node: r.rank for r in graph.pagerank(_edges(spark, SMALL), 3, state_path=state).collect()}
    fresh = {r.node: r.rank for r in graph.pagerank(_edges(spark, SMALL), 3).collect()}
    assert got == pytest.approx(fresh)


def test_closure_resumes_after_round_limit(spark):
    e = spark.createDataFrame([(i, i + 1) for i in range(6)] + [(6, 0)], "src int, dst int")
    state = os.path.join(tempfile.mkdtemp(prefix="tc-"), "s")
    with pytest.raises(RuntimeError):
        graph.transitive_closure(e, max_rounds=2, state_path=state)
    resumed = sorted(spark_rows(graph.transitive_closure(e, state_path=state)))
    assert resumed == sorted(spark_rows(graph.transitive_closure(e)))
    assert len(resumed) == 49


def test_state_of_another_graph_is_refused(spark, tmp_path):
    first = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    other = spark.createDataFrame([("x", "y")], "src string, dst string")
    for name, run in (("ranks", graph.pagerank), ("paths", graph.transitive_closure)):
        path = str(tmp_path / name)
        rows = sorted(map(tuple, run(first, state_path=path).collect()))
        assert sorted(map(tuple, run(first, state_path=path).collect())) == rows
        with pytest.raises(ValueError, match="other data"):
            run(other, state_path=path)


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (None, 5), (200, 200)]
    rows = graph.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 200}


def test_rounds_of_connected_components_have_small_plans(spark, monkeypatch):
    """A round joins links with labels, and labels with labels: three joins, as the second reads its rows twice."""
    joins, write = [], DataFrameWriter.parquet
    def noted(writer, path, *args, **kwargs):
        joins.append(writer._df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner"))
        return write(writer, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    graph.connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long"))
    assert len(joins) > 3 and max(joins) == 3


def test_out_links_of_a_hub_lie_in_several_partitions(spark):
    pairs = [("hub", f"p{i}") for i in range(200)] + [(f"p{i}", "hub" if i % 3 else "p0") for i in range(200)]
    weighted = graph.weighted_edges(_edges(spark, pairs))
    whole, split = graph.SpreadEdges(weighted), graph.SpreadEdges(weighted, per_piece=20)
    assert whole.hubs.count() == 0 and [tuple(r) for r in split.hubs.collect()] == [("hub", 10)]
    tasks = split.edges.where("src = 'hub'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 120
    ranks = graph.initial_ranks(weighted)
    a, b = ({r.node: r.rank for r in s.next_ranks(ranks, 0.85).collect()} for s in (whole, split))
    assert a == pytest.approx(b, rel=1e-12) and len(a) == 201


def test_contributions_of_odd_lines(spark, tmp_path):
    lines = ["a b", "a\t b more", "a a", " a  c ", "b a", "", "  ", "alone", None, "A b"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(str(tmp_path / "link_lines.parquet"))
    found = sorted(tuple(r) for r in G.rank_contributions_round(spark, str(tmp_path)).collect())
    assert found == [("A", "b", 1.0), ("a", "a", 1 / 3), ("a", "b", 1 / 3), ("a", "c", 1 / 3), ("b", "a", 1.0)]


def test_contributions_of_a_page_sum_to_one(spark, sf001):
    sums = G.rank_contributions_round(spark, sf001).groupBy("src").agg(F.sum("contribution").alias("s"))
    assert sums.where("abs(s - 1) > 1e-9").count() == 0
