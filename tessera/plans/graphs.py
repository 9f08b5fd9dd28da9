"""Graph jobs over page-link lines and the document-link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.session import scratch_path, written
from tessera.sources import links
from tessera.sources.tables import read_table


def link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines").select("line")


def page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page edges of the link lines."""
    return graph.distinct_edges(links.link_line_edges(link_lines(spark, data_dir)))


def doc_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct document edges, links to deleted documents dropped."""
    return graph.distinct_edges(links.doc_link_pairs(read_table(spark, data_dir, "doc_links")))


def link_edges(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Distinct ``src, dst`` of the link lines with the number of lines giving each.

    Lines without two tokens are written to ``quarantine_path`` (by default a new
    folder under the session's checkpoint folder).
    """
    lines = link_lines(spark, data_dir)
    links.link_line_quarantine(lines).write.mode("error").parquet(
        quarantine_path or scratch_path(spark, "link-line-quarantine"))
    return links.link_line_edges(lines).groupBy("src", "dst").agg(F.count("*").alias("lines"))


def link_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct out-neighbours and out-degree of every linking page."""
    return graph.adjacency(page_edges(spark, data_dir))


def rank_contributions_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each distinct edge carries in round one: ``1 / out_degree(src)``."""
    edges = page_edges(spark, data_dir)
    # The pages to start with are found by their out-degree, which the weights need as well, so Spark counts it once.
    linking = graph.out_degrees(edges).where("out_degree > 0")
    c = graph.contributions(graph.weighted_edges(edges), graph.initial_ranks(linking))
    return c.select("src", "dst", "contribution")


def rank_update_round(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Ranks after one round from ranks of 1.0: ``node, received, rank``."""
    w = graph.weighted_edges(page_edges(spark, data_dir))
    u = graph.rank_update(graph.contributions(w, graph.initial_ranks(w)), damping)
    return u.select("node", "received", "rank")


def pagerank_link_lines(spark: SparkSession, data_dir: str, rounds: int = 10, damping: float = 0.85,
                        state_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Unnormalised PageRank of the pages after a fixed number of rounds."""
    ranks = graph.pagerank(page_edges(spark, data_dir), rounds, damping, state_path)
    if output_path:
        ranks.write.mode("error").parquet(output_path)
    return ranks.select("node", "rank")


def pagerank_converged(spark: SparkSession, data_dir: str, damping: float = 0.85,
                       state_path: str | None = None) -> DataFrame:
    """PageRank run until the ranked pages and their ranks stop changing."""
    return graph.pagerank_until_stable(page_edges(spark, data_dir), damping, state_path=state_path)


HOME_PAGE = "https://www.portal.test/"


def click_depth(spark: SparkSession, data_dir: str, home: str = HOME_PAGE, max_rounds: int = 1000,
                state_path: str | None = None) -> DataFrame:
    """Clicks needed from the home page to every page (``node, depth``); null where no path leads."""
    return graph.link_depths(page_edges(spark, data_dir), home, max_rounds, state_path)


def hub_pages(spark: SparkSession, data_dir: str, one_in: int = 1000) -> DataFrame:
    """Pages in the top 0.1% by out- or in-degree, ties included, with their share of all edges."""
    pages = written(graph.degrees(page_edges(spark, data_dir)), "degrees")
    n, edges = pages.agg(F.count("*"), F.sum("out_degree")).first()
    k = -(-n // one_in)
    hub = F.lit(False)
    for column in ("out_degree", "in_degree"):
        limit = graph.kth_largest(pages, column, k) if n else 1
        hub = hub | (F.col(column) >= max(1, limit))
    return pages.where(hub).select("node", "out_degree", "in_degree", (F.col("out_degree") / edges).alias("out_share"),
                                   (F.col("in_degree") / edges).alias("in_share"))


def doc_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hang together through links, in any direction: ``doc, cluster, size``."""
    found = written(graph.connected_components(doc_edges(spark, data_dir), "doc-clusters"), "doc-clusters")
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("doc"), F.col("component").alias("cluster"), "size")


def pagerank_doc_links(spark: SparkSession, data_dir: str, rounds: int = 10, damping: float = 0.85,
                       state_path: str | None = None) -> DataFrame:
    """The same PageRank over the document-link table."""
    ranks = graph.pagerank(doc_edges(spark, data_dir), rounds, damping, state_path)
    return ranks.select("node", "rank")


def pagerank_top_pages(spark: SparkSession, data_dir: str, top: int = 20, rounds: int = 10) -> DataFrame:
    """The highest-ranked pages after ten rounds, with their share of all rank."""
    ranks = graph.pagerank(page_edges(spark, data_dir), rounds)
    total = ranks.agg(F.sum("rank").alias("t")).first()["t"]
    best = ranks.orderBy(F.desc("rank"), F.asc("node")).limit(top)
    # The window sees at most `top` rows.
    pos = F.row_number().over(Window.orderBy(F.desc("rank"), F.asc("node")))
    return best.select(pos.cast("int").alias("position"), "node", "rank",
                       (F.col("rank") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"))


def doc_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct document edges with their link count and sorted link kinds."""
    d = read_table(spark, data_dir, "doc_links").where(F.col("dst_doc").isNotNull())
    return (d.groupBy("src_doc", "dst_doc")
            .agg(F.count("*").alias("links"), F.sort_array(F.collect_set("link_kind")).alias("kinds")))


def transitive_closure_pairs(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """All ordered document pairs joined by a directed path of one or more links."""
    c = graph.transitive_closure(doc_edges(spark, data_dir), state_path=state_path)
    return c.select(F.col("src").alias("src_doc"), F.col("dst").alias("dst_doc"))


def transitive_closure_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pairs, self_pairs, sources`` of the closure."""
    c = transitive_closure_pairs(spark, data_dir)
    return c.agg(F.count("*").alias("pairs"), F.count_if(F.col("src_doc") == F.col("dst_doc")).alias("self_pairs"),
                 F.count_distinct("src_doc").alias("sources"))


def reachable_docs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents each linking document reaches, and whether it is on a cycle."""
    c = transitive_closure_pairs(spark, data_dir)
    return c.groupBy("src_doc").agg(F.count("*").alias("reachable"),
                                    F.max(F.col("src_doc") == F.col("dst_doc")).alias("on_cycle"))


def extend_paths_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge followed by a second edge, keeping the middle document."""
    e = doc_edges(spark, data_dir)
    p = graph.extend_paths(e, e)
    return p.select(F.col("src").alias("src_doc"), F.col("via").alias("via_doc"), F.col("dst").alias("dst_doc"))


def union_paths_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges (length 1) and two-link end pairs that are not edges (length 2)."""
    e = doc_edges(spark, data_dir)
    two = graph.extend_paths(e, e).select("src", "dst", F.lit(2).alias("length"))
    one = e.select("src", "dst", F.lit(1).alias("length"))
    u = one.unionByName(two).groupBy("src", "dst").agg(F.min("length").alias("length"))
    return u.select(F.col("src").alias("src_doc"), F.col("dst").alias("dst_doc"), F.col("length").cast("int"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

LINK_EDGES_CTE = r"""
lt AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM link_lines),
lk AS (SELECT string_split_regex(t, '\s+') AS tok FROM lt WHERE t <> ''),
le AS (SELECT tok[1] AS src, tok[2] AS dst FROM lk WHERE len(tok) >= 2)
"""

LINK_EDGES_SQL = f"WITH {LINK_EDGES_CTE} SELECT src, dst, count(*) AS lines FROM le GROUP BY ALL"

LINK_ADJACENCY_SQL = f"""
WITH {LINK_EDGES_CTE}, e AS (SELECT DISTINCT src, dst FROM le)
SELECT src, list_sort(list(dst)) AS neighbors, count(*) AS out_degree FROM e GROUP BY src
"""

RANK_CONTRIBUTIONS_ROUND_SQL = f"""
WITH {LINK_EDGES_CTE}, e AS (SELECT DISTINCT src, dst FROM le),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.src, e.dst, 1.0 / d.deg AS contribution FROM e JOIN d USING (src)
"""


def pagerank_sql(edges_cte: str, edges_query: str, rounds: int, damping: float = 0.85) -> str:
    """PageRank unrolled into one CTE per round."""
    parts = [edges_cte, f"e AS ({edges_query})",
             "d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)",
             "r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM d)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT e.dst AS node, {1 - damping} + {damping} * sum(p.rank / d.deg) AS rank "
            f"FROM r{i - 1} p JOIN e ON e.src = p.node JOIN d ON d.src = p.node GROUP BY e.dst)")
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts if p.strip()) + \
        f"\nSELECT node, rank FROM r{rounds}"


RANK_UPDATE_ROUND_SQL = f"""
WITH {LINK_EDGES_CTE}, e AS (SELECT DISTINCT src, dst FROM le),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.dst AS node, sum(1.0 / d.deg) AS received,
       0.15 + 0.85 * sum(1.0 / d.deg) AS rank
FROM e JOIN d USING (src) GROUP BY e.dst
"""

PAGERANK_LINK_LINES_SQL = pagerank_sql(LINK_EDGES_CTE, "SELECT DISTINCT src, dst FROM le", 10)

PAGERANK_DOC_LINKS_SQL = pagerank_sql(
    "", "SELECT DISTINCT src_doc AS src, dst_doc AS dst FROM doc_links WHERE dst_doc IS NOT NULL", 10)

DOC_LINK_EDGES_SQL = """
SELECT src_doc, dst_doc, count(*) AS links, list_sort(list(DISTINCT link_kind)) AS kinds
FROM doc_links WHERE dst_doc IS NOT NULL GROUP BY ALL
"""

DOC_EDGES_CTE = "e AS (SELECT DISTINCT src_doc AS src, dst_doc AS dst FROM doc_links WHERE dst_doc IS NOT NULL)"

HUB_PAGES_SQL = f"""
WITH {LINK_EDGES_CTE}, e AS (SELECT DISTINCT src, dst FROM le),
d AS (SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree
      FROM (SELECT src AS node, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e) GROUP BY node),
r AS (SELECT *, row_number() OVER (ORDER BY out_degree DESC) AS o, row_number() OVER (ORDER BY in_degree DESC) AS i,
             ceil(count(*) OVER () / 1000) AS k FROM d),
l AS (SELECT greatest(1, min(out_degree) FILTER (o <= k)) AS o, greatest(1, min(in_degree) FILTER (i <= k)) AS i FROM r)
SELECT node, out_degree, in_degree, out_degree / (SELECT count(*) FROM e) AS out_share, in_degree / (SELECT count(*) FROM e) AS in_share
FROM d, l WHERE out_degree >= l.o OR in_degree >= l.i
"""

DOC_LINK_CLUSTERS_SQL = f"""
WITH RECURSIVE {DOC_EDGES_CTE},
b AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
c AS (SELECT src AS doc, src AS other FROM b UNION SELECT c.doc, b.dst FROM c JOIN b ON c.other = b.src),
g AS (SELECT doc, min(other) AS cluster FROM c GROUP BY doc)
SELECT doc, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM g
"""

CLOSURE_CTE = f"""
{DOC_EDGES_CTE},
tc(src, dst) AS (SELECT src, dst FROM e UNION SELECT tc.src, e.dst FROM tc JOIN e ON tc.dst = e.src)
"""

TRANSITIVE_CLOSURE_PAIRS_SQL = f"WITH RECURSIVE {CLOSURE_CTE} SELECT src AS src_doc, dst AS dst_doc FROM tc"

TRANSITIVE_CLOSURE_SIZE_SQL = f"""
WITH RECURSIVE {CLOSURE_CTE}
SELECT count(*) AS pairs, count(*) FILTER (WHERE src = dst) AS self_pairs, count(DISTINCT src) AS sources FROM tc
"""

REACHABLE_DOCS_COUNT_SQL = f"""
WITH RECURSIVE {CLOSURE_CTE}
SELECT src AS src_doc, count(*) AS reachable, bool_or(src = dst) AS on_cycle FROM tc GROUP BY src
"""

EXTEND_PATHS_ONCE_SQL = f"""
WITH {DOC_EDGES_CTE}
SELECT a.src AS src_doc, a.dst AS via_doc, b.dst AS dst_doc FROM e a JOIN e b ON a.dst = b.src
"""

UNION_PATHS_ROUND_SQL = f"""
WITH {DOC_EDGES_CTE},
u AS (SELECT src, dst, 1 AS length FROM e
      UNION ALL SELECT a.src, b.dst, 2 FROM e a JOIN e b ON a.dst = b.src)
SELECT src AS src_doc, dst AS dst_doc, min(length)::INTEGER AS length FROM u GROUP BY ALL
"""

PAGERANK_TOP_PAGES_SQL = PAGERANK_LINK_LINES_SQL.replace(
    "SELECT node, rank FROM r10",
    "SELECT (row_number() OVER (ORDER BY rank DESC, node ASC))::INTEGER AS position, node, "
    "rank, rank / sum(rank) OVER () AS share "
    "FROM r10 ORDER BY rank DESC, node ASC LIMIT 20")
