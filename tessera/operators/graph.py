"""Graph algorithms on edge tables ``src, dst``.

PageRank here is the unnormalised variant of the link-analysis jobs: every
page with out-links starts at rank 1.0; each round a ranked page sends
``rank / out_degree`` along each distinct out-edge, and the new rank set holds
exactly the pages that received something, at ``0.15 + 0.85 * received``.
Pages that receive nothing drop out, and pages without out-links pass nothing
on, so mass leaks and an acyclic graph ends up empty.

Both iterative algorithms write their state to a folder every round (or every
few rounds). Reading it back cuts the lineage, so plans stay small however
many rounds run, and a stopped run resumes from the last completed round.
Edges stay flat (one row per edge). PageRank cuts the out-links of a hub into
pieces that lie in different partitions, sends the hub's rank to each piece, and
sums contributions map-side before the shuffle by destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import bind_state, glob_paths, path_exists, scratch_path


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """``src, neighbors`` (distinct, ascending) and ``out_degree`` of every source."""
    return (distinct_edges(edges).groupBy("src")
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"), F.count("*").alias("out_degree")))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src, out_degree`` of every source, over distinct edges."""
    return distinct_edges(edges).groupBy("src").agg(F.count("*").alias("out_degree"))


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges with ``share = 1 / out_degree(src)``."""
    e = distinct_edges(edges)
    return e.join(out_degrees(e), "src").select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("share"))


def initial_ranks(weighted: DataFrame) -> DataFrame:
    return weighted.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def contributions(weighted: DataFrame, ranks: DataFrame) -> DataFrame:
    """What each edge carries this round: ``src, dst, contribution = rank * share``."""
    return (weighted.join(ranks, weighted["src"] == ranks["node"])
            .select("src", "dst", (F.col("rank") * F.col("share")).alias("contribution")))


def rank_update(contribs: DataFrame, damping: float = 0.85) -> DataFrame:
    """``node, received, rank`` for every node that received a contribution."""
    return (contribs.groupBy(F.col("dst").alias("node"))
            .agg(F.sum("contribution").alias("received"))
            .withColumn("rank", F.lit(1.0 - damping) + F.lit(damping) * F.col("received")))


class RoundStore:
    """Per-round tables in a folder, plus an append-only log of completed rounds."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def round_path(self, name: str, r: int) -> str:
        return f"{self.path}/{name}/round={r}"

    def write_round(self, name: str, r: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.round_path(name, r))
        return self.spark.read.parquet(self.round_path(name, r))

    def mark_done(self, r: int, finished: bool = False) -> None:
        (self.spark.createDataFrame([(r, finished)], "round int, finished boolean")
         .coalesce(1).write.mode("append").parquet(self.table("_progress")))

    def last_done(self) -> tuple[int, bool] | None:
        if not path_exists(self.spark, self.table("_progress")):
            return None
        row = (self.spark.read.parquet(self.table("_progress"))
               .orderBy(F.desc("round"), F.desc("finished")).first())
        return None if row is None else (row["round"], row["finished"])

    def completed_rounds(self, name: str) -> list[int]:
        """Rounds of ``name`` whose write committed (their folder has ``_SUCCESS``)."""
        found = glob_paths(self.spark, f"{self.table(name)}/round=*/_SUCCESS")
        return sorted(int(p.rstrip("/").split("/")[-2].split("=", 1)[1]) for p in found)

    def read_round(self, name: str, r: int) -> DataFrame:
        return self.spark.read.parquet(self.round_path(name, r))

    def read_rounds(self, name: str, upto: int) -> DataFrame:
        return (self.spark.read.parquet(self.table(name))
                .where(F.col("round") <= upto).drop("round"))

    def save_static(self, name: str, df: DataFrame) -> DataFrame:
        path = self.table(name)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


class KnownRows:
    """The rows of all rounds so far, cached in partitions by key, so that only new rows move to be compared.

    Rounds gather like the digits of a binary counter: two pieces of as many rounds become
    one. A row so changes its place about log2(rounds) times, and there are no more pieces.
    """

    def __init__(self, store: RoundStore, name: str, keys: list[str], upto: int):
        self.store, self.name, self.keys = store, name, keys
        self.partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        self.pieces: list[tuple[int, int, DataFrame]] = []
        for r in range(upto + 1):
            self.add(r)

    def add(self, r: int) -> None:
        first = r
        while self.pieces and self.pieces[-1][1] - self.pieces[-1][0] == r - first:
            first, _, piece = self.pieces.pop()
            piece.unpersist()
        rows = self.store.spark.read.parquet(*(self.store.round_path(self.name, i) for i in range(first, r + 1)))
        self.pieces.append((first, r, rows.select(self.keys).repartition(self.partitions, *self.keys).persist()))

    def new_among(self, rows: DataFrame) -> DataFrame:
        """The distinct ``rows`` that no round has."""
        rows = rows.select(self.keys).distinct()
        for _, _, piece in self.pieces:
            rows = rows.join(piece, self.keys, "left_anti")
        return rows

    def release(self) -> None:
        for _, _, piece in self.pieces:
            piece.unpersist()


def _partitioned_by_source(edges: DataFrame) -> DataFrame:
    """Edges hash-partitioned by source and cached: every round's join then
    shuffles only the newest paths, never the edge table."""
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(n, "src").persist()


#: Out-links of one page that stay together in a partition.
EDGES_PER_PIECE = 100_000


class SpreadEdges:
    """Weighted edges, cached in partitions by source and piece of its out-links.

    Every round's join then shuffles only the ranks, and no task holds all
    out-links of a hub. ``hubs`` lists the pages with several pieces; only their
    rank rows are repeated, once a piece.
    """

    def __init__(self, weighted: DataFrame, per_piece: int = EDGES_PER_PIECE):
        n = int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pieces = F.ceil(F.lit(1.0) / F.col("share") / per_piece)
        self.edges = (weighted.withColumn("pieces", pieces)
                      .withColumn("piece", F.pmod(F.xxhash64("dst"), "pieces"))
                      .repartition(n, "src", "piece").persist())
        self.hubs = (self.edges.where("pieces > 1")
                     .groupBy(F.col("src").alias("node")).agg(F.first("pieces").alias("pieces")).persist())

    def from_nodes(self, nodes: DataFrame) -> DataFrame:
        """The out-links of ``nodes`` (``node`` and any other columns), with the other columns."""
        last = F.coalesce(F.col("pieces"), F.lit(1)) - 1
        pieces = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")
        sent = nodes.join(self.hubs, "node", "left").select(*nodes.columns, pieces).withColumnRenamed("node", "src")
        return self.edges.join(sent, ["src", "piece"])

    def next_ranks(self, ranks: DataFrame, damping: float) -> DataFrame:
        """``node, rank`` after one more round."""
        carried = self.from_nodes(ranks).select("src", "dst", (F.col("rank") * F.col("share")).alias("contribution"))
        return rank_update(carried, damping).select("node", "rank")

    def release(self) -> None:
        self.hubs.unpersist()
        self.edges.unpersist()


def pagerank(edges: DataFrame, rounds: int = 10, damping: float = 0.85, state_path: str | None = None) -> DataFrame:
    """Ranks after ``rounds`` rounds: ``node, rank``.

    The ranks of every round are written under ``state_path`` (a fresh
    folder by default); a rerun with the same path resumes after the last
    round whose write completed, and fails if the edges or the damping differ.
    """
    spark = edges.sparkSession
    if state_path is None:
        state_path = scratch_path(spark, "pagerank")
    else:
        bind_state(edges, state_path, damping=damping)
    store = RoundStore(spark, state_path)
    done = [r for r in store.completed_rounds("ranks") if r <= rounds]
    if done and done[-1] == rounds:
        return store.read_round("ranks", rounds)
    weighted = store.save_static("edges", weighted_edges(edges))
    spread = SpreadEdges(weighted)
    try:
        if done:
            start, ranks = done[-1], store.read_round("ranks", done[-1])
        else:
            start, ranks = 0, store.write_round("ranks", 0, initial_ranks(weighted))
        for r in range(start + 1, rounds + 1):
            ranks = store.write_round("ranks", r, spread.next_ranks(ranks, damping))
        return ranks
    finally:
        spread.release()


def pagerank_until_stable(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                          max_rounds: int = 300, persist_every: int = 10,
                          state_path: str | None = None) -> DataFrame:
    """Rounds until the ranked set repeats and no rank moves more than ``tolerance``.

    Fails rather than returning an unconverged result after ``max_rounds``.
    Each round is written and read back, so its plan doesn't contain those of the rounds
    before, and compared with the previous one in one aggregate. Every ``persist_every``
    rounds the ranks go to ``state_path``, to stay; those between take turns in two folders.
    """
    spark = edges.sparkSession
    if state_path is None:
        state_path = scratch_path(spark, "pagerank-stable")
    else:
        bind_state(edges, state_path, damping=damping, tolerance=tolerance)
    store = RoundStore(spark, state_path)
    done = store.last_done()
    if done and done[1]:
        return store.read_round("ranks", done[0])
    weighted = store.save_static("edges", weighted_edges(edges))
    spread = SpreadEdges(weighted)
    start = done[0] if done else 0
    ranks = store.read_round("ranks", start) if done else store.write_round("ranks", 0, initial_ranks(weighted))
    if not done:
        store.mark_done(0)
    between = scratch_path(spark, "pagerank-between")
    try:
        for r in range(start + 1, max_rounds + 1):
            new, stays = spread.next_ranks(ranks, damping), r % persist_every == 0
            if stays:
                new = store.write_round("ranks", r, new)
            else:
                new.write.mode("overwrite").parquet(f"{between}/{r % 2}")
                new = spark.read.schema(new.schema).parquet(f"{between}/{r % 2}")
            cmp = (new.alias("n").join(ranks.alias("o"), F.col("n.node") == F.col("o.node"), "full_outer")
                   .agg(F.count_if(F.col("n.node").isNull() | F.col("o.node").isNull()).alias("changed_set"),
                        F.max(F.abs(F.col("n.rank") - F.col("o.rank"))).alias("moved"))
                   .first())
            stable = cmp["changed_set"] == 0 and (cmp["moved"] or 0.0) <= tolerance
            ranks = store.write_round("ranks", r, new) if stable and not stays else new
            if stable or stays:
                store.mark_done(r, finished=stable)
            if stable:
                return ranks
        raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")
    finally:
        spread.release()


def extend_paths(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Every path ``(src, via)`` followed by an edge ``(via, dst)``: ``src, via, dst``."""
    p, e = paths.alias("p"), edges.alias("e")
    return p.join(e, F.col("p.dst") == F.col("e.src")).select(
        F.col("p.src").alias("src"), F.col("p.dst").alias("via"), F.col("e.dst").alias("dst"))


def transitive_closure(edges: DataFrame, max_rounds: int = 1000, state_path: str | None = None) -> DataFrame:
    """All pairs joined by a directed path of one or more edges: ``src, dst``.

    Semi-naive iteration: each round extends only the paths found in the
    previous round by one edge and keeps the pairs not known yet; known pairs stay
    where they are (see :class:`KnownRows`). Each round's new pairs are written to
    ``state_path`` as a partition; the closure is the union of all rounds.
    Raises instead of truncating when ``max_rounds`` is reached.
    """
    spark = edges.sparkSession
    if state_path is None:
        state_path = scratch_path(spark, "closure")
    else:
        bind_state(edges, state_path)
    store = RoundStore(spark, state_path)
    e, known = _partitioned_by_source(store.save_static("edges", distinct_edges(edges))), None
    try:
        done = store.completed_rounds("paths")
        if done:
            r = done[-1]
            delta = store.read_round("paths", r)
            if r > 0 and delta.isEmpty():
                return store.read_rounds("paths", r)
        else:
            r = 0
            delta = store.write_round("paths", 0, e.select("src", "dst"))
        known = KnownRows(store, "paths", ["src", "dst"], r)
        while True:
            if r >= max_rounds:
                raise RuntimeError(f"transitive closure not complete after {max_rounds} rounds")
            r += 1
            delta = store.write_round("paths", r, known.new_among(extend_paths(e, delta)))
            if delta.isEmpty():
                return store.read_rounds("paths", r)
            known.add(r)
    finally:
        e.unpersist()
        if known:
            known.release()


def link_depths(edges: DataFrame, start: str, max_rounds: int = 1000, state_path: str | None = None) -> DataFrame:
    """Fewest edges from ``start`` to every node of the graph: ``node, depth``, null where no path leads.

    A breadth-first search: each round follows only the out-links of the nodes that the
    round before reached first. These nodes are written to ``state_path``, so a stopped run
    goes on from its last round. Fails instead of stopping short at ``max_rounds``.
    """
    spark = edges.sparkSession
    if state_path is None:
        state_path = scratch_path(spark, "link-depths")
    else:
        bind_state(edges, state_path, start=start)
    store = RoundStore(spark, state_path)
    weighted = store.save_static("edges", weighted_edges(edges))
    nodes = weighted.select(F.col("src").alias("node")).union(weighted.select("dst")).distinct()
    spread, known = SpreadEdges(weighted), None
    try:
        done = store.completed_rounds("reached")
        r = done[-1] if done else 0
        newest = store.read_round("reached", r) if done else store.write_round("reached", 0, nodes.where(F.col("node") == start))
        known = KnownRows(store, "reached", ["node"], r)
        while not newest.isEmpty():
            if r >= max_rounds:
                raise RuntimeError(f"pages remain to be reached after {max_rounds} rounds")
            r += 1
            found = spread.from_nodes(newest).select(F.col("dst").alias("node"))
            newest = store.write_round("reached", r, known.new_among(found))
            known.add(r)
    finally:
        spread.release()
        if known:
            known.release()
    depths = spark.read.parquet(store.table("reached")).select("node", F.col("round").cast("int").alias("depth"))
    return nodes.join(depths, "node", "left")


def degrees(edges: DataFrame) -> DataFrame:
    """``node, out_degree, in_degree`` over distinct edges; a self-link counts in both."""
    ends = distinct_edges(edges).select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    return ends.groupBy("node").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))


def kth_largest(rows: DataFrame, column: str, k: int) -> int | None:
    """The ``k``-th largest value of a column, equal values taking separate places; null if there are fewer rows.

    Counts the rows of each distinct value first, so only the distinct values are put in
    order. Degrees have few: their number grows with the square root of the edges.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc(column)))
    return counts.withColumn("above", above).where(F.col("above") >= k).agg(F.max(column)).first()[0]


def connected_components(edges: DataFrame, name: str = "components", max_rounds: int = 60) -> DataFrame:
    """The smallest node that each node is linked with, directly or not (``node``, ``component``).

    ``edges`` has two columns of BIGINT or STRING nodes; direction and repeats don't matter,
    rows with a null are left out, and a node linked only with itself is its own component.
    Each round a node takes the smallest label around it, passes it on to its former
    label, and then skips to its label's label, so long chains shorten quickly. Labels
    are written to the shared folder after each round.
    """
    spark = edges.sparkSession
    left, right = edges.columns
    # Each node is also linked with itself, so that one join brings its own label with those around it.
    ends = [F.struct(F.col(f"`{a}`").alias("node"), F.col(f"`{b}`").alias("other"))
            for a in (left, right) for b in (left, right)]
    links = edges.where(f"`{left}` IS NOT NULL AND `{right}` IS NOT NULL").select(F.inline(F.array(*ends))).distinct()
    path, kind = scratch_path(spark, name), edges.schema[left].dataType.simpleString()
    value = F.xxhash64("component") if kind == "string" else F.col("component")
    links.write.parquet(f"{path}/links")
    links = spark.read.schema(f"node {kind}, other {kind}").parquet(f"{path}/links")
    labels, total = links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), None
    for number in range(max_rounds):
        labels.write.parquet(f"{path}/round={number}")
        labels = spark.read.schema(f"node {kind}, component {kind}").parquet(f"{path}/round={number}")
        # Labels only ever fall, so an equal sum (of the hashes of strings) means that none changed.
        before, total = total, labels.agg(F.sum(value.cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        heard = links.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("component").alias("lowest"), F.max(F.when(F.col("node") == F.col("other"), F.col("component"))).alias("former"))
        told = F.array(F.struct("node", "lowest"), F.struct(F.col("former").alias("node"), "lowest"))
        lower = heard.select(F.inline(told)).groupBy("node").agg(F.min("lowest").alias("component"))
        next_labels = lower.select(F.col("node").alias("component"), F.col("component").alias("skipped"))
        labels = lower.join(next_labels, "component").select("node", F.col("skipped").alias("component"))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
