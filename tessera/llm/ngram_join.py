"""Join texts whose sets of word n-grams overlap strongly (Jaccard similarity).

1. Texts with the same set form one class, so exact copies never meet each other.
   Sets that share too few n-grams with any other are settled by looking at a
   quarter of their n-grams; of each other set, one text is read again (rarely more).
2. N-grams are put in one global order, rarest first. Two sets can only be similar
   if they share one of their first few n-grams; sets without such an n-gram that
   another set has too are settled at once. The others fall into candidate groups.
3. The order is cut into fragments. Each fragment counts the overlaps of a group's
   sets within its own part of the order; a pair's overlap is the sum over all
   fragments. Large groups are cut into blocks, and each pair of blocks is a task.

Tasks return overlap tables and one link per text, never a row per pair, so a group
of thousands of near copies stays small. No candidate is dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import as_bytes, read_documents, slices, spare_name, whole_text
from tessera.operators.graph import connected_components
from tessera.session import written

FRAGMENTS = 4
BLOCK_SETS = 512
COLUMNS = 4096
#: One n-gram in so many is looked at first, to settle the sets that share too little.
PART = 4
#: Bits of one bitmap (Spark's size), bits for each id to look up, and bitmaps at most (16 MB).
BITMAP_BITS, ID_BITS, MOST_BITMAPS = 1 << 15, 16, 4096
BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in order; for arrays as short as a text's, sorting takes far less time than ``np.unique``."""
    hashes = np.sort(hashes)
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


def shingles(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Hashes of each text's distinct runs of so many words, sorted; of all its words if it has fewer."""
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    inside = ~BLANK[data]
    edges = np.diff(inside.astype(np.int8), prepend=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return [np.zeros(0, np.int64)] * len(texts)
    # A word's hash is the sum of the hashes of its bytes with their places.
    place = (np.flatnonzero(inside) - np.repeat(starts, stops - starts)).astype(np.uint64)
    lengths = stops - starts
    word = np.add.reduceat(_mix((place << np.uint64(8) | data[inside]) * STEP), np.cumsum(lengths) - lengths)

    before = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    n = np.diff(before)
    run = np.minimum(n, words)
    count = np.where(n > 0, n - run + 1, 0)
    ends = np.cumsum(count)
    at = np.arange(ends[-1]) + np.repeat(before[:-1] - (ends - count), count)
    run = np.repeat(run, count)
    out = run.astype(np.uint64)
    for i in range(words):
        out = np.where(i < run, _mix(out * STEP + word[np.minimum(at + i, len(word) - 1)]), out)
    return [_distinct(x) for x in np.split(out.view(np.int64), ends[:-1])]


def _in_part(hashes: np.ndarray) -> np.ndarray:
    return hashes[hashes % PART == 0]


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and the id that a row is looked up by (``row_id``), which is never null."""
    text, doc_id = whole_text(), F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.xxhash64(text)).alias("row_id"), text.alias("text"))


def _sets(batch: pa.RecordBatch, words: int):
    """Sets of a batch's texts with their ids, some texts at a time."""
    texts = as_bytes(batch["text"])
    for a, b in slices(texts):
        sets = shingles(texts[a:b], words)
        yield a, b, sets, pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64())


def set_members(texts: DataFrame, words: int) -> DataFrame:
    """Each text's set (``set_id``, null without words), its size ``n``, and how many of its n-grams are looked at first."""
    def run(batches):
        for batch in batches:
            for a, b, sets, ids in _sets(batch, words):
                yield pa.record_batch({"doc_id": batch["doc_id"][a:b], "row_id": batch["row_id"][a:b], "set_id": ids,
                                       "n": pa.array([len(s) for s in sets], pa.int64()),
                                       "in_part": pa.array([len(_in_part(s)) for s in sets], pa.int64())})

    return texts.mapInArrow(run, "doc_id long, row_id long, set_id long, n long, in_part long")


def set_shingles(texts: DataFrame, words: int, part: bool) -> DataFrame:
    """One row per text and n-gram (``set_id``, ``shingle``); with ``part``, only for the n-grams looked at first."""
    def run(batches):
        for batch in batches:
            for _, _, sets, ids in _sets(batch, words):
                sets = [_in_part(s) for s in sets] if part else sets
                ends = np.cumsum([0, *(len(s) for s in sets)])
                yield pa.record_batch({"set_id": ids, "shingles": pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), np.concatenate(sets))})

    sets = texts.mapInArrow(run, "set_id long, shingles array<long>")
    return sets.where("set_id IS NOT NULL").select("set_id", F.explode("shingles").alias("shingle"))


def rows_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``row_id`` is among ``ids``, and a few others; their texts are not shuffled.

    Each id sets one bit of a table of bitmaps, which is small enough to be sent to every task.
    """
    n = min(ids.count() * ID_BITS // BITMAP_BITS + 1, MOST_BITMAPS)
    place = F.pmod(F.xxhash64("row_id"), F.lit(n * BITMAP_BITS))
    number, bit = F.floor(place / BITMAP_BITS).alias("bitmap"), place % BITMAP_BITS
    bitmaps = ids.groupBy(number).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("bitmap", number).join(F.broadcast(bitmaps), "bitmap")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*texts.columns))


def prefix_length(percent: int):
    """How many of a set's first n-grams a similar set must share one of."""
    return F.expr(f"n - CAST(ceil({percent} * n / 100.0) AS LONG) + 1")


def repeated_shingles(rows: DataFrame) -> DataFrame:
    """The rows whose n-gram two or more sets have, once each, with ``spread`` (rows that have the n-gram).

    The rows are shuffled once: both sides of the join have the same columns and so read the same exchange.
    """
    rows = rows.repartition("shingle")
    spread = (rows.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"),
                                          F.count("*").alias("spread")).where("low < high").select("shingle", "spread"))
    return rows.join(spread.hint("shuffle_hash"), "shingle").distinct()


def hopeful_sets(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` that may have a similar one, judged by a part of their n-grams.

    A set differs from a similar one in fewer n-grams than ``prefix_length``, so no part of
    it can hold more that are its own alone.
    """
    shared = repeated_shingles(rows).groupBy("set_id").agg(F.count("*").alias("shared"))
    own = F.col("in_part") - F.coalesce("shared", F.lit(0))
    return sets.join(shared, "set_id", "left").where(own < prefix_length(percent)).select("set_id", "n", "row_id")


def shared_shingles(rows: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The n-grams that two or more sets have, of the sets that may have a similar one.

    Returns ``set_id``, ``n`` (size of the set), ``place`` (of the n-gram in its set, rarest
    first, after those that no other set has), ``spread`` (rows that have the n-gram) and ``shingle``.
    """
    found = (repeated_shingles(rows).groupBy("set_id").agg(F.collect_list(F.struct("spread", "shingle")).alias("found"))
             .withColumn("shared", F.size("found").cast("long")).join(sizes, "set_id")
             .where(F.col("n") - F.col("shared") < prefix_length(percent)))
    ranked = found.select("set_id", "n", "shared", F.posexplode(F.sort_array("found")).alias("before", "ngram"))
    return written(ranked.select("set_id", "n", (F.col("n") - F.col("shared") + F.col("before") + 1).alias("place"),
                                 "ngram.spread", "ngram.shingle"), "shared-ngrams")


def candidate_groups(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that share one of their first n-grams, directly or through others (``node``, ``component``)."""
    first = shared.where(F.col("place") <= prefix_length(percent)).select("shingle", "set_id")
    lead = first.groupBy("shingle").agg(F.min("set_id").alias("lead"))
    return connected_components(first.join(lead, "shingle").where("set_id <> lead").select("set_id", "lead").distinct(),
                                "candidate-groups")


CELL = ("group", "block", "other_block")
#: What is known of a set: its id, size, number of texts, and block.
FACTS = ("set_id", "n", "copies", "own")


def _overlaps(rows: pa.Table) -> pa.Table:
    """Overlaps of all sets of a cell within one fragment."""
    lists = rows["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    _, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(rows.num_rows), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((rows.num_rows, rows.num_rows), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((rows.num_rows, COLUMNS), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        counts += has @ has.T
    return pa.table({**{c: rows[c].slice(0, 1) for c in CELL},
                     **{c: pa.array([rows[c].to_pylist()], pa.list_(pa.int64())) for c in FACTS},
                     "counts": pa.array([counts.astype("<i4").tobytes()], pa.binary())})


def _links(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        """Sum a cell's overlaps over the fragments; link each set with the least one it hangs together with."""
        facts = {}
        for r in rows.to_pylist():
            facts.update(zip(r["set_id"], zip(r["n"], r["copies"], r["own"])))
        ids = np.array(sorted(facts), np.int64)
        n, copies, own = np.array([facts[i] for i in ids.tolist()], np.int64).T
        overlap = np.zeros((len(ids), len(ids)), np.int64)
        for r in rows.to_pylist():
            at = np.searchsorted(ids, np.array(r["set_id"], np.int64))
            overlap[np.ix_(at, at)] += np.frombuffer(r["counts"], "<i4").reshape(len(at), -1)
        similar = 100 * overlap >= percent * (n[:, None] + n - overlap)
        np.fill_diagonal(similar, False)
        if rows["block"][0].as_py() != rows["other_block"][0].as_py():
            similar &= own[:, None] != own
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before, label = label, np.minimum(label, np.where(similar, label, len(ids)).min(axis=1, initial=len(ids)))
        some = similar.any(axis=1)
        return pa.table({"set_id": ids[some], "lead": ids[label[some]], "links": (similar @ copies)[some]})
    return run


def similar_sets(shared: DataFrame, groups: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """A link from each set to another it hangs together with, and its number of links (``set_id``, ``lead``, ``links``)."""
    place = F.row_number().over(Window.partitionBy("component").orderBy("node")) - 1
    size = F.count("*").over(Window.partitionBy("component"))
    placed = groups.select(F.col("node").alias("set_id"), F.col("component").alias("group"),
                           F.floor(place / BLOCK_SETS).cast("long").alias("own"),
                           F.floor((size - 1) / BLOCK_SETS).cast("long").alias("last"))
    # The order as one number, cut where the fragments have about equal shares.
    position = F.least("spread", F.lit(1 << 20)) * F.lit(float(1 << 40)) + F.pmod("shingle", F.lit(1 << 40))
    rows = shared.withColumn("position", position.cast("double"))
    cuts = rows.approxQuantile("position", [i / FRAGMENTS for i in range(1, FRAGMENTS)], 0.01)
    fragment = sum(((F.col("position") > c).cast("int") for c in cuts), F.lit(0))
    parts = (rows.join(placed, "set_id").groupBy("group", "own", "last", "set_id", "n", fragment.alias("fragment"))
             .agg(F.collect_list("shingle").alias("shingles")).join(copies, "set_id"))
    cells = parts.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select(
        "group", F.least("own", "partner").alias("block"), F.greatest("own", "partner").alias("other_block"),
        "fragment", *FACTS, "shingles")
    overlaps = cells.groupBy(*CELL, "fragment").applyInArrow(
        _overlaps, ", ".join([*(f"{c} long" for c in CELL), *(f"{c} array<long>" for c in FACTS), "counts binary"]))
    return overlaps.groupBy(*CELL).applyInArrow(_links(percent), "set_id long, lead long, links long")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Which texts are near copies: those with ``percent`` or more of their joint ``words``-grams in common.

    Takes ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that the text is linked with,
    directly or through others, itself included) and ``links`` (number of texts it is
    linked with directly, exact copies included). Words are split at ASCII blanks and
    lower-cased (A-Z); a text with fewer words than an n-gram counts as one n-gram. A
    null or blank text has no n-gram and no link. Repeated rows are copies of each other.
    """
    texts = _texts(docs)
    members = written(set_members(texts, words), "set-members")
    copies = members.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first"), F.min("row_id").alias("row_id"),
        F.min("n").alias("n"), F.min("in_part").alias("in_part"))
    hopeful = written(hopeful_sets(set_shingles(texts, words, part=True), copies, percent), "hopeful-sets")
    again = rows_among(texts, hopeful.select("row_id"))
    shared = shared_shingles(set_shingles(again, words, part=False), hopeful.select("set_id", "n"), percent)
    found = written(similar_sets(shared, candidate_groups(shared, percent), copies.select("set_id", "copies"), percent),
                    "similar-sets")
    joined = connected_components(found.select("set_id", "lead"), "similar-texts").withColumnRenamed("node", "set_id")
    near = found.groupBy("set_id").agg(F.sum("links").alias("near"))
    classes = written(copies.join(joined, "set_id", "left").join(near, "set_id", "left").select(
        "set_id", "copies", "first", "near", F.coalesce("component", "set_id").alias("component")), "text-classes")
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    classes = classes.join(least, "component").select(
        "set_id", "least", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("near"))
    return members.join(classes, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce("near", F.lit(0)).cast("long").alias("links"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    Equal rows count as one. A row without an id stays unless it repeats. Columns stay as they are.
    """
    keep, text = spare_name(docs, "id_to_keep"), spare_name(docs, "text_hash")
    stays = join_similar(docs, words, percent).where("doc_id <=> component_id OR component_id IS NULL")
    stays = stays.select(F.col("doc_id").alias(keep)).distinct()
    kept = docs.join(stays, F.col("doc_id").eqNullSafe(F.col(keep)), "left_semi").withColumn(text, F.xxhash64("text"))
    number = spare_name(kept, "copy_number")
    once = F.row_number().over(Window.partitionBy("doc_id", text).orderBy(text))
    return kept.withColumn(number, once).where(F.col(number) == 1).select(*(F.col(f"`{c}`") for c in docs.columns))


def join_documents(spark: SparkSession, data_dir: str, words: int = 4, percent: int = 85) -> DataFrame:
    """Near copies among all documents."""
    return join_similar(read_documents(spark, data_dir), words, percent)
