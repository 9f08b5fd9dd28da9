"""Find exact copies of incoming texts in an immutable snapshot and among themselves.

A snapshot never changes, so it gets a static binary-fuse filter per bucket of
digests: about nine bits per text that say "surely new" or "perhaps known". Most
incoming texts are settled by the filter. The rest join the snapshot's texts of
the same digest and are compared byte by byte. Copies within the new batch are
grouped by themselves.

Texts are equal when they are identical without blanks (space, tab and line ends).
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import as_bytes, read_documents, whole_text
from tessera.session import written

BLANKS = b" \t\n\v\f\r"
#: Digests in one filter, about; a snapshot gets as many filters as it needs.
FILTER_DIGESTS = 50_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class FuseFilter:
    """A static set of 64-bit keys in about nine bits each; unknown keys pass with a chance of 1 in 256.

    Each key has a place in three neighbouring segments. The bytes at its places combine
    to the key's own check byte, which is arranged by taking keys away one layer at a
    time, always those that are alone at one of their places, and filling in backwards.
    """

    def __init__(self, seed: int, segment: int, table: np.ndarray):
        self.seed, self.segment, self.table = seed, segment, table

    @classmethod
    def _places(cls, keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        h = _mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        first = (h >> np.uint64(32)) * np.uint64(size // segment - 2) >> np.uint64(32)
        inside = np.stack([h, _mix(h + np.uint64(1)), _mix(h + np.uint64(2))]) & np.uint64(segment - 1)
        places = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inside
        return places.astype(np.int64), (_mix(h + np.uint64(3)) & np.uint64(255)).astype(np.uint8)

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        segment = 1 << max(2, int(np.log2(max(len(keys), 2)) / np.log2(3.33) + 2.25))
        for seed in range(1000):
            # The usual room suffices almost always; more is given should several seeds fail.
            room = max(1.125, 0.875 + 0.25 * 13.8 / np.log(max(len(keys), 3))) * (1 + seed / 20)
            size = segment * (3 + int(len(keys) * room / segment))
            places, check = cls._places(keys, seed, segment, size)
            left, layers = np.arange(len(keys)), []
            while len(left):
                number = np.bincount(places[:, left].ravel(), minlength=size)
                alone = number[places[:, left]] == 1
                free = alone.any(axis=0)
                if not free.any():
                    break
                layers.append((left[free], alone[:, free].argmax(axis=0)))
                left = left[~free]
            if not len(left):
                table = np.zeros(size, np.uint8)
                for row, own in reversed(layers):
                    at = places[:, row]
                    target = at[own, np.arange(len(row))]
                    table[target] = check[row] ^ table[at[0]] ^ table[at[1]] ^ table[at[2]]
                return cls(seed, segment, table)
        raise ValueError("no filter found for these keys")

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        at, check = self._places(keys, self.seed, self.segment, len(self.table))
        return self.table[at[0]] ^ self.table[at[1]] ^ self.table[at[2]] == check


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points of the whole text) and ``digest`` of every row; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            found = [sha256(t.translate(None, BLANKS)).digest() for t in as_bytes(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_chars": batch["n_chars"],
                                   "digest": pa.array(found, pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text").mapInArrow(
        run, "doc_id long, n_chars long, digest binary")


def groups(rows: DataFrame) -> DataFrame:
    """Per digest: the row to keep (most characters, then smallest id) and the number of rows."""
    first = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    return rows.groupBy("digest").agg(first.alias("keep"), F.count("*").alias("size"))


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in column.to_pylist()), ">u8").astype(np.uint64)


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of the snapshot's digests (``bucket``, ``seed``, ``segment``, ``table``)."""
    def build(rows: pa.Table) -> pa.Table:
        made = FuseFilter.of(_keys(rows["digest"]))
        return pa.table({"bucket": pa.array([rows["bucket"][0].as_py()], pa.int32()), "seed": pa.array([made.seed], pa.int32()),
                         "segment": pa.array([made.segment], pa.int32()), "table": pa.array([made.table.tobytes()], pa.binary())})

    return (snapshot.select(bucket(buckets).alias("bucket"), "digest").groupBy("bucket")
            .applyInArrow(build, "bucket int, seed int, segment int, table binary"))


def bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digests that the snapshot may have."""
    def run(rows: pa.Table, filters: pa.Table) -> pa.Table:
        if not rows.num_rows or not filters.num_rows:
            return rows.select(["digest"]).slice(0, 0)
        f = filters.to_pylist()[0]
        known = FuseFilter(f["seed"], f["segment"], np.frombuffer(f["table"], np.uint8))
        return rows.select(["digest"]).filter(pa.array(known.may_have(_keys(rows["digest"]))))

    rows = incoming.select(bucket(buckets).alias("bucket"), "digest")
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(run, "digest binary")


def same_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The digests of ``pairs`` (``digest``, ``old``, ``new``) whose two texts really are equal.

    Ids without a text, such as null, are equal by their digests alone. The texts are
    joined by a shuffle at every size, as the number of copies has no bound.
    """
    bare = F.translate(whole_text(), BLANKS.decode(), "")
    ids = written(pairs.select("digest", F.explode(F.array("old", "new")).alias("doc_id")), "texts-to-compare")
    texts = docs.select("doc_id", bare.alias("bare")).join(ids.hint("merge"), "doc_id")
    differ = texts.groupBy("digest").agg((F.min("bare") != F.max("bare")).alias("differ")).where("differ")
    return pairs.select("digest").join(differ, "digest", "left_anti")


def match_snapshot(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch, one row per document of either.

    Takes tables with ``doc_id`` and ``text``; a null text counts as empty. Of equal texts
    the row with the most characters stays, then the one with the smallest id. Returns
    ``doc_id``, ``keep_id`` (the row that stays), ``group_size``, ``kept``, ``text_sha256``
    and ``incoming``. Repeated rows are copies of each other, and each counts.
    """
    old = digests(snapshot).withColumn("incoming", F.lit(False))
    new = digests(incoming).withColumn("incoming", F.lit(True))
    rows = written(old.union(new), "digests")
    known, fresh = groups(rows.where("NOT incoming")), groups(rows.where("incoming"))
    buckets = 1 + rows.where("NOT incoming").count() // FILTER_DIGESTS
    hits = screen(fresh, build_filters(known, buckets), buckets)
    pairs = written(known.withColumnRenamed("keep", "old").join(hits, "digest").join(
        fresh.select("digest", F.col("keep").alias("new"), F.col("size").alias("more")), "digest"), "snapshot-hits")
    equal = same_bytes(snapshot.select("doc_id", "text").union(incoming.select("doc_id", "text")),
                       pairs.select("digest", F.col("old.doc_id").alias("old"), F.col("new.doc_id").alias("new")))
    both = pairs.join(equal, "digest").select(
        "digest", F.least("old", "new").alias("keep"), (F.col("size") + F.col("more")).alias("size"))
    alone = known.union(fresh).join(both, "digest", "left_anti")
    final = both.union(alone).select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"))
    return rows.join(final, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "incoming")


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, the later half by a hash of the id arriving after a snapshot of the rest."""
    docs = read_documents(spark, data_dir)
    later = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    return match_snapshot(docs.where(~later), docs.where(later))
