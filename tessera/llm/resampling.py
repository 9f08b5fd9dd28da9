"""Draw documents so that their words are distributed as in a set of target texts.

Every run of words falls into a bucket. A bucket's gain is the logarithm, in
thousandths, of its share in the target over its share in the corpus, and a
document weighs the mean gain of its runs. Seeded noise added to the weights turns
the highest scores into a random draw with odds that follow the weights.

The weights are exact integers. A document's bucket counts are cut into bit planes,
one bit a bucket, and so are the gains in two's complement. The bits that a plane of
counts and a plane of gains have in common count by both planes' powers of two.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import as_bytes, read_documents, whole_text
from tessera.session import written
from tessera.sources.tables import read_table

BUCKETS = 10_000
#: Texts whose counts are held in memory at once.
TOGETHER = 64
#: Words are runs of digits, letters and bytes above ASCII; A-Z are lower-cased, all else parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_buckets(text: bytes, most: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of up to ``most`` of them."""
    words = text.translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    for n in range(2, most + 1):
        runs += [crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]
    return len(words), np.array(runs, np.int64) % BUCKETS


def bucket_sizes(texts: DataFrame, most: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def run(batches):
        sizes = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in as_bytes(batch["text"]):
                sizes += np.bincount(word_buckets(text, most)[1], minlength=BUCKETS)
        some = np.flatnonzero(sizes)
        yield pa.record_batch({"bucket": some, "n": sizes[some]})

    found = texts.select(whole_text().alias("text")).mapInArrow(run, "bucket long, n long")
    sizes = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        sizes[bucket] = n
    return sizes


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and the corpus, rounded down."""
    corpus_all, target_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_all / ((s + 1) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_plane(bits: np.ndarray) -> np.ndarray:
    """The last axis packed into 64-bit words."""
    packed = np.packbits(bits.astype(bool), axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class GainPlanes:
    """Gains as bit planes in two's complement: the last plane counts negatively."""

    def __init__(self, gains: np.ndarray):
        width = int(np.abs(gains).max()).bit_length() + 1
        self.planes = np.stack([bit_plane(gains >> j & 1) for j in range(width)])
        self.powers = np.array([1 << j for j in range(width - 1)] + [-1 << width - 1], np.int64)

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """The gains of each row's buckets, times their counts."""
        total = np.zeros(len(counts), np.int64)
        for k in range(int(counts.max(initial=0)).bit_length()):
            common = bit_plane(counts >> k & 1)[:, None] & self.planes
            total += np.bitwise_count(common).sum(axis=2, dtype=np.int64) @ self.powers << k
        return total


def document_weights(docs: DataFrame, gains: np.ndarray, most: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    planes = GainPlanes(gains)

    def run(batches):
        for batch in batches:
            texts = as_bytes(batch["text"])
            for start in range(0, len(texts), TOGETHER):
                words, found = zip(*(word_buckets(t, most) for t in texts[start:start + TOGETHER]))
                sizes = np.array([len(f) for f in found])
                cells = np.repeat(np.arange(len(found)) * BUCKETS, sizes) + np.concatenate(found)
                counts = np.bincount(cells, minlength=len(found) * BUCKETS).reshape(-1, BUCKETS)
                yield pa.record_batch({"doc_id": batch["doc_id"][start:start + TOGETHER], "n_words": pa.array(words, pa.int64()),
                                       "n_features": sizes, "weight": planes.sums(counts) // np.maximum(sizes, 1)})

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def draw_noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(chance)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in the order (``rank``, from 1), sorted by ranges and not in one task."""
    # The id holds the number of the partition and, in its lower 33 bits, the place in the partition.
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
              .select("part", F.coalesce(before, F.lit(0)).alias("start")))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(starts, "part").withColumn("rank", rank).drop("part", "place", "start")


def rank_by_target(docs: DataFrame, target: DataFrame, percent: float = 10, least_words: int = 20, most: int = 2,
                   seed: int = 2024) -> DataFrame:
    """Which documents to draw so that the draw resembles the ``target`` texts.

    Takes ``doc_id`` and ``text``, and ``text`` of the target. Returns one row per input
    row: ``doc_id``, ``n_features`` (runs of up to ``most`` words), ``weight``, ``score``
    (with noise) and ``rank``: 1, 2, 3 ... among the ``percent`` of the documents with
    ``least_words`` or more words that are drawn, by falling score, then by id; else null.

    A null text counts as empty and weighs 0. Rows without an id share one noise value and
    come first among equal scores; repeated rows are drawn separately. An empty target
    makes rare words weigh more. An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_sizes(docs, most), bucket_sizes(target, most))
    scored = written(document_weights(docs, gains, most)
                     .withColumn("score", F.col("weight") + draw_noise("doc_id", seed)), "weights")
    able = F.col("n_words") >= least_words
    drawn = math.floor(percent * scored.where(able).count() / 100)
    ranked = numbered(scored.where(able), F.desc("score"), F.asc("doc_id"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(scored.where(~able).withColumn("rank", F.lit(None).cast("long")).select(columns))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The documents that ``rank_by_target`` draws, with their columns as they are."""
    drawn = rank_by_target(docs, target, **settings).where("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn.distinct(), F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by single words so that they resemble the benchmark's texts."""
    return rank_by_target(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), most=1)
