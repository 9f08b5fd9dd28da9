"""Predict how severe the toxic language of a text is.

An ordinal regression with cumulative links: one weight per hashed word feature,
shared by all grades, and one threshold between each grade and the next. The
chance that a text is worse than grade k is the logistic function of its score
less threshold k; the expected severity is the sum of these chances.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import read_documents, whole_text
from tessera.sources.tables import read_table

#: Labelled texts that the model is fitted on at most.
FIT_TEXTS = 12_000
BUCKETS = 1 << 20
#: A feature counts if so many of the fitted texts have it.
MIN_TEXTS = 5
GRADES = 4
WORD = re.compile(r"\w+")
PREFIXES = (4, 5)


def bucket(feature: str) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(feature) % BUCKETS


def word_features(word: str) -> list[int]:
    """A word and its first letters, so that an unseen ending still counts."""
    return [bucket(word), *(bucket(f"{word[:n]}-") for n in PREFIXES if len(word) >= n)]


def text_features(text: str) -> np.ndarray:
    """Distinct hashed features of a text, sorted."""
    words = set(WORD.findall(text.lower()))
    return np.unique(np.fromiter((f for w in words for f in word_features(w)), np.int32))


class Severity:
    """Weights by feature and ordered thresholds, fitted by gradient steps with per-feature rates."""

    def __init__(self, texts: list[np.ndarray], grades: np.ndarray, rounds: int = 60, penalty: float = 1e-3):
        sizes = np.array([len(t) for t in texts], np.int64)
        flat = np.concatenate(texts) if len(texts) else np.zeros(0, np.int32)
        row = np.repeat(np.arange(len(texts)), sizes)
        common = np.bincount(flat, minlength=BUCKETS) >= MIN_TEXTS
        flat, row = flat[common[flat]], row[common[flat]]
        names, column = np.unique(flat, return_inverse=True)
        levels = int(grades.max(initial=1))
        worse = (grades[:, None] > np.arange(levels)).astype(float)
        share = np.clip(worse.sum(axis=0) / max(1, len(texts)), 1e-4, 1 - 1e-4)
        self.cuts = np.log((1 - share) / share)
        toxic = grades > 0
        # Start from each feature's log odds where they are strong: most words say nothing.
        bad = np.bincount(column, toxic[row], len(names)) + 0.1
        good = np.bincount(column, ~toxic[row], len(names)) + 0.1
        odds = np.log(bad / good) - np.log((toxic.sum() + 0.1) / ((~toxic).sum() + 0.1))
        useful = odds > 1.5
        keep = useful[column]
        row, column = row[keep], (np.cumsum(useful) - 1)[column[keep]]
        names = names[useful]
        w, past, past_cuts = np.full(len(names), 0.5), np.full(len(names), 1e-8), np.full(levels, 1e-8)
        for _ in range(rounds):
            score = np.bincount(row, w[column], len(texts))
            chance = 1 / (1 + np.exp(np.clip(self.cuts - score[:, None], -40, 40)))
            miss = (chance - worse) / max(1, len(texts))
            g = np.bincount(column, miss.sum(axis=1)[row], len(names)) + penalty * w / max(1, len(texts))
            g_cuts = -miss.sum(axis=0)
            past, past_cuts = past + g * g, past_cuts + g_cuts * g_cuts
            w -= 0.5 * g / np.sqrt(past)
            self.cuts = np.sort(self.cuts - 0.2 * g_cuts / np.sqrt(past_cuts))
        self.weights = dict(zip(names.tolist(), w.tolist()))

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Chance of being worse than each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.cuts - np.asarray(scores)[:, None], -40, 40)))


def grade_toxic(texts: list[np.ndarray], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Severity 1 to ``grades - 1`` of the toxic texts by how much of their wording only toxic texts use.

    Labels that only say whether a text is toxic become grades this way: equal shares of
    the toxic texts, ordered by their number of such features. Texts that are not toxic have grade 0.
    """
    seen = [np.bincount(np.concatenate([t for t, x in zip(texts, toxic) if x == kind] or [np.zeros(0, np.int32)]),
                        minlength=BUCKETS) for kind in (True, False)]
    marked = (seen[0] >= MIN_TEXTS) & (seen[0] > 20 * seen[1])
    number = np.array([marked[t].sum() for t in texts], np.int64)
    cuts = np.quantile(number[toxic], np.arange(1, grades - 1) / (grades - 1)) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, number, side="left"), 0)


def _features(batches):
    for batch in batches:
        found = [text_features(t or "").tobytes() for t in batch["text"].to_pylist()]
        yield pa.record_batch({"features": pa.array(found, pa.binary()), "toxic": batch["toxic"]})


def fit_severity(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> Severity:
    """Fit on at most ``fit_texts`` labelled texts, chosen by a hash of their id; null labels don't count.

    A repeated label counts once for each repeat. Without any labelled text, or without a
    toxic one, the model finds no text toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fit_texts)
    rows = (docs.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id").select("text", "toxic")
            .mapInArrow(_features, "features binary, toxic int").toArrow())
    texts = [np.frombuffer(f, np.int32) for f in rows["features"].to_pylist()]
    return Severity(texts, grade_toxic(texts, rows["toxic"].to_numpy() > 0))


def score_severity(docs: DataFrame, model: Severity) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``grade`` and ``toxic`` for every row of ``docs``.

    ``grade`` is the highest grade that is reached with a chance of a half or more, and
    ``toxic`` says whether it is above 0. A null text counts as empty. Rows stay as they
    are, repeated ones too; an empty table gives an empty result.
    """
    class Weights(dict):
        """Each word's weight, worked out when the word is first met."""

        def __missing__(self, word: str) -> float:
            if len(self) > 1 << 20:
                self.clear()
            get = model.weights.get
            value = self[word] = sum(get(f, 0.0) for f in word_features(word)) if model.weights else 0.0
            return value

    def run(batches):
        weight = Weights()
        for batch in batches:
            scores = [sum(map(weight.__getitem__, set(WORD.findall((t or "").lower())))) for t in batch["text"].to_pylist()]
            chance = model.chances(np.array(scores, float))
            grade = (chance >= 0.5).sum(axis=1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "severity": chance.sum(axis=1),
                                   "grade": grade.astype(np.int32), "toxic": grade > 0})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        run, "doc_id long, severity double, grade int, toxic boolean")


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_documents(spark, data_dir)
    return score_severity(docs, fit_severity(docs, read_table(spark, data_dir, "labels")))
