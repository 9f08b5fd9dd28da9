"""Tell good text from junk without hand-made labels.

Simple labellers, which overlap, each look for one defect and vote "junk" or
nothing. Expectation-maximisation over the counts of vote patterns estimates how
often each labeller votes on good and on junk texts, and so how likely each
pattern is to be good. These posterior labels then train a linear
scorer on hashed text features, which judges every document by itself.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import as_bytes, read_documents, spare_name, whole_text

#: Texts that the linear scorer is fitted on; the labellers' accuracies come from all texts.
FIT_TEXTS = 8_000
BUCKETS = 1 << 10
LABELLERS = ("capitals", "shouting", "marks", "few letters", "table cells", "repeated words", "few words")

#: Character classes: small and other letters a, capitals A, digits 0, blanks; marks stay themselves.
CLASSES = np.arange(256, dtype=np.uint32)
CLASSES[128:] = ord("a")
CLASSES[ord("a"):ord("z") + 1] = ord("a")
CLASSES[ord("A"):ord("Z") + 1] = ord("A")
CLASSES[ord("0"):ord("9") + 1] = ord("0")
CLASSES[[9, 10, 11, 12, 13]] = ord(" ")
MARKS = np.array([chr(i) in "*#$%&@^~=+<>\\_{}" for i in range(128)] + [False] * 128)


def describe(text: bytes) -> tuple[np.ndarray, list[bool]]:
    """Hashed features of a text (unit length) and the labellers' votes on it."""
    words = text.split()
    kinds = CLASSES[np.frombuffer(b" " + text + b" ", np.uint8)]
    count = np.bincount(kinds, minlength=256)
    letters, capitals = max(1, count[ord("a")] + count[ord("A")]), count[ord("A")]
    repeats = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    per_word = 1 / max(1, len(words))
    visible = max(1, len(text) - sum(text.count(b) for b in b" \n\t\r"))
    votes = [letters > 20 and capitals > 0.5 * letters,
             count[ord("!")] * per_word > 0.3,
             count[MARKS].sum() * per_word > 0.3,
             visible > 20 and letters + count[ord("0")] < 0.85 * visible,
             count[ord("|")] * per_word > 0.2,
             len(words) >= 10 and repeats > 0.2,
             len(words) >= 20 and len(set(words)) < 0.2 * len(words)]
    triples = (kinds[:-2] * 31 + kinds[1:-1]) * 31 + kinds[2:]
    features = np.bincount((triples * np.uint32(2654435761)) >> 22, minlength=BUCKETS).astype(np.float32)
    features /= max(1.0, features.sum())
    features = np.sqrt(features)
    # Neighbouring equal words are invisible to character triples, so they have buckets of their own.
    features[:4] = [repeats > 0.05, repeats > 0.2, repeats > 0.5, not words]
    return features, [bool(v) for v in votes]


def _vote_patterns(batches):
    for batch in batches:
        patterns = [describe(t)[1] for t in as_bytes(batch["text"])]
        yield pa.record_batch({"votes": pa.array(patterns, pa.list_(pa.bool_()))})


def _fit_rows(batches):
    for batch in batches:
        found = [describe(t) for t in as_bytes(batch["text"])]
        yield pa.record_batch({"features": pa.array([zstandard.compress(f.astype("<f4").tobytes()) for f, _ in found], pa.binary()),
                               "votes": pa.array([v for _, v in found], pa.list_(pa.bool_()))})


class LabelModel:
    """How often each labeller votes on junk and on good texts, from the number of texts per vote pattern."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, tolerance: float = 1e-9):
        votes = patterns.astype(float)
        junk = np.where(patterns.any(axis=1), 0.9, 0.01)
        for _ in range(rounds):
            weights = np.stack([junk, 1 - junk]) * counts
            self.share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
            self.chance = (weights @ votes + 0.01) / (weights.sum(axis=1)[:, None] + 0.02)
            before, junk = junk, 1 - self.good(patterns)
            if np.abs(before - junk).max() < tolerance:
                break

    def good(self, patterns: np.ndarray) -> np.ndarray:
        """Chance that a text with these votes is good."""
        votes = patterns.astype(float)
        logs = np.log(self.share)[:, None] + np.log(self.chance) @ votes.T + np.log(1 - self.chance) @ (1 - votes).T
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1e-3, rounds: int = 12) -> np.ndarray:
    """Weights and intercept of a logistic scorer of soft labels (Newton steps, both classes weighing alike).

    Sums go over a thousand rows at a time, so the features never exist a second time in double precision.
    """
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    weight = (target / share + (1 - target) / (1 - share)) / (2 * len(features))
    w = np.zeros(features.shape[1] + 1)
    for _ in range(rounds):
        gradient, curvature = penalty * w, penalty * np.eye(len(w))
        for start in range(0, len(features), 1000):
            some = slice(start, start + 1000)
            x = np.column_stack([features[some].astype(np.float64), np.ones(len(features[some]))])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            gradient += x.T @ (weight[some] * (p - target[some]))
            curvature += (x * (weight[some] * p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_quality(docs: DataFrame, text: str = "text", fit_texts: int = FIT_TEXTS) -> DataFrame:
    """``docs`` with ``quality_score``, the chance that the text is good.

    A null text counts as empty; an empty text is junk. All columns and rows stay,
    repeated rows too; should the table have a ``quality_score``, the new column's
    name gets underscores at its end. The scorer is fitted on about ``fit_texts``
    texts chosen by a hash; an empty table comes back empty.
    """
    score = spare_name(docs, "quality_score")
    texts = docs.select(whole_text(text).alias("text"))
    patterns = texts.mapInArrow(_vote_patterns, "votes array<boolean>").groupBy("votes").count().collect()
    if not patterns:
        return docs.withColumn(score, F.lit(None).cast("double"))
    model = LabelModel(np.array([p["votes"] for p in patterns]), np.array([float(p["count"]) for p in patterns]))
    share = min(1.0, fit_texts / sum(p["count"] for p in patterns))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    rows = chosen.limit(2 * fit_texts).mapInArrow(_fit_rows, "features binary, votes array<boolean>").toArrow()
    if rows.num_rows:
        features = np.empty((rows.num_rows, BUCKETS), "<f4")
        for i, packed in enumerate(rows["features"]):
            features[i] = np.frombuffer(zstandard.decompress(packed.as_py()), "<f4")
        weights = fit_linear(features, model.good(np.array(rows["votes"].to_pylist())))
    else:
        weights = np.zeros(BUCKETS + 1)

    @F.pandas_udf("double")
    def judge(batch):
        import pandas as pd
        found = [weights[:-1] @ describe(t.encode())[0] + weights[-1] if t.strip() else -50.0 for t in batch]
        return pd.Series(1 / (1 + np.exp(-np.clip(found, -50, 50))), dtype="float64")

    return docs.withColumn(score, judge(whole_text(text)))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows whose text is good, with the columns of ``docs``."""
    scored = score_quality(docs)
    return scored.where(F.col(scored.columns[-1]) >= threshold).select(*(F.col(f"`{c}`") for c in docs.columns))


def judge_documents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document, and whether it is worth keeping."""
    scored = score_quality(read_documents(spark, data_dir).select("doc_id", "text"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= threshold).alias("keep"))
