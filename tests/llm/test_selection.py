"""Resampling, page rules and hard negatives against brute force. All rows here are made up."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, resampling, url_rules
from tessera.llm.split_tree import SplitTree


def runs_of(text, most):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def test_ranks_match_plain_counting(spark):
    rng = np.random.default_rng(4)
    vocabulary = ["River", "noon", "über", "漢字", "x9", "the", "the", "the", "market's", "Σ"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(150)] + ["", None, "a" * 5000, "the " * 4000, "!?"]
    target = ["the river at noon", None, "the market"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: tuple(r)[1:] for r in resampling.rank_by_target(docs, goal, percent=30, least_words=10, most=2).collect()}

    def buckets(text):
        return [crc32(run.encode()) % 10_000 for run in runs_of(text, 2)[1]]
    have, want = Counter(b for t in texts for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    S, T = sum(have.values()) + 10_000, sum(want.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * S / ((have[b] + 1) * T))) for b in have}
    rows = []
    for i, text in enumerate(texts):
        b = buckets(text)
        weight = sum(gain[x] for x in b) // len(b) if b else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(b), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if len(runs_of(texts[r[0]], 1)[0]) >= 10), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:30 * len(able) // 100])}
    assert found == {r[0]: (*r[1:], rank.get(r[0])) for r in rows}
    drawn = resampling.resample(docs, goal, percent=30, least_words=10, most=2)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(rank)


def test_ranks_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two"), (4, None)], "doc_id long, text string")
    nothing = docs.where("false")
    assert resampling.rank_by_target(docs, nothing, percent=100, least_words=1).where("rank IS NOT NULL").count() == 3
    assert resampling.rank_by_target(nothing, docs).count() == 0


RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("bad.org", None, "block"), ("bad.org", None, "allow"), ("spam.org", "/x", "block")]


def judged(spark, pages, redirects=None):
    pages = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judge_pages(pages, rules, redirects).collect()
    return {r.page_id: r for r in found}


def test_longest_rule_decides(spark):
    found = judged(spark, [("http://A.b.NET/De?q#f", None), ("x://example.net/en/1", ""), ("http://example.net", None), ("http://not-net/", None),
                           ("http://bad.org/", None), ("http://spam.org/xy", None), ("http://spam.org/y/x", None), (None, None), ("net/", None),
                           ("http://" + "a." * 3000 + "net/" + "p" * 9000, None)])
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(9)] == [
        ("a.b.net", "/De", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "", None, "allow"),
        ("not-net", "/", None, "allow"), ("bad.org", "/", "bad.org", "allow"), ("spam.org", "/xy", "spam.org/x", "block"),
        ("spam.org", "/y/x", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert found[9].rule == "net/"


def test_aliases_share_a_decision(spark):
    canonical = '<head><LINK href="https://spam.org/x?a=1&amp;b=2" rel=canonical></head>'
    refresh = '<meta http-equiv="refresh" content="0; url=/moved">'
    log = spark.createDataFrame([("http://far.com/moved", "http://one.com/"), ("http://two.com/", "http://example.net/en/"),
                                 ("http://two.com/", "http://spam.org/x"), (None, "http://spam.org/x")], "url string, target string")
    found = judged(spark, [("http://one.com/", canonical), ("http://far.com/a", refresh), ("https://www.far.com/a/?utm_source=x#top", None),
                           ("http://two.com/", None), ("http://far.com/b", "<link rel=canonical"), ("http://one.com/", canonical)], log)
    assert [found[i].verdict for i in range(6)] == ["block", "block", "block", "allow", "allow", "block"]
    assert all(found[i].rule is None for i in range(6))
    assert [found[i].aliases for i in (0, 1, 2, 4)] == [5, 5, 5, 1]
    assert judged(spark, []) == {}


def mined(rows, anchors, positives, negatives):
    """By definition, for rows (id, label, vector)."""
    out = []
    for i, label, v in rows:
        if i not in anchors:
            continue
        others = sorted(((int(np.dot(v, w)), j, k) for j, k, w in rows if j != i), key=lambda r: (-r[0], r[1]))
        for score, j, _ in [o for o in others if o[2] == label][:positives]:
            fits = [o for o in others if o[2] != label and 50 * score <= 100 * o[0] <= 95 * score][:negatives]
            out += [(i, j, rank + 1, o[1], score, o[0]) for rank, o in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows", [2048, 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(7)
    centres = rng.integers(-40, 40, (6, 8))
    vectors = centres[rng.integers(0, 6, 400)] + rng.integers(-9, 9, (400, 8))
    vectors[50:90] = vectors[50]  # a group of copies, so many scores are equal
    rows = [(i, int(rng.integers(0, 3)), v.astype(float).tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, [1.0]), (901, 1, None), (902, 1, [float("nan")] * 8), (903, 1, [None] * 8), (904, 2, [float("inf")]), (None, 1, [1.0]),
           (905, 1, []), (906, 2, [30.0, 20.0])]
    table = spark.createDataFrame(rows + rows[:5] + odd, "id long, label int, vector array<double>")
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 9 == 0, positives=4, negatives=2, scale=1.0)
    whole = rows + [(905, 1, [0.0] * 8), (906, 2, [30.0, 20.0] + [0.0] * 6)]
    assert sorted(tuple(r) for r in found.collect()) == mined(whole, {i for i, _, _ in whole if i % 9 == 0}, 4, 2)
    assert hard_negatives.mine_hard_negatives(table.where("id < 0"), F.lit(True)).count() == 0


def test_tree_rules_out_far_leaves_only():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 100, (12, 5))
    x = np.floor(centres[rng.integers(0, 12, 3000)] + rng.normal(0, 3, (3000, 5)))
    tree = SplitTree(x[:500], float(np.sqrt((x * x).sum(1).max())), 4)
    leaf = tree.leaf_of(x)
    for a in np.unique(leaf):
        tree.keep_ranges(merged(tree, a, x[leaf == a]))
    visited = 0
    for q in x[:50]:
        scores = x @ q
        low, high = np.sort(scores)[[-40, -20]]
        visit = tree.leaves_within(q[None], np.array([[low]]), np.array([[high]]))
        assert set(leaf[(scores >= low) & (scores <= high)]) <= set(visit)
        visited += len(visit)
    assert visited < 0.5 * 50 * len(np.unique(leaf))


def merged(tree, leaf, vectors):
    """A leaf's ranges, joined with those that the tree has for its siblings under the same split point."""
    return [(node, split, child, min(low, tree.low[node, split, child]), max(high, tree.high[node, split, child]))
            for node, split, child, low, high in tree.ranges_of(int(leaf), vectors)]
