"""Corpus operators against brute force, round trips and held-out rows. All texts here are made up."""

from __future__ import annotations

import functools
import hashlib
import math
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

from tessera.llm import (boilerplate, bpe, mixing, multiset_hash, ngram_join, quality, snapshots, subwords,
                         token_files, toxicity)

DOCS = "doc_id long, text string, source string, n_chars long, copy int, line string, quality_score double"
PROSE = "The river rose in the night. By noon the lower fields were under water, and the road was closed."
ODD = ["", None, "   ", "a", "a", "é ü 漢字 \U0001f600", "x" * 3000, "one\ntwo\n\nthree", "tail ", " a  b\n c", PROSE, PROSE]


def documents(spark, texts):
    rows = [(i, t, f"site{i % 3}" if i % 4 else None, None if t is None else len(t), 1, "l", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with null and repeated ids, a repeated row, and columns that operators might use themselves."""
    docs = documents(spark, ODD)
    return docs.union(docs.where("doc_id = 10")).union(docs.where("doc_id = 10").withColumn("doc_id", F.lit(None).cast("long")))


def test_quality_tells_junk_from_prose(spark):
    rng = np.random.default_rng(1)
    words = ["river", "noon", "fields", "closed", "market", "letter", "winter", "garden", "old", "quiet"]
    def prose():
        return " ".join(" ".join(rng.choice(words, 8)).capitalize() + "." for _ in range(6))
    good = [prose() for _ in range(120)]
    junk = [t.upper().replace(" ", "!! ") for t in good[:10]] + [" ".join([w] * 60) for w in words]
    scored = quality.score_quality(documents(spark, good + junk).drop("quality_score")).collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id < len(good)) for r in scored)


def test_fit_features_are_sent_compressed():
    texts = pa.record_batch({"text": [f"{PROSE} It was day {i}." for i in range(50)]})
    sent = next(quality._fit_rows([texts]))
    assert sent.num_rows == 50 and sent["features"].nbytes < 50 * 4 * quality.BUCKETS / 4


def test_severity_grades_held_out_texts(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join([*rng.choice(words, 40), *["grobble", "snarfing", "wuzzle"][:i % 4]]) for i in range(600)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).where("doc_id >= 400").collect()
    assert all(r.toxic == (r.doc_id % 4 > 0) for r in found)
    mean = [np.mean([r.severity for r in found if r.doc_id % 4 == k]) for k in range(4)]
    assert mean == sorted(mean)


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own line {i}\nshared by all\nshared by {i % 2}\n", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(docs, min_sites=7).collect()}
    assert kept == {i: f"own line {i}\nshared by {i % 2}\n" for i in range(12)}


def test_lines_match_whatever_blanks_end_them(spark):
    ends = ["", "\r", "\t", " \r"]
    rows = [(i, f"own {i}\r\n\r\nshared{ends[i % 4]}", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(docs, min_sites=7).collect()}
    assert kept == {i: f"own {i}\r\n\r" for i in range(12)}


def plain_tree_score(known: list[bytes], text: bytes, depth: int) -> float:
    """Log10 probability of a text by the definition of context-tree weighting, one bit after the other."""
    def decisions(t):
        t = bytes(depth) + t + b"\0"
        for at in range(depth, len(t)):
            for j in range(8):
                yield [t[at - d:at] for d in range(depth + 1)], 1 << j | t[at] >> (8 - j), t[at] >> (7 - j) & 1

    counts, longer = {}, {}
    for t in known:
        for contexts, place, bit in decisions(t):
            for d, c in enumerate(contexts):
                counts.setdefault((c, place), [0, 0])[bit] += 1
                if d < depth:
                    longer.setdefault((c, place), set()).add(contexts[d + 1])

    def own(node):
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def mixed(node):
        if len(node[0]) == depth:
            return own(node)
        return math.log(0.5) + np.logaddexp(own(node), sum(mixed((c, node[1])) for c in longer[node]))

    score = 0.0
    for contexts, place, bit in decisions(text):
        settled, left, one = 0.0, 1.0, 0.5
        for c in contexts:
            if (c, place) not in counts:
                break
            zeros, ones = counts[c, place]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            one = settled + left * estimate
            stop = math.exp(math.log(0.5) + own((c, place)) - mixed((c, place)))
            settled, left = settled + left * stop * estimate, left * (1 - stop)
        score += math.log10(one if bit else 1 - one)
    return score


def test_mix_meets_its_weights(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text", "IF(id % 10 < 9, 'a', 'b') AS source")
    mixed = mixing.mix_sources(docs, {"a": 1.0, "b": 1.0})
    count = Counter({r.source: r["count"] for r in mixed.groupBy("source").count().collect()})
    assert count["a"] == pytest.approx(10_000, rel=0.05) and count["b"] == pytest.approx(10_000, rel=0.05)
    per_doc = Counter(r.n for r in mixed.where("source = 'b'").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    assert per_doc[5] / 2000 == pytest.approx(np.exp(-5) * 5**5 / 120, abs=0.03)


def test_fingerprints_add_up(spark):
    rows = spark.createDataFrame([("a\nb\nc", "c\n\na\nb", "a\nb", "c", "x\ny\nz")], "p string, q string, r string, s string, t string")
    vector = rows.select(*(multiset_hash.bag_vector(multiset_hash.paragraphs(F.col(c))).alias(c) for c in "pqrst"))
    p, q, r, s = (F.col(c) for c in "pqrs")
    got = vector.select(p == q, p == r, multiset_hash.add(r, s) == p, multiset_hash.subtract(p, s) == r,
                        multiset_hash.likeness(p, q), multiset_hash.likeness(p, r), multiset_hash.likeness(p, F.col("t"))).first()
    assert list(got[:5]) == [True, False, True, True, 1.0]
    assert got[5] > 0.6 > 0.4 > got[6]


def test_fingerprints_of_unrelated_texts_are_far_apart(spark):
    vector = [multiset_hash.bag_vector(F.array(F.concat(F.lit(k), F.col("id").cast("string")))) for k in "ab"]
    pairs = spark.range(300).select(vector[0].alias("a"), vector[1].alias("b"))
    assert pairs.select(F.max(multiset_hash.likeness(F.col("a"), F.col("b")))).first()[0] < 0.3


def test_fingerprints_see_kept_sentences(spark):
    rows = spark.createDataFrame([(PROSE + " It rained.", PROSE + " The sun came out.")], "a string, b string")
    vector = rows.select(*(multiset_hash.bag_vector(multiset_hash.paragraphs_and_sentences(F.col(c))).alias(c) for c in "ab"))
    assert vector.select(multiset_hash.likeness(F.col("a"), F.col("b"))).first()[0] > 0.3


def test_texts_are_split_once_for_their_fingerprint(spark):
    vector = multiset_hash.bag_vector(F.split("t", " ")).alias("vector")
    plan = spark.createDataFrame([("a",)], "t string").select(vector)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(t") == 1


def test_fingerprints_of_odd_texts_match_their_definition(spark):
    texts = [*ODD, "a\n" * 600 + "b", "b\n" + "a\n" * 90]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = rows.withColumn("v", multiset_hash.bag_vector(multiset_hash.paragraphs(F.col("t"))))
    parts = rows.select("i", F.explode(multiset_hash.paragraphs(F.col("t"))).alias("p"))
    digests = {(r.i, k): (r.d.a, r.d.b) for k, r in enumerate(parts.select("i", multiset_hash.digest(F.col("p")).alias("d")).collect())}
    hashes = spark.createDataFrame([(i, w, a ^ w, b) for (i, _), (a, b) in digests.items() for w in (0, 85)], "i int, w int, a long, b long")
    sums = Counter()
    for r in hashes.select("i", "w", F.xxhash64("a", "b").alias("h")).collect():
        for s in multiset_hash.SHIFTS:
            sums[r.i, r.w, s] += r.h >> s & 0xFF
    vectors = {r.i: r.v for r in rows.collect()}
    for i, v in vectors.items():
        assert v[-1] == sum(k[0] == i for k in digests)
        assert all(v[w] >> s & 0xFFFFF == sums[i, w, s] % 65536 for w in (0, 85) for s in multiset_hash.SHIFTS)

    def centred(v):
        return [(((w >> s & 0xFFFF) - v[-1] % 512 * 128 + 32768) & 0xFFFF) - 32768 for s in multiset_hash.SHIFTS for w in v[:-1]]
    pairs = rows.alias("l").crossJoin(rows.alias("r")).select(
        F.col("l.i").alias("i"), F.col("r.i").alias("j"), multiset_hash.likeness(F.col("l.v"), F.col("r.v")).alias("found"))
    for r in pairs.collect():
        a, b = (np.array(centred(vectors[k]), float) for k in (r.i, r.j))
        norm = math.sqrt((a @ a) * (b @ b))
        assert r.found == (1.0 if vectors[r.i] == vectors[r.j] else min(max(a @ b / norm, 0.0), 1.0) if norm else 0.0)
    nothing = F.lit(None).cast("array<string>")
    assert rows.select(multiset_hash.bag_vector(nothing).alias("n"), "v").select(
        "n", multiset_hash.likeness(F.col("n"), F.col("v"))).first()[:2] == (None, 0.0)


def test_second_hash_does_not_follow_from_the_first(spark):
    row = spark.createDataFrame([("river",)], "p string").select(
        multiset_hash.digest(F.col("p")).alias("d"), F.xxhash64("p", F.lit(1)).alias("chained")).first()
    assert row.d.b not in (row.d.a, row.chained)


def test_encoding_agrees_with_library_and_decodes(spark):
    import tiktoken
    ranks = bpe.load_ranks()
    library = tiktoken.Encoding("own", pat_str=subwords.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in ODD] + ["don't we'll 12 3a", "<|endoftext|> a", "\x00\x1c a\x1c b", "a\r\n x　y\u0085 z", " " * 40 + "b"]
    tokens = bpe.encode(documents(spark, texts), ranks)
    assert {r.doc_id: list(r.ids) for r in tokens.collect()} == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.bytes) for r in bpe.decode(tokens, ranks).collect()} == {i: t.encode() for i, t in enumerate(texts)}


def test_tokens_carry_the_digest_of_their_text(odd_docs):
    ranks = bpe.load_ranks()
    rows = bpe.encode_checked(odd_docs.where("doc_id IS NOT NULL"), ranks).collect()
    assert all(r.decoded_sha256 == hashlib.sha256((ODD[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_fuse_filter_knows_its_keys():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 20_000).astype(np.uint64)
    for n in (0, 1, 2, 5, 100, len(keys)):
        assert snapshots.FuseFilter.of(keys[:n]).may_have(keys[:n]).all()
    assert snapshots.FuseFilter.of(keys).may_have(keys + np.uint64(1)).mean() < 0.01


def test_copies_across_snapshot_and_batch(spark):
    texts = ["a b", "ab", "x", "a  b", "y", "x ", "", None, "z"]
    docs = documents(spark, texts)
    rows = snapshots.match_snapshot(docs.where("doc_id < 4"), docs.where("doc_id >= 4")).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join((t or "").split()), []).append((-len(t or ""), i))
    for r in rows:
        bare = "".join((texts[r.doc_id] or "").split())
        assert (r.keep_id, r.group_size) == (min(groups[bare])[1], len(groups[bare]))
        assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest() and r.kept == (r.keep_id == r.doc_id)


def test_ngrams_of_odd_texts():
    texts = [(t or "").encode() for t in ODD] + [b"A b\x1cc d", b"a B\x1cc D ", b"ab ba ab ba ab ba", b"\0 a", b"\0\0 a", b"d c b a"]
    words = [t.lower().split() for t in texts]
    plain = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))} for w in words]
    found = [set(s.tolist()) for s in ngram_join.shingles(texts, 3)]
    assert [[len(a & b) for b in found] for a in found] == [[len(a & b) for b in plain] for a in plain]


def test_distinct_hashes_are_in_order():
    ends = [2**63 - 1, -2**63]
    for hashes in ([], [0], [-1, -1], [5, -7, 5, *ends, *ends]):
        assert ngram_join._distinct(np.array(hashes, np.int64)).tolist() == sorted(set(hashes))


def test_shared_ngrams_know_their_place_in_the_set(spark):
    # The first set comes from two equal texts, so its n-grams come twice.
    sets = {1: [10, 11, 12], 2: [11, 12, 13], 3: [12], 4: [14]}
    rows = spark.createDataFrame([(k, v) for k in (1, *sets) for v in sets[k]], "set_id long, shingle long")
    sizes = spark.createDataFrame([(k, len(v)) for k, v in sets.items()], "set_id long, n long")
    shared = ngram_join.shared_shingles(rows, sizes, percent=1)
    assert sorted((r.set_id, r.shingle, r.n, r.place, r.spread) for r in shared.collect()) == [
        (1, 11, 3, 2, 3), (1, 12, 3, 3, 4), (2, 11, 3, 2, 3), (2, 12, 3, 3, 4), (3, 12, 1, 1, 4)]


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 8)  # so that the group below needs several blocks
    rng = np.random.default_rng(4)
    base, texts = [f"w{i}" for i in range(60)], []
    for i in range(60):
        words = base.copy()
        for at in rng.integers(0, 60, i % 4):
            words[at] = f"new{i}"
        texts.append(" ".join(words if i % 5 else rng.choice(base, 30)))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(len(t.split()) - 3)} for t in texts]
    lead = list(range(60))
    linked = [[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    for _ in range(60):
        lead = [min(lead[j] for j in range(60) if linked[i][j]) for i in range(60)]
    rows = ngram_join.join_similar(documents(spark, texts), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.links) for r in rows} == {
        i: (len(sets[i]), lead[i], sum(linked[i]) - 1) for i in range(60)}


def test_texts_are_found_again_without_a_shuffle(spark):
    texts = spark.range(200_000).selectExpr("id AS doc_id", "id AS row_id", "CAST(id AS STRING) AS text")
    found = ngram_join.rows_among(texts, texts.where("doc_id % 10 = 3").select("row_id"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "text" in line]
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    ids = {r.doc_id for r in found.collect()}
    assert ids.issuperset(range(3, 200_000, 10)) and len(ids) < 40_000


def test_token_files_match_the_library(spark, odd_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    special = documents(spark, ["x <|endoftext|> y<|endoftext|>", "\x00\x1c a\x1c b", "a\r\n x　y\u0085 z"]).withColumn("doc_id", F.col("doc_id") + 50)
    docs = odd_docs.where("doc_id IS NOT NULL").union(special)
    token_files.write_tokens(docs, definition, str(tmp_path / "ids"))
    rows = token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    sums = [r.ids_crc32 for r in token_files.read_tokens(spark, str(tmp_path / "ids"), digest=True).orderBy("start").collect()]
    start, expected = 0, docs.orderBy("doc_id").collect()
    assert len(rows) == len(expected)
    for r, doc, checksum in zip(rows, expected, sums):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.n_tokens, list(r.ids)) == (doc.doc_id, start, len(ids), ids)
        assert checksum == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(docs.where("false"), definition, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_id_blocks_round_trip():
    block = np.arange(70_000, dtype=np.uint32)
    assert (token_files.unpack_block(token_files.pack_block(block)) == block).all()


def test_encoder_forgets_and_agrees(monkeypatch):
    monkeypatch.setattr(subwords.TextEncoder, "REMEMBERED", 2000)
    encoder = bpe.rank_encoder(bpe.load_ranks())
    texts = [PROSE, "Lower fields again, again.", PROSE[::-1], PROSE]
    assert [encoder([t])[0].tolist() for t in texts] == [i.tolist() for i in bpe.rank_encoder(bpe.load_ranks())(texts)]


def test_encoder_keeps_frequent_words():
    seen = []
    encoder = subwords.TextEncoder(lambda pieces: seen.extend(pieces) or [[len(p)] for p in pieces], remembered=60_000)
    for i in range(50):
        ids = encoder([" ".join(["often", "again,", *(f"new{i}x{k}" for k in range(100)), "often", "again,"])])[0]
        assert len(ids) > 200 and ids[-3] == len(" often")
    assert encoder.held < 120_000 and seen.count(" often") == 1


def test_severity_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 0), (3, 0), (99, 1)], "doc_id long, toxic int")
    for known in (labels.where("false"), labels):
        model = toxicity.fit_severity(odd_docs, known)
        rows = toxicity.score_severity(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and not any(r.toxic for r in rows)
        assert toxicity.score_severity(odd_docs.where("false"), model).count() == 0
    assert not toxicity.fit_severity(odd_docs.where("false"), labels).weights


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_docs):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = odd_docs.withColumn("lang", F.lit("en")).select(columns)
    for table in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, table, "")
            assert found.columns == columns, name
            assert name == "source mixing" or found.count() <= table.count()
        rows = corpus_pipeline.encode(spark, table, "").collect()
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        assert len(rows) == table.count()
        assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)


def test_pipeline_keeps_clean_texts_and_one_copy(spark, tmp_path):
    rng = np.random.default_rng(5)
    def prose():
        return " ".join(" ".join(rng.choice([f"word{i}" for i in range(300)], 9)).capitalize() + "." for _ in range(8))
    clean = [prose() for _ in range(40)]
    texts = clean + [clean[0], clean[1] + " End.", "", None]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").cache()
        assert {r.doc_id for r in docs.collect()} >= set(range(40)), name
    assert {r.doc_id for r in docs.collect()} == set(range(40))
