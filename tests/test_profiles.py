"""Profile parsing, statistics and splits against DuckDB and by their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, spark_rows
from tessera.plans import profiles as P
from tessera.sources import profiles as prof

CASES = [
    ("profile_points", P.profile_points, P.PROFILE_POINTS_SQL),
    ("profile_quarantine", P.profile_quarantine, P.PROFILE_QUARANTINE_SQL),
    ("profile_class_statistics", P.profile_class_statistics, P.PROFILE_CLASS_STATISTICS_SQL),
    ("train_test_split", P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    ("profile_class_counts", P.profile_class_counts, P.PROFILE_CLASS_COUNTS_SQL),
    ("class_features", P.class_features, P.CLASS_FEATURES_SQL),
    ("scaler_fit", P.scaler_fit, P.SCALER_FIT_SQL),
    ("hit_rate", P.hit_rate, P.HIT_RATE_SQL),
    ("reported_sex_counts", P.reported_sex_counts, P.REPORTED_SEX_COUNTS_SQL),
    ("profile_dedup", P.profile_dedup, P.PROFILE_DEDUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data)), duck_rows(data, sql))


def _records(spark, rows):
    return spark.createDataFrame(rows, "key string, value string")


def test_parse_rules_on_small_records(spark):
    # Made-up records covering every rule and the odd spellings of the exports.
    good = "\t".join(["5"] + ["1"] * 24)
    rows = [
        ("u1\tmale", good + "\t\t"),           # trailing tabs dropped
        ("u2\tMale\tA1\tR2", good),            # case counts: class 0
        ("u3\t male", " 1.5e+01 \t" + "\t".join(["0"] * 24)),  # spaces trimmed, label 0
        ("u4", good),                          # no label field
        ("u5\tmale\t", good),                  # trailing tab on key then field 1 present
        ("u6\tmale", ""),                      # empty value
        ("u7\tmale", "\t".join(["NaN"] + ["1"] * 24)),
        ("u8\tmale", "\t".join(["1"] * 24)),    # width 24
        ("u9\tmale", "\t".join(["1"] * 26)),    # width 26
        ("u10\tfemale", "\t".join(["1", "inf"] + ["1"] * 23)),
        ("u11\tfemale", "\t".join(["1", ""] + ["1"] * 23)),
        ("u12\tfemale", "\t".join(["-"] + ["2"] * 24)),
        ("u13\t", good),                       # key 'u13' after dropping tabs
        ("u14\t\tx", good),                    # empty sex field: class 0, valid
    ]
    c = prof.classify_records(_records(spark, rows))
    got = {r.id: (r.label, r.reason, r.features) for r in c.collect()}
    assert got["u1"][:2] == (1.0, None) and got["u1"][2][0] == 5.0
    assert got["u2"][:2] == (0.0, None)
    assert got["u3"][:2] == (0.0, None) and got["u3"][2][0] == 15.0
    assert got["u4"][1] == "no_label_field"
    assert got["u5"][:2] == (1.0, None)
    assert got["u6"][1] == "empty_value"
    assert got["u7"][1] == "bad_number"
    assert got["u8"][1] == "bad_width" and got["u9"][1] == "bad_width"
    assert got["u10"][1] == "bad_number" and got["u11"][1] == "bad_number"
    assert got["u12"][1] == "bad_number"
    assert got["u13"][1] == "no_label_field"
    assert got["u14"][:2] == (0.0, None)
    masked = {r.id: r for r in prof.profile_points(_records(spark, rows), mask_first=True).collect()}
    assert "u7" in masked and "u12" in masked and masked["u12"].features[0] == 0.0
    assert masked["u1"].features[0] == 0.0 and masked["u1"].features[1:] == got["u1"][2][1:]
    assert "u10" not in masked


def test_points_plus_quarantine_is_whole_snapshot(spark, odd):
    n = P.snapshot_records(spark, odd).count()
    assert P.profile_points(spark, odd).count() + P.profile_quarantine(spark, odd).count() == n


def test_split_is_stable_under_repartitioning(spark, sf001):
    a = P.train_test_split(spark, sf001)
    b = P.train_test_split(spark, sf001).repartition(7)
    assert sorted(spark_rows(a.select("id", "side"))) == sorted(spark_rows(b.select("id", "side")))
    sides = a.groupBy("id").agg(F.count_distinct("side").alias("k")).where("k > 1").count()
    assert sides == 0


def test_masked_points_keep_other_features(spark, sf001):
    recs = P.snapshot_records(spark, sf001).distinct()
    plain = prof.classify_records(recs).where("reason IS NULL").select("key", "value", "features")
    masked = (prof.classify_records(recs, mask_first=True).where("reason IS NULL")
              .select("key", "value", F.col("features").alias("m")))
    j = plain.join(masked, ["key", "value"])
    assert j.count() == plain.count()
    assert j.where(F.slice("features", 2, 24) != F.slice("m", 2, 24)).count() == 0
    assert masked.where(F.col("m")[0] != 0.0).count() == 0


def test_quantiles_within_rank_bound(spark, sf001):
    q = P.approx_feature_quantiles(spark, sf001).collect()
    pts = P.profile_points(spark, sf001).collect()
    by_label = {}
    for p in pts:
        by_label.setdefault(p.label, []).append(p.features)
    for r in q:
        vals = [f[r.feature_idx] for f in by_label[r.label]]
        assert r.n == len(vals) and r.q25 <= r.q50 <= r.q75
        for p, qv in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert qv in vals
            # Tied values share one rank range: q_p is right when the values
            # strictly below it are few enough and those up to it are enough.
            below = sum(v < qv for v in vals)
            upto = sum(v <= qv for v in vals)
            assert below <= (p + 0.01) * len(vals) + 1
            assert upto >= (p - 0.01) * len(vals)


def test_scaler_transform_standardises(spark, sf001):
    t = P.scaler_transform(spark, sf001)
    s = (t.select(F.posexplode("features").alias("i", "x")).groupBy("i")
         .agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).collect())
    for r in s:
        assert abs(r.m) < 1e-9
        assert abs(r.s - 1.0) < 1e-9 or abs(r.s) < 1e-12
