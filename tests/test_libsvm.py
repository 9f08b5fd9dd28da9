"""LIBSVM parsing, statistics and models."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, spark_rows
from tessera.operators import stats
from tessera.plans import libsvm as S
from tessera.plans import profiles as P
from tessera.plans import training as T
from tessera.sources import libsvm as ls

CASES = [
    ("libsvm_points", S.libsvm_points, S.LIBSVM_POINTS_SQL),
    ("libsvm_feature_summary", S.libsvm_feature_summary, S.LIBSVM_FEATURE_SUMMARY_SQL),
    ("libsvm_evaluate_saved_logistic", S.libsvm_evaluate_saved_logistic, S.LIBSVM_EVALUATE_SAVED_LOGISTIC_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data)), duck_rows(data, sql))


def test_line_rules(spark):
    # Made-up LIBSVM lines covering the accepted and rejected spellings.
    rows = [("1 1:5 3:2.5",), ("+1 2:1 ",), ("0.0 1000:1",), ("-1 1:1",), ("1 0:1",), ("1 3:1 2:1",),
            ("1 2:1 2:3",), ("1 1001:1",), ("1 2:x",), ("# comment",), ("",), ("   ",), ("1.0",)]
    c = {r.id: (r.label, r.indices, r.values, r.reason)
         for r in ls.classify_libsvm_lines(spark.createDataFrame(rows, "line string")).collect()}
    assert c["1 1:5 3:2.5"] == (1.0, [0, 2], [5.0, 2.5], None)
    assert c["+1 2:1"][3] is None and c["+1 2:1"][0] == 1.0
    assert c["0.0 1000:1"][:2] == (0.0, [999])
    assert c["-1 1:1"][3] == "bad_label"
    assert c["1 0:1"][3] == "bad_index" and c["1 1001:1"][3] == "bad_index"
    assert c["1 3:1 2:1"][3] == "indices_not_ascending" and c["1 2:1 2:3"][3] == "indices_not_ascending"
    assert c["1 2:x"][3] == "bad_entry"
    assert c["1.0"] == (1.0, [], [], None)
    assert "# comment" not in c and "" not in c


def test_sparse_summary_equals_dense(spark, sf001):
    pts = S.points(spark, sf001)
    dense = pts.select("label", F.transform(F.sequence(F.lit(0), F.lit(999)), lambda i: F.coalesce(
        F.element_at(F.map_from_arrays("indices", "values"), i), F.lit(0.0))).alias("features"))
    a = stats.feature_summary(dense).orderBy("label", "feature_idx").collect()
    b = stats.sparse_feature_summary(pts, 1000).orderBy("label", "feature_idx").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x.label, x.feature_idx, x.n, x.nonzero) == (y.label, y.feature_idx, y.n, y.nonzero)
        assert x.mean == pytest.approx(y.mean, abs=1e-9) and x.variance == pytest.approx(y.variance, rel=1e-9, abs=1e-6)


def test_round_trip_and_weights(spark, sf001):
    r = S.libsvm_logistic_round_trip(spark, sf001, iterations=30).first()
    n = S.points(spark, sf001).count()
    assert r.n_train + r.n_test == n and 0.0 <= r.precision <= 1.0
    w = S.libsvm_logistic_weights(spark, sf001).collect()
    assert len(w) == 1000
    train = S._sides(spark, sf001).where("side = 'train'")
    seen = {i for row in train.select("indices").collect() for i in row.indices}
    assert all(x.weight == 0.0 for x in w if x.feature_idx not in seen)


def test_converged_sparse_classifier(spark, sf001):
    out = S.libsvm_classifier_converged(spark, sf001)
    assert T.accuracy_of(out) >= 0.90


def test_export_round_trip(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="svm-"), "o")
    back = S.export_profile_libsvm(spark, sf001, path=path)
    src = P.profile_points(spark, sf001).select(
        "label", F.filter(F.transform("features", lambda v, i: F.when(v != 0.0, i)), lambda i: i.isNotNull()).alias("indices"),
        F.filter("features", lambda v: v != 0.0).alias("values"))
    assert sorted(spark_rows(back)) == sorted(spark_rows(src))
    with pytest.raises(Exception):
        S.export_profile_libsvm(spark, sf001, path=path)


def test_lines_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    lines = spark.range(0, 400, numPartitions=1).selectExpr("concat(id % 2, ' 1:', id) AS line")
    lines.write.parquet(str(tmp_path / "libsvm_lines.parquet"))
    tasks = S.points(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 400 and max(t["count"] for t in tasks) < 300
