"""Record files and saved models taken over from folders."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.sql.types import StructType

from conftest import assert_same_rows, spark_rows
from tessera.plans import imports, models, profiles
from tessera.sources.models import registry_model

#: Made-up records: odd spacing, case and characters, an empty pair, a repeat.
RECORDS = [("a\tmale", "1\t2 \t"), ("a\tmale", "1\t2 \t"), ("", ""), (" Ä ß", "NaN\t"), ("B", "x" * 70_000)]


def save_records(spark, data, period, snapshot, rows):
    spark.sparkContext.parallelize(rows, 2).saveAsSequenceFile(f"{data}/profile_records.seq/period={period}/snapshot={snapshot}")


def save_model(spark, path, name, weights, intercept=0.0, threshold=None, width=None, classes=2):
    about = {"class": f"org.apache.spark.mllib.classification.{name}", "version": "1.0",
             "numFeatures": width or len(weights), "numClasses": classes}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    schema = StructType().add("weights", VectorUDT()).add("intercept", "double").add("threshold", "double")
    spark.createDataFrame([(Vectors.dense(weights), intercept, threshold)], schema).coalesce(1).write.parquet(f"{path}/data")


def test_records_are_copied_unchanged_and_once(spark, tmp_path):
    data, out = str(tmp_path / "in"), str(tmp_path / "out")
    save_records(spark, data, "week", "20260305", RECORDS)
    want = [("week", "20260305", *r) for r in RECORDS]
    assert_same_rows(spark_rows(imports.import_record_folders(spark, data, out)), want)
    partition = f"{out}/profile_records.parquet/period=week/snapshot=20260305"
    before = sorted(os.listdir(partition))
    save_records(spark, data, "month", "20260301", RECORDS[:1])
    got = imports.import_record_folders(spark, data, out)
    assert_same_rows(spark_rows(got), [*want, ("month", "20260301", *RECORDS[0])])
    assert sorted(os.listdir(partition)) == before
    # The table is a data folder for the other jobs.
    assert profiles.snapshot_records(spark, out, "20260305").count() == len(RECORDS)
    with pytest.raises(FileNotFoundError):
        imports.import_record_folders(spark, str(tmp_path / "nothing"))


def test_model_folders_become_a_registry(spark, sf0001, tmp_path):
    folders, table = str(tmp_path / "models"), str(tmp_path / "registry")
    weights = [0.0, 0.5] + [-0.25] * 23
    save_model(spark, f"{folders}/svm one+two", "SVMModel", weights, 1.5, 0.0)
    save_model(spark, f"{folders}/raw", "LogisticRegressionModel", weights, -0.5)
    save_model(spark, f"{folders}/narrow", "LogisticRegressionModel", [1.0, 2.0], 0.0, 0.6)
    got = {r.model_id: r for r in imports.import_model_folders(spark, sf0001, folders, table).collect()}
    assert {k: (r.kind, r.num_features, r.weights, r.intercept, r.threshold) for k, r in got.items()} == {
        "svm one+two": ("svm", 25, weights, 1.5, 0.0), "raw": ("logistic", 25, weights, -0.5, None),
        "narrow": ("logistic", 2, [1.0, 2.0], 0.0, 0.6)}
    assert got["narrow"].tp is None
    registry = spark.read.parquet(table)
    assert set(registry.columns) == set(models.registry(spark, sf0001).columns)
    assert registry_model(registry, "raw").weights == tuple(weights)
    # The same counts in plain Python.
    test = profiles.train_test_split(spark, sf0001).where("side = 'test'").collect()
    for name, shift in (("svm one+two", 1.5), ("raw", -0.5)):
        cells = {(p, y): 0 for p in (0, 1) for y in (0, 1)}
        for r in test:
            margin = sum(w * x for w, x in zip(weights, r.features)) + shift
            cells[int(margin > 0), int(r.label)] += 1
        m = got[name]
        assert (m.tp, m.tn, m.fp, m.fn) == (cells[1, 1], cells[0, 0], cells[1, 0], cells[0, 1])


@pytest.mark.parametrize("name, options, problem", [
    ("SVMModel", {"width": 3}, "width_mismatch"),
    ("NaiveBayesModel", {}, "bad_kind"),
    ("LogisticRegressionModel", {"classes": 3}, "bad_kind")])
def test_unusable_folder_stops_the_import(spark, sf0001, tmp_path, name, options, problem):
    folders, table = str(tmp_path / "models"), str(tmp_path / "registry")
    save_model(spark, f"{folders}/good", "SVMModel", [1.0, 2.0])
    save_model(spark, f"{folders}/bad", name, [1.0, 2.0], **options)
    with pytest.raises(ValueError, match=rf"bad \({problem}\)"):
        imports.import_model_folders(spark, sf0001, folders, table)
    assert not os.path.exists(table)


def test_svm_from_files_equals_svm_from_the_table(spark, sf0001, tmp_path):
    data = str(tmp_path)
    records = profiles.snapshot_records(spark, sf0001, models.WEEKLY_SNAPSHOT).collect()
    save_records(spark, data, "week", models.WEEKLY_SNAPSHOT, [tuple(r) for r in records])
    path = f"{data}/model"
    got = imports.train_evaluate_svm_files(spark, data, iterations=5, model_path=path).first()
    assert got.trained_rows == profiles.snapshot_points(spark, sf0001, models.WEEKLY_SNAPSHOT).count()
    want = models.evaluate_saved_svm_profiles(spark, sf0001, path).first()
    assert tuple(got)[1:] == (want.tp, want.tn, want.fp, want.fn, want.accuracy, want.auc)
    with pytest.raises(FileExistsError):
        imports.train_evaluate_svm_files(spark, data, iterations=5, model_path=path)
