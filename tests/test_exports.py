"""Jobs that read raw exports (text, SequenceFiles) and models saved to a folder."""

from __future__ import annotations

import json

from pyspark.mllib.linalg import Vectors

from conftest import assert_same_rows, spark_rows
from tessera.plans import graphs, libsvm, models, profiles, readlogs, training
from tessera.sources.tables import read_table


def test_jobs_read_raw_exports(spark, odd, tmp_path):
    for table in ("link_lines", "libsvm_lines"):
        read_table(spark, odd, table).where("line IS NOT NULL").select("line").write.text(f"{tmp_path}/{table}.txt")
    logs = read_table(spark, odd, "read_logs").where("line IS NOT NULL AND day IS NOT NULL")
    logs.select("line", "day").write.partitionBy("day").text(f"{tmp_path}/read_logs.txt")
    for job in (graphs.link_edges, libsvm.libsvm_points, readlogs.read_log_events, readlogs.read_log_line_count):
        assert_same_rows(spark_rows(job(spark, str(tmp_path))), spark_rows(job(spark, odd)))


def test_svm_from_sequence_files_is_saved_and_evaluated_by_path(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "profile_records").where("snapshot = '20260326'")
    folder = f"{tmp_path}/profile_records.seq/period=week/snapshot=20260326"
    records.select("key", "value").rdd.map(tuple).saveAsSequenceFile(folder)
    data, model = str(tmp_path), f"{tmp_path}/model"
    assert profiles.profile_points(spark, data, "20260326").count() == profiles.profile_points(
        spark, sf0001, "20260326").count()
    training.train_save_profile_svm(spark, data, iterations=5, model_path=model)
    got = models.evaluate_saved_svm_profiles(spark, data, model_id=model).first()
    assert got.tp + got.tn + got.fp + got.fn > 0


def test_model_folder_of_mllib(spark, sf0001, tmp_path):
    about = {"class": "org.apache.spark.mllib.classification.SVMModel", "version": "1.0",
             "numFeatures": 25, "numClasses": 2}
    path = f"{tmp_path}/svm"
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    row = (Vectors.dense([0.5] * 25), -3.0, 0.0)
    spark.createDataFrame([row], ["weights", "intercept", "threshold"]).write.parquet(f"{path}/data")
    scored = models.predict_svm(spark, sf0001, model_id=path).join(
        profiles.profile_points(spark, sf0001, models.WEEKLY_SNAPSHOT), ["id", "label"])
    for r in scored.limit(20).collect():
        assert r.prediction == float(r.margin > 0)
    assert scored.count() > 0
