"""Take over what other programs left in folders: profile record files and saved models.

Both jobs turn many small folders into one table, so that later jobs neither list the
folders nor parse their formats again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators import split as splits
from tessera.plans.models import WEEKLY_SNAPSHOT, evaluate_saved_model_profiles, scored_by_each
from tessera.plans.profiles import DEFAULT_SNAPSHOT, snapshot_points
from tessera.plans.training import train_save_profile_svm
from tessera.session import glob_paths, path_exists, scratch_path
from tessera.sources.models import LinearModel, read_model_folders
from tessera.sources.profiles import PROFILE_WIDTH
from tessera.sources.tables import read_sequence_file, table_path

RECORDS_SCHEMA = "key string, value string, period string, snapshot string"


def import_record_folders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Copy the record files of ``profile_records.seq/period=*/snapshot=*`` into a table, unchanged.

    The table is ``profile_records.parquet`` in ``output_dir`` (by default a new folder under
    the session's checkpoint folder), which other jobs then take as their data folder. Each
    source folder becomes one partition. A folder whose partition is complete is skipped, so
    a later run reads only what has arrived since; a partition that a stopped run left
    unfinished is written again. Returns ``period, snapshot, key, value``.
    """
    table = table_path(output_dir or scratch_path(spark, "profile-records"), "profile_records")
    folders = glob_paths(spark, f"{data_dir.rstrip('/')}/profile_records.seq/period=*/snapshot=*")
    if not folders:
        raise FileNotFoundError(f"{data_dir} has no folders profile_records.seq/period=.../snapshot=...")
    for folder in folders:
        partition = f"{table}/{'/'.join(folder.rstrip('/').split('/')[-2:])}"
        if not path_exists(spark, f"{partition}/_SUCCESS"):
            read_sequence_file(spark, folder).write.mode("overwrite").parquet(partition)
    return spark.read.schema(RECORDS_SCHEMA).parquet(table).select("period", "snapshot", "key", "value")


def import_model_folders(spark: SparkSession, data_dir: str, models_path: str, registry_path: str | None = None,
                         snapshot: str = DEFAULT_SNAPSHOT, models_per_pass: int = 32) -> DataFrame:
    """Add all models that MLlib saved in the folders of ``models_path`` to a registry, and evaluate them.

    Fails before it writes anything if a folder holds no usable model. The registry at
    ``registry_path`` has the columns of ``saved_models``; models are appended to it (by default
    it is a new one under the session's checkpoint folder). Models as wide as a profile are
    evaluated on the held-out points of ``snapshot``. Returns one row per folder: ``model_id``,
    ``kind``, ``num_features``, ``weights``, ``intercept``, ``threshold``, and ``tp``, ``tn``,
    ``fp``, ``fn``, which are null for models of another width.
    """
    found = read_model_folders(spark, models_path).persist()
    try:
        bad = found.where("problem IS NOT NULL").select("model_id", "problem").orderBy("model_id").take(10)
        if bad:
            raise ValueError(f"unusable models in {models_path}: " + ", ".join(f"{r.model_id} ({r.problem})" for r in bad))
        found = found.drop("problem")
        found.write.mode("append").parquet(registry_path or scratch_path(spark, "model-registry"))
        # One row per folder, so both the models and their counts are small.
        rows = found.orderBy("model_id").collect()
    finally:
        found.unpersist()
    wide = [LinearModel.from_row(r) for r in rows if r.num_features == PROFILE_WIDTH]
    test = splits.with_side(snapshot_points(spark, data_dir, snapshot)).where("side = 'test'").select("label", "features")
    counts = {m.model_id: (0, 0, 0, 0) for m in wide}
    for start in range(0, len(wide), models_per_pass):
        scored = scored_by_each(test, wide[start:start + models_per_pass])
        counts.update({r.model_id: (r.tp, r.tn, r.fp, r.fn) for r in metrics.binary_counts(scored, ["model_id"]).collect()})
    columns = ("model_id", "kind", "num_features", "weights", "intercept", "threshold")
    return spark.createDataFrame(
        [(*(r[c] for c in columns), *counts.get(r.model_id, (None,) * 4)) for r in rows],
        "model_id string, kind string, num_features int, weights array<double>, intercept double, threshold double, "
        "tp long, tn long, fp long, fn long")


def train_evaluate_svm_files(spark: SparkSession, data_dir: str, snapshot: str = WEEKLY_SNAPSHOT,
                             evaluation_snapshot: str = WEEKLY_SNAPSHOT, iterations: int = 1000,
                             model_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Train the weekly SVM from record files, save it, and evaluate the saved model on a week's files.

    The record files lie in ``profile_records.seq/period=*/snapshot=*`` and are taken over
    once. Training saves the model to ``model_path``, which must not exist; the evaluation
    knows only that path. Returns one row: ``trained_rows``, ``tp``, ``tn``, ``fp``, ``fn``,
    ``accuracy`` and ``auc`` (of the hard predictions) on the held-out records.
    """
    tables = scratch_path(spark, "svm-records")
    import_record_folders(spark, data_dir, tables)
    model_path = model_path or scratch_path(spark, "svm-model")
    train_save_profile_svm(spark, tables, snapshot, iterations, model_path=model_path, quarantine_path=quarantine_path)
    trained = snapshot_points(spark, tables, snapshot).count()
    return evaluate_saved_model_profiles(spark, tables, model_path, evaluation_snapshot).select(
        F.lit(trained).cast("long").alias("trained_rows"), "tp", "tn", "fp", "fn", "accuracy", "auc")
