"""Saved linear models: the registry table, and saving and loading one model.

A model is one row: ``model_id, kind, num_features, weights, intercept,
threshold, scaler_mean, scaler_std``. ``kind`` is ``logistic`` or ``svm``; a
NULL threshold means the model returns raw scores; the optional scaler is the
standardisation the model was trained behind, so scoring applies the same one.

The registry may hold several saves of one model id; the latest ``saved_at``
wins. Picking it is an aggregation (``max_by``), so even a model id saved a
huge number of times is reduced map-side before any shuffle.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.columns import dense_dot, sigmoid, sparse_dot, standardize
from tessera.session import path_exists

KINDS = ("logistic", "svm")
MODEL_COLUMNS = ("model_id", "kind", "num_features", "weights", "intercept", "threshold",
                 "scaler_mean", "scaler_std")
MODEL_SCHEMA = ("model_id string, kind string, num_features int, weights array<double>, "
                "intercept double, threshold double, scaler_mean array<double>, "
                "scaler_std array<double>")


@dataclass(frozen=True)
class LinearModel:
    """A binary linear classifier, optionally behind a standardisation."""

    kind: str
    weights: tuple[float, ...]
    intercept: float = 0.0
    threshold: float | None = 0.5
    scaler_mean: tuple[float, ...] | None = None
    scaler_std: tuple[float, ...] | None = None
    model_id: str | None = None
    saved_at: datetime | None = field(default=None, compare=False)

    @property
    def num_features(self) -> int:
        return len(self.weights)

    @property
    def has_scaler(self) -> bool:
        return self.scaler_mean is not None and self.scaler_std is not None

    def check_width(self, width: int) -> "LinearModel":
        if self.num_features != width:
            raise ValueError(f"model {self.model_id!r} expects {self.num_features} features, "
                             f"the data has {width}")
        return self

    def require_kind(self, kind: str) -> "LinearModel":
        if self.kind != kind:
            raise ValueError(f"model {self.model_id!r} is {self.kind!r}, not {kind!r}")
        return self

    def scaled(self, features: Column | str = "features") -> Column:
        x = F.col(features) if isinstance(features, str) else features
        if self.has_scaler:
            return standardize(x, self.scaler_mean, self.scaler_std)
        return x

    def margin(self, features: Column | str = "features") -> Column:
        """``w . x + intercept`` on the (scaled) features."""
        return dense_dot(self.scaled(features), self.weights) + F.lit(float(self.intercept))

    def sparse_margin(self, indices: str = "indices", values: str = "values") -> Column:
        if self.has_scaler:
            raise ValueError("a standardised model cannot score sparse vectors without densifying")
        return sparse_dot(indices, values, self.weights) + F.lit(float(self.intercept))

    def decision(self, margin: Column, threshold: float | None) -> Column:
        """Hard prediction: 1.0 above the threshold, else 0.0 (a tie gives 0.0).

        A logistic model's threshold is turned into one for the margin, which unlike
        the probability tells the smallest margins from zero.
        """
        if threshold is None:
            return F.lit(None).cast("double")
        cut = float(threshold)
        if self.kind == "logistic":
            cut = -math.inf if cut <= 0 else math.inf if cut >= 1 else math.log(cut / (1 - cut))
        return F.when(margin > F.lit(cut), F.lit(1.0)).otherwise(F.lit(0.0))

    def effective_threshold(self, default_when_null: bool) -> float | None:
        if self.threshold is not None or not default_when_null:
            return self.threshold
        return 0.5 if self.kind == "logistic" else 0.0

    def transform(self, points: DataFrame, features: str = "features",
                  default_threshold: bool = False, sparse: bool = False) -> DataFrame:
        """Add ``margin``, ``score`` (logistic only) and ``prediction``.

        ``default_threshold`` replaces a NULL threshold with 0.5 (logistic) or
        0.0 (svm) instead of returning NULL predictions.
        """
        m = self.sparse_margin() if sparse else self.margin(features)
        out = points.withColumn("margin", m)
        if self.kind == "logistic":
            out = out.withColumn("score", sigmoid(F.col("margin")))
        t = self.effective_threshold(default_threshold)
        return out.withColumn("prediction", self.decision(F.col("margin"), t))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (self.model_id, self.kind, self.num_features, [float(w) for w in self.weights],
               float(self.intercept), None if self.threshold is None else float(self.threshold),
               None if self.scaler_mean is None else [float(v) for v in self.scaler_mean],
               None if self.scaler_std is None else [float(v) for v in self.scaler_std])
        return spark.createDataFrame([row], MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder; an existing path is an error and stays intact."""
        self.to_frame(spark).coalesce(1).write.mode("error").parquet(path)

    @staticmethod
    def from_row(row) -> "LinearModel":
        d = row.asDict()
        return LinearModel(
            kind=d["kind"], weights=tuple(d["weights"]), intercept=d.get("intercept") or 0.0,
            threshold=d.get("threshold"),
            scaler_mean=None if d.get("scaler_mean") is None else tuple(d["scaler_mean"]),
            scaler_std=None if d.get("scaler_std") is None else tuple(d["scaler_std"]),
            model_id=d.get("model_id"), saved_at=d.get("saved_at"))


def load_mllib_model(spark: SparkSession, path: str) -> LinearModel:
    """A binary linear classifier that Spark's MLlib saved: ``metadata`` (JSON) and ``data`` (Parquet)."""
    about = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    kind = {"LogisticRegressionModel": "logistic", "SVMModel": "svm"}.get(about["class"].split(".")[-1])
    if kind is None or about.get("numClasses", 2) != 2:
        raise ValueError(f"{path} holds no binary linear classifier, but {about['class']}")
    row = spark.read.parquet(f"{path}/data").select("weights", "intercept", "threshold").first()
    return LinearModel(kind, tuple(row.weights.toArray().tolist()), row.intercept, row.threshold, model_id=path)


def read_model_folders(spark: SparkSession, path: str) -> DataFrame:
    """All models that MLlib saved in the folders of ``path``, read in one pass over all folders.

    Returns the columns of the registry of saved models and ``problem``. A folder's name is the
    id of its model, and ``saved_at`` the time its weights were written. ``problem`` says why a
    folder holds no usable binary linear classifier: a part is missing or there more than once,
    it is another kind of model, or its weights are not as many as its metadata says.
    """
    def folder(file_path: str) -> Column:
        name = F.element_at(F.split(F.col(file_path), "/"), -3)
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("model_id")

    about = spark.read.option("recursiveFileLookup", True).text(f"{path}/*/metadata").select(
        folder("_metadata.file_path"),
        F.from_json("value", "class string, numFeatures int, numClasses int").alias("about"))
    data = (spark.read.schema(StructType().add("weights", VectorUDT()).add("intercept", "double").add("threshold", "double"))
            .option("recursiveFileLookup", True).parquet(f"{path}/*/data")
            .select(folder("_metadata.file_path"), vector_to_array("weights").alias("weights"), "intercept", "threshold",
                    F.col("_metadata.file_modification_time").alias("saved_at")))
    about = about.groupBy("model_id").agg(F.count("*").alias("abouts"), F.first("about").alias("about"))
    data = data.groupBy("model_id").agg(F.count("*").alias("rows"), F.first(F.struct(
        "weights", "intercept", "threshold", "saved_at")).alias("data"))
    name = F.element_at(F.split("about.class", r"\."), -1)
    kind = F.when(name == "LogisticRegressionModel", "logistic").when(name == "SVMModel", "svm")
    none = F.lit(None).cast("array<double>")
    models = about.join(data, "model_id", "full").select(
        "model_id", kind.alias("kind"), F.col("about.numFeatures").alias("num_features"), "data.weights", "data.intercept",
        "data.threshold", none.alias("scaler_mean"), none.alias("scaler_std"), F.lit(None).cast("string").alias("trained_on"),
        "data.saved_at", "abouts", "rows", F.col("about.numClasses").alias("classes"))
    problem = (F.when(F.col("abouts").isNull() | (F.col("abouts") > 1), "metadata")
               .when(F.col("rows").isNull() | (F.col("rows") > 1) | F.col("weights").isNull(), "data")
               .when(F.col("kind").isNull() | (F.col("classes") != 2), "bad_kind")
               .when(F.col("num_features").isNull(), "width_mismatch")
               .otherwise(model_problem()))
    return models.withColumn("problem", problem).drop("abouts", "rows", "classes")


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """The model saved in a folder, by this library or by MLlib."""
    if path_exists(spark, f"{path}/metadata"):
        return load_mllib_model(spark, path)
    rows = spark.read.parquet(path).select(*MODEL_COLUMNS).take(2)
    if len(rows) != 1:
        raise ValueError(f"{path} holds {len(rows)} models, expected one")
    return LinearModel.from_row(rows[0])


def latest_saves(registry: DataFrame) -> DataFrame:
    """One row per model id: its latest save, plus ``saves`` = rows with that id."""
    cols = [c for c in registry.columns if c != "model_id"]
    latest = F.max_by(F.struct(*cols), F.col("saved_at"))
    return (registry.groupBy("model_id")
            .agg(latest.alias("m"), F.count("*").alias("saves"))
            .select("model_id", "m.*", "saves"))


def model_problem() -> Column:
    """The first reason a registry row cannot be used for scoring, else NULL."""
    w = F.col("weights")
    has_mean, has_std = F.col("scaler_mean").isNotNull(), F.col("scaler_std").isNotNull()
    bad_scaler = ((has_mean != has_std)
                  | (has_mean & (F.size("scaler_mean") != F.col("num_features")))
                  | (has_std & (F.size("scaler_std") != F.col("num_features"))))
    bad_weight = F.exists(w, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(math.inf)))
    return (F.when(~F.col("kind").isin(*KINDS), F.lit("bad_kind"))
            .when(F.size(w) != F.col("num_features"), F.lit("width_mismatch"))
            .when(bad_scaler, F.lit("scaler_width"))
            .when(bad_weight, F.lit("bad_weight")))


def registry_model(registry: DataFrame, model_id: str) -> LinearModel:
    """The latest save of ``model_id``; fails when it is absent or unusable."""
    rows = (latest_saves(registry.where(F.col("model_id") == model_id))
            .withColumn("problem", model_problem()).take(1))
    if not rows:
        raise KeyError(f"no saved model {model_id!r}")
    if rows[0].problem is not None:
        raise ValueError(f"saved model {model_id!r} is unusable: {rows[0].problem}")
    return LinearModel.from_row(rows[0])
