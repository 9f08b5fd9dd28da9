"""LIBSVM text: ``<label> <index>:<value> ...`` lines to sparse labelled points.

Lines are trimmed; empty lines and ``#`` comments are skipped silently. Tokens
are separated by runs of white space. The label must read as 0.0 or 1.0
('1.0' and '+1' are 1.0); entries are ``index:value`` with 1-based indices,
strictly ascending and at most the width, and finite decimal values. Points
keep their vectors sparse: 0-based ``indices`` and their ``values``.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import (
    DECIMAL_PATTERN, decimal_or_null, split_whitespace, trim_space, with_computed_once)

LIBSVM_WIDTH = 1000
ENTRY_PATTERN = r"^[0-9]+:[^:]+$"


def classify_libsvm_lines(lines: DataFrame, width: int = LIBSVM_WIDTH, line: str = "line") -> DataFrame:
    """Every non-blank, non-comment line with its parse and ``reason`` (NULL when valid)."""
    text = trim_space(line)
    kept = lines.select(text.alias("id")).where((F.col("id") != "") & ~F.col("id").startswith("#"))
    kept = with_computed_once(kept, _tok=split_whitespace("id")).select("id", "_tok")
    tokens = F.col("_tok")
    label = decimal_or_null(tokens[0])
    entries = F.slice(tokens, 2, F.size(tokens))
    idx = F.transform(entries, lambda e: F.substring_index(e, ":", 1).try_cast("int"))
    val_text = F.transform(entries, lambda e: F.substring_index(e, ":", -1))
    bad_entry = F.exists(entries, lambda e: ~e.rlike(ENTRY_PATTERN) |
                         ~F.substring_index(e, ":", -1).rlike(DECIMAL_PATTERN) |
                         ~(F.abs(F.substring_index(e, ":", -1).try_cast("double")) < F.lit(float("inf"))))
    out_of_range = F.exists(idx, lambda i: i.isNull() | (i < 1) | (i > width))
    ascending = (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    reason = (F.when(label.isNull() | ~label.isin(0.0, 1.0), F.lit("bad_label"))
              .when(bad_entry, F.lit("bad_entry"))
              .when(out_of_range, F.lit("bad_index"))
              .when(~ascending, F.lit("indices_not_ascending")))
    return kept.select(
        "id",
        label.alias("label"),
        F.transform(idx, lambda i: i - 1).alias("indices"),
        F.transform(val_text, lambda v: v.try_cast("double")).alias("values"),
        F.lit(width).cast("int").alias("width"),
        reason.alias("reason"))


def libsvm_points(lines: DataFrame, width: int = LIBSVM_WIDTH, line: str = "line") -> DataFrame:
    """Valid lines as ``id, label, indices, values, width``; repeats stay repeated."""
    return (classify_libsvm_lines(lines, width, line).where(F.col("reason").isNull())
            .select("id", "label", "indices", "values", "width"))


def libsvm_quarantine(lines: DataFrame, width: int = LIBSVM_WIDTH, line: str = "line") -> DataFrame:
    return classify_libsvm_lines(lines, width, line).where(F.col("reason").isNotNull()).select("id", "reason")


def to_libsvm_lines(points: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Dense points as LIBSVM text: label 0/1, then ``index:value`` for non-zero entries.

    Values use Java's shortest round-tripping decimal form.
    """
    entries = F.filter(F.transform(features, lambda v, i: F.when(v != 0.0, F.concat(
        (i + 1).cast("string"), F.lit(":"), v.cast("string")))), lambda s: s.isNotNull())
    lab = F.col(label).cast("int").cast("string")
    line = F.concat_ws(" ", F.concat(F.array(lab), entries))
    return points.select(line.alias("value"))


def write_sparse_vectors(points: DataFrame, path: str, width: int, keep: list[str],
                         indices: str = "indices", values: str = "values") -> DataFrame:
    """Write points with an ML sparse vector column ``features`` and read them back.

    The vector is stored in its Parquet layout and read back with the vector
    type, so ML estimators train on sparse vectors without densifying them.
    """
    spark: SparkSession = points.sparkSession
    vec = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"),
                   F.col(indices).cast("array<int>").alias("indices"),
                   F.col(values).cast("array<double>").alias("values"))
    points.select(*keep, vec.alias("features")).write.mode("error").parquet(path)
    base = spark.read.parquet(path).schema
    schema = T.StructType([f if f.name != "features" else T.StructField("features", VectorUDT(), True)
                           for f in base.fields])
    return spark.read.schema(schema).parquet(path)
