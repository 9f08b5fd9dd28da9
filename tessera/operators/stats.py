"""Feature statistics over ``features ARRAY<DOUBLE>`` tables.

Statistics explode each vector into ``(feature_idx, value)`` pairs inside the
same code-generated stage and aggregate them by ``(group..., feature_idx)``;
Spark's partial aggregation collapses every partition to one row per key
before anything is shuffled, so the shuffle is tiny whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import standardize


def _exploded(points: DataFrame, by: Sequence[str], features: str) -> DataFrame:
    return points.select(*by, F.posexplode(features).alias("feature_idx", "value"))


def feature_summary(points: DataFrame, by: Sequence[str] = ("label",),
                    features: str = "features") -> DataFrame:
    """Per group and feature: ``n``, ``mean``, sample ``variance`` and ``nonzero``.

    Sample variance divides by n - 1 and is 0.0 for a single row.
    """
    by = list(by)
    return (_exploded(points, by, features)
            .groupBy(*by, "feature_idx")
            .agg(F.count("*").alias("n"),
                 F.avg("value").alias("mean"),
                 F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("variance"),
                 F.count_if(F.col("value") != 0.0).alias("nonzero"))
            .withColumn("feature_idx", F.col("feature_idx").cast("int")))


def sparse_feature_summary(points: DataFrame, width: int, by: Sequence[str] = ("label",),
                           indices: str = "indices", values: str = "values") -> DataFrame:
    """:func:`feature_summary` of sparse vectors, absent entries counting as 0.0.

    Only stored entries are exploded. Sums of values and squares per feature
    are combined with each group's row count, so the work is proportional to
    the non-zeros, not to rows x width. Every feature of every group that has
    rows appears, also features that are never stored.
    """
    by = list(by)
    counts = points.groupBy(*by).agg(F.count("*").alias("n"))
    stored = (points.select(*by, F.explode(F.arrays_zip(F.col(indices).alias("i"),
                                                        F.col(values).alias("v"))).alias("e"))
              .groupBy(*by, F.col("e.i").alias("feature_idx"))
              .agg(F.sum("e.v").alias("s1"), F.sum(F.col("e.v") * F.col("e.v")).alias("s2"),
                   F.count_if(F.col("e.v") != 0.0).alias("nonzero")))
    grid = counts.select(*by, "n", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("feature_idx"))
    joined = grid.join(stored, on=[*by, "feature_idx"], how="left")
    s1 = F.coalesce(F.col("s1"), F.lit(0.0))
    s2 = F.coalesce(F.col("s2"), F.lit(0.0))
    n = F.col("n").cast("double")
    mean = s1 / n
    var = F.when(F.col("n") > 1, F.greatest(F.lit(0.0), (s2 - n * mean * mean) / (n - 1.0))).otherwise(F.lit(0.0))
    return joined.select(*by, F.col("feature_idx").cast("int"), "n", mean.alias("mean"),
                         var.alias("variance"),
                         F.coalesce(F.col("nonzero"), F.lit(0)).cast("bigint").alias("nonzero"))


def feature_quantiles(points: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                      by: Sequence[str] = ("label",), features: str = "features",
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group and feature (Greenwald-Khanna sketches).

    Each result is a value present in the data; its rank error is at most
    ``1 / accuracy`` of the group's rows. Sketch memory is bounded by
    ``accuracy`` per key, never by the row count.
    """
    by = list(by)
    qs = F.percentile_approx("value", list(probabilities), accuracy)
    out = (_exploded(points, by, features)
           .groupBy(*by, "feature_idx")
           .agg(F.count("*").alias("n"), qs.alias("q")))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return out.select(*by, F.col("feature_idx").cast("int"), "n",
                      *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and sample standard deviation; std 0.0 maps to 0.0."""

    mean: tuple[float, ...]
    std: tuple[float, ...]

    def column(self, features: Column | str = "features") -> Column:
        return standardize(features, self.mean, self.std)

    def transform(self, points: DataFrame, features: str = "features") -> DataFrame:
        cols = [self.column(features).alias(features) if c == features else F.col(c)
                for c in points.columns]
        return points.select(*cols)


def scaler_table(points: DataFrame, features: str = "features") -> DataFrame:
    """``feature_idx, mean, std, n``: the fitted scaler as a table."""
    return (_exploded(points, [], features)
            .groupBy("feature_idx")
            .agg(F.avg("value").alias("mean"),
                 F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"),
                 F.count("*").alias("n"))
            .withColumn("feature_idx", F.col("feature_idx").cast("int")))


def fit_scaler(points: DataFrame, features: str = "features") -> Scaler:
    """Fit a :class:`Scaler`; only one row per feature reaches the driver."""
    rows = scaler_table(points, features).orderBy("feature_idx").collect()
    if [r.feature_idx for r in rows] != list(range(len(rows))):
        raise ValueError("feature vectors of different widths")
    return Scaler(tuple(r.mean for r in rows), tuple(r.std for r in rows))


def hit_rate(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """``rows, hits, rate``: scaled share of rows meeting ``predicate``.

    ``rate = scale * hits / rows`` over the true row count; NULL without rows.
    """
    return (df.agg(F.count("*").alias("rows"), F.count_if(predicate).alias("hits"))
            .select("rows", "hits",
                    F.when(F.col("rows") > 0, F.lit(float(scale)) * F.col("hits") / F.col("rows"))
                    .alias("rate")))


def group_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows per group, as ``by..., n``."""
    return df.groupBy(*by).agg(F.count("*").alias("n"))
