"""Evaluation of scored rows: confusion counts, accuracy and ROC areas.

Counting metrics are one aggregate over the scored table. The exact ranking
AUC needs, for every score, the number of negatives below it. A single sorted
window would put every distinct score into one task, so scores are first
collapsed to distinct values, cut into ranges at approximate quantiles, ranked
within each range in parallel, and offset by the (few) range totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Rows per ``(prediction, label)``; empty cells are absent."""
    return (scored.groupBy(F.col(prediction).alias("prediction"), F.col(label).alias("label"))
            .agg(F.count("*").alias("n")))


def binary_counts(scored: DataFrame, by: Sequence[str] = (), prediction: str = "prediction",
                  label: str = "label") -> DataFrame:
    """``rows, tp, tn, fp, fn`` (per group) in one aggregate."""
    p, y = F.col(prediction), F.col(label)
    aggs = [F.count("*").alias("rows"),
            F.count_if((p == 1.0) & (y == 1.0)).alias("tp"),
            F.count_if((p == 0.0) & (y == 0.0)).alias("tn"),
            F.count_if((p == 1.0) & (y == 0.0)).alias("fp"),
            F.count_if((p == 0.0) & (y == 1.0)).alias("fn")]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def accuracy_col():
    return F.when(F.col("rows") > 0, (F.col("tp") + F.col("tn")) / F.col("rows"))


def hard_auc_col():
    """Trapezoidal ROC area of 0/1 predictions: mean of TPR and TNR; NULL without both labels."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    return F.when((pos > 0) & (neg > 0),
                  (F.col("tp") / pos + F.col("tn") / neg) / 2.0)


def positive_precision_col():
    return F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))


def _range_cuts(values: DataFrame, col: str, buckets: int) -> list[float]:
    """Strictly increasing inner cut points at approximate quantiles of ``col``."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = values.agg(F.percentile_approx(col, probs, 10000).alias("q")).first()
    qs = row["q"] or []
    return sorted({float(v) for v in qs if math.isfinite(v)})


def _with_bucket(rows: DataFrame, col: str, cuts: list[float]) -> DataFrame:
    """``rows`` with ``bucket``: the number of cut points at or below ``col`` (missing: 0; NaN: above all)."""
    if not cuts:
        return rows.withColumn("bucket", F.when(F.isnan(col), 1).otherwise(0))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=col, outputCol="bucket", handleInvalid="keep")
    return ranges.transform(rows).withColumn("bucket", F.when(F.col(col).isNull(), 0).otherwise(F.col("bucket").cast("int")))


def ranking_auc(scored: DataFrame, score: str, by: Sequence[str] = (), label: str = "label",
                buckets: int = 1000) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked right, ties half.

    Returns ``by..., positives, negatives, auc`` (AUC NULL without both labels).
    ``buckets`` is the number of score ranges, which are ranked in parallel.
    """
    by = list(by)
    spark = scored.sparkSession
    # Distinct scores per group, cached: read once for the cut points, once for the area.
    per = (scored.groupBy(*by, F.col(score).cast("double").alias("s"))
           .agg(F.count_if(F.col(label) == 1.0).alias("pos"),
                F.count_if(F.col(label) == 0.0).alias("neg"))).persist()
    cuts = _range_cuts(per, "s", buckets)
    per = _with_bucket(per, "s", cuts)
    within = Window.partitionBy(*by, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("neg_below", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    # One row per (group, range): bounded by the number of ranges per group.
    totals = per.groupBy(*by, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("bucket_neg").over(before), F.lit(0)))
    pairs = F.col("pos").cast("double") * (F.col("offset") + F.col("neg_below") + F.col("neg") * 0.5)
    joined = per.join(offsets.select(*by, "bucket", "offset"), [*by, "bucket"])
    agg = joined.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                  F.sum(pairs).alias("_pairs")) if by else \
        joined.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                   F.sum(pairs).alias("_pairs"))
    p, n = F.col("positives"), F.col("negatives")
    result = agg.select(*by, F.coalesce(p, F.lit(0)).cast("bigint").alias("positives"),
                        F.coalesce(n, F.lit(0)).cast("bigint").alias("negatives"),
                        F.when((p > 0) & (n > 0), F.col("_pairs") / (p.cast("double") * n)).alias("auc"))
    # One row per group: small enough to hand back as a local table, so the
    # cached scores can be released now.
    rows, schema = result.collect(), result.schema
    per.unpersist()
    return spark.createDataFrame(rows, schema)


def binned_auc(scored: DataFrame, score: str, label: str = "label", bins: int = 1000) -> DataFrame:
    """ROC area over at most ``bins`` score ranges cut at approximate quantiles.

    Pairs in different ranges are ordered by range; pairs sharing a range count
    one half. With quantile ranges each range holds about 1/bins of the rows,
    which bounds the error. Returns ``positives, negatives, auc_est``.
    """
    spark = scored.sparkSession
    s = scored.select(F.col(score).cast("double").alias("s"), F.col(label).alias("y")).persist()
    cuts = _range_cuts(s, "s", bins)
    per = (_with_bucket(s, "s", cuts)
           .groupBy("bucket")
           .agg(F.count_if(F.col("y") == 1.0).alias("pos"), F.count_if(F.col("y") == 0.0).alias("neg")))
    # At most `bins` rows remain, so one ordered window over them is bounded.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    agg = per.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"),
                  F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("pairs"))
    p, n = F.col("p"), F.col("n")
    result = agg.select(F.coalesce(p, F.lit(0)).cast("bigint").alias("positives"),
                        F.coalesce(n, F.lit(0)).cast("bigint").alias("negatives"),
                        F.when((p > 0) & (n > 0), F.col("pairs") / (p.cast("double") * n)).alias("auc_est"))
    rows, schema = result.collect(), result.schema
    s.unpersist()
    return spark.createDataFrame(rows, schema)
