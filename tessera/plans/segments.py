"""Audience jobs over the current profiles: segments of users with similar interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering
from tessera.plans.current import current_profiles
from tessera.session import scratch_path
from tessera.sources.profiles import PROFILE_WIDTH

CHANNELS = PROFILE_WIDTH - 1


def segment_users(spark: SparkSession, data_dir: str, segments: int = 8, period: str = "month",
                  centres_path: str | None = None) -> DataFrame:
    """Users grouped by the channels they read: ``id, segment, distance``.

    Takes each user's current profile and its channel shares, unscaled and without the page
    views. ``distance`` is how far the user is from the segment's centre, the mean of its users.
    The centres are written as a table ``segment, users, centre``.
    """
    path = scratch_path(spark, "channel-shares")
    (current_profiles(spark, data_dir, period)
     .select("id", F.slice("features", 2, CHANNELS).alias("features")).write.parquet(path))
    shares = spark.read.schema("id string, features array<double>").parquet(path)
    dividing, centres, sizes = clustering.fit_centres(shares, CHANNELS, segments)
    table = [(i, int(n), [float(v) for v in centre]) for i, (n, centre) in enumerate(zip(sizes, centres))]
    (spark.createDataFrame(table, "segment int, users long, centre array<double>").coalesce(1)
     .write.mode("error").parquet(centres_path or scratch_path(spark, "segment-centres")))
    return clustering.with_group(shares, dividing, centres)
