"""Keyed train/test split.

A row is on the training side when the hash of ``'<seed>:<key>'`` falls below
the training share. Membership depends only on the key: every row of one key
lands on the same side, and neither partitioning nor row order matters, unlike
a seeded random split. It is a narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import split_key_hash


def is_train(key: Column | str, seed: int = 11, train_share: float = 0.6) -> Column:
    return split_key_hash(key, seed) < F.lit(float(train_share))


def with_side(df: DataFrame, key: str = "id", seed: int = 11, train_share: float = 0.6,
              side_col: str = "side") -> DataFrame:
    """Add ``side`` = 'train' or 'test'."""
    return df.withColumn(side_col, F.when(is_train(key, seed, train_share), F.lit("train"))
                         .otherwise(F.lit("test")))


def split(df: DataFrame, key: str = "id", seed: int = 11,
          train_share: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: disjoint and complete, stable under repartitioning."""
    cond = is_train(key, seed, train_share)
    return df.where(cond), df.where(~cond)
