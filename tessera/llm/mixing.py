"""Mix sources to target weights by repeating documents at random.

Each source gets a mean repetition rate: its target share of the mix over its
share of the corpus. A document's number of copies is a Poisson variable with
that mean, read off the distribution at a number hashed from the document and a
seed. So a rerun gives the same mix, and no document waits for any other.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.texts import read_documents, spare_name
from tessera.session import written

#: Without given weights, a source weighs its number of documents to this power.
TEMPERATURE = 0.7


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(means: pd.Series) -> pd.Series:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, up to where none is left."""
    def steps(mean: float) -> np.ndarray:
        if mean <= 0:
            return np.ones(1)
        counts = np.arange(int(mean + 12 * np.sqrt(mean) + 20))
        logs = counts * np.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])
        return np.minimum(np.cumsum(np.exp(logs)), 1.0)
    return means.map(steps)


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source",
                     temperature: float = TEMPERATURE) -> DataFrame:
    """Mean copies per document of each source (``source``, ``documents``, ``rate``).

    Without ``weights``, larger sources are toned down by ``temperature``. A source that
    ``weights`` doesn't name gets none. The mix has as many documents as the corpus.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.count("*").alias("documents"))
    if weights is None:
        weight = F.pow("documents", F.lit(temperature))
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        weight = F.coalesce("weight", F.lit(0.0))
    sizes = sizes.withColumn("weight", weight.cast("double"))
    total = sizes.agg(F.sum("weight").alias("weight"), F.sum("documents").alias("documents")).first()
    unit = (total["documents"] or 0) / (total["weight"] or 1.0)
    return sizes.select("source", "documents", (F.col("weight") / F.col("documents") * unit).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source",
                temperature: float = TEMPERATURE, seed: int = 17) -> DataFrame:
    """``docs`` repeated to the target weights, in random order, with the number of each copy in ``copy``.

    Equal rows get equal numbers of copies. Documents without a source form a source of
    their own. Should the table have a column ``copy``, the new one's name gets underscores
    at its end. An empty table gives an empty mix.
    """
    name, steps, copy, order = (spare_name(docs, n) for n in ("mixed_source", "copy_steps", "copy", "mixed_order"))
    # Written, the table has a known size, so Spark broadcasts it if it is small and shuffles no document for the join.
    rates = written(repetition_rates(docs, weights, source, temperature).select(
        F.col("source").alias(name), poisson_steps("rate").alias(steps)), "repetition-rates")
    key = [F.col(f"`{c}`") for c in ("doc_id", "text") if c in docs.columns]
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    joined = docs.join(rates, F.col(source).cast("string").eqNullSafe(F.col(name)))
    copies = F.size(F.filter(F.col(steps), lambda p: p <= chance))
    repeated = joined.withColumn(copy, F.explode(F.sequence(F.lit(0), copies))).where(F.col(copy) > 0)
    shuffled = repeated.withColumn(order, F.xxhash64(F.lit(seed + 1), copy, *key))
    return shuffled.repartition(order).sortWithinPartitions(order).select(*(F.col(f"`{c}`") for c in docs.columns), copy)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, mixed so that large sources weigh less."""
    return mix_sources(read_documents(spark, data_dir))
