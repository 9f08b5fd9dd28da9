"""Helpers that the corpus operators share: reading documents, spare column names, Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SLICE_BYTES = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer form of it that no column of ``df`` has (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_text(text: str = "text") -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes, null counting as empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about SLICE_BYTES (a longer text may end a slice)."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= SLICE_BYTES or i - start >= 65_535 or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text (a longer text makes a longer batch)."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def with_text(docs: DataFrame, text: str, new: Column) -> DataFrame:
    """``docs`` with a new text, and ``n_chars`` kept equal to its length where there is one."""
    out = docs.withColumn(text, new)
    return out.withColumn("n_chars", F.length(F.col(text)).cast("long")) if "n_chars" in docs.columns else out
