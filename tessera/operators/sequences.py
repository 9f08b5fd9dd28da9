"""Neighbouring rows within histories of any length.

A window over a user's rows gathers all of them in one task, and one crawler account may
hold a tenth of a log. Here rows are sorted by ranges instead, so a long history lies in
several pieces. Windows work within each piece; what a row needs from the user's other
pieces comes from a table with one row for each piece and user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written


def in_pieces(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` sorted by group and order, with the number of the sorted ``piece`` that each lies in."""
    return written(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("piece", F.spark_partition_id()), "sorted-pieces")


def _filled_in(pieces: DataFrame, group: str, name: str, ends: DataFrame) -> DataFrame:
    """Nulls in ``name`` replaced by the value that ``ends`` has for the piece and group."""
    return (pieces.join(ends, ["piece", group], "left").withColumn(name, F.coalesce(name, "from_other_piece"))
            .drop("from_other_piece"))


def with_next(pieces: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """The rows of :func:`in_pieces` with the ``value`` of the group's next row as ``name``; null in its last row.

    Groups and values must not be null.
    """
    first = pieces.groupBy("piece", group).agg(F.min(F.struct(*order, F.col(value).alias("next_value"))).alias("first"))
    after = F.lead("first.next_value").over(Window.partitionBy(group).orderBy("piece"))
    within = F.lead(value).over(Window.partitionBy("piece", group).orderBy(*order))
    return _filled_in(pieces.withColumn(name, within), group, name, first.select("piece", group, after.alias("from_other_piece")))


def with_greatest_before(pieces: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """The rows of :func:`in_pieces` with the greatest ``value`` of the group's earlier rows as ``name``.

    Values must not fall in the given order; nulls don't count.
    """
    most = pieces.groupBy("piece", group).agg(F.max(value).alias("most"))
    earlier = F.max("most").over(Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    within = F.max(value).over(Window.partitionBy("piece", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return _filled_in(pieces.withColumn(name, within), group, name, most.select("piece", group, earlier.alias("from_other_piece")))
