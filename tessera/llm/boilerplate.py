"""Remove lines that many sites share: licence notes, menus, footers.

A HyperLogLog sketch per line counts the distinct sites that carry it; sketches
merge while the table is aggregated, so a line that a third of all documents
share costs no more than any other. Lines whose estimate is near the threshold
get an exact count, so the estimate's error never decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import read_documents, spare_name, whole_text, with_text

#: A line is boilerplate if so many sites or more have it.
MIN_SITES = 10
#: Relative standard deviation of the sketches, and the deviations within which a line is counted exactly.
DEVIATION, MARGIN = 0.1, 5


def trimmed(line: Column) -> Column:
    """A line without blanks at either end: spaces, tabs and the carriage return of a CRLF line end."""
    return F.trim(line, F.lit(" \t\r"))


def line_key(line: Column) -> Column:
    """What makes two lines equal: their characters without blanks at either end."""
    return F.xxhash64(trimmed(line))


def text_lines(text: Column) -> Column:
    return F.split(text, "\n")


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys (``line``) of the lines that ``min_sites`` or more distinct values of ``site`` have."""
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", DEVIATION).alias("sites"))
    low, high = min_sites * (1 - MARGIN * DEVIATION), min_sites * (1 + MARGIN * DEVIATION)
    near = spread.where(F.col("sites").between(low, high)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    return spread.where(F.col("sites") > high).select("line").union(exact)


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text",
                        site: str = "source") -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more sites share.

    Rows and columns stay, repeated rows too; ``n_chars`` follows the new text. A null
    text stays null, and a null site is a site of its own. Blank lines are never
    boilerplate. A document of nothing but boilerplate keeps an empty text.
    """
    owner, drop = spare_name(docs, "line_owner"), spare_name(docs, "lines_to_drop")
    keyed = docs.withColumn(owner, F.xxhash64(text))
    lines = keyed.select(F.col(owner).alias("owner"), F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"),
                         F.explode(text_lines(whole_text(text))).alias("line")).where(trimmed(F.col("line")) != "")
    lines = lines.withColumn("line", line_key(F.col("line")))
    found = shared_lines(lines.select("line", "site"), min_sites)
    drops = (lines.select("owner", "line").join(found, "line").groupBy("owner")
             .agg(F.collect_set("line").alias(drop)).withColumnRenamed("owner", owner))
    kept = F.array_join(F.filter(text_lines(F.col(text)),
                                 lambda x: ~F.array_contains(F.col(drop), line_key(x)) | (trimmed(x) == "")), "\n")
    joined = keyed.join(drops, owner, "left")
    new = F.when(F.col(drop).isNull(), F.col(text)).otherwise(kept)
    return with_text(joined, text, new).select(*(F.col(f"`{c}`") for c in docs.columns))


def clean_documents(spark: SparkSession, data_dir: str, min_sites: int = MIN_SITES) -> DataFrame:
    """Every document without the lines that ``min_sites`` or more sources share."""
    return remove_shared_lines(read_documents(spark, data_dir), min_sites)
