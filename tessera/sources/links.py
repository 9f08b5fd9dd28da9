"""Link sources: page-link text lines and the typed document-link table.

A link line is ``<page url> <linked page url> [ignored tokens]`` separated by
any run of white space. Lines with fewer than two tokens are set aside.
URLs compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import split_whitespace, trim_space, with_computed_once


def classify_link_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line with ``src``, ``dst`` and ``reason`` (NULL for an edge)."""
    staged = with_computed_once(lines.select(F.col(line).alias("line")),
                                _tok=split_whitespace(trim_space("line")))
    tokens = F.col("_tok")
    blank = trim_space("line") == ""
    return staged.select(
        "line",
        F.when(~blank, tokens[0]).alias("src"),
        F.get(tokens, 1).alias("dst"),
        F.when(blank, F.lit("blank")).when(F.size(tokens) < 2, F.lit("single_token")).alias("reason"))


def link_line_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """``src, dst`` per line that has two tokens; repeats stay repeated."""
    return classify_link_lines(lines, line).where(F.col("reason").isNull()).select("src", "dst")


def link_line_quarantine(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are not edges, with their reason."""
    return classify_link_lines(lines, line).where(F.col("reason").isNotNull()).select("line", "reason")


def doc_link_pairs(doc_links: DataFrame) -> DataFrame:
    """``src, dst`` of document links whose target still exists; repeats stay repeated."""
    return (doc_links.where(F.col("dst_doc").isNotNull())
            .select(F.col("src_doc").alias("src"), F.col("dst_doc").alias("dst")))
