"""Column expressions shared by the parsers and operators.

Everything here builds Catalyst expressions, so the work stays in the JVM and
inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as the exports write it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent. NaN, inf, null
# and '-' do not match, so they are rejected before any cast.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

TAB = "\t"


def strip_trailing(col: Column | str, chars: str = TAB) -> Column:
    """Drop a run of trailing ``chars`` (tabs by default), as Java's split does."""
    return F.regexp_replace(_c(col), f"[{chars}]+$", "")


# White space as regular expressions' \s knows it: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def trim_space(col: Column | str) -> Column:
    """Trim white space, including tabs and carriage returns, from both ends.

    A character-set trim is linear in the line length, unlike an anchored
    regular expression, which backtracks on long runs of spaces.
    """
    return F.btrim(_c(col), F.lit(WHITESPACE))


def split_keep_empty(col: Column | str, sep: str = TAB) -> Column:
    """Split on a literal separator, keeping empty fields (limit -1)."""
    return F.split(_c(col), sep, -1)


def split_whitespace(trimmed: Column | str) -> Column:
    """Split an already trimmed string on runs of white space."""
    return F.split(_c(trimmed), r"\s+", -1)


def decimal_or_null(text: Column | str) -> Column:
    """Read a decimal number; NULL when the text is not one or is not finite."""
    t = _c(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def key_number(id_col: Column | str, seed: int) -> Column:
    """The first 8 hex digits of the MD5 of ``'<seed>:<id>'``, as an unsigned integer.

    It depends only on the id, never on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_key_hash(id_col: Column | str, seed: int) -> Column:
    """:func:`key_number` as a uniform number in [0, 1)."""
    return key_number(id_col, seed) / F.lit(4294967296.0)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Add columns as a balanced tree, keeping expression depth logarithmic."""
    terms = list(terms)
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        nxt = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            nxt.append(terms[-1])
        terms = nxt
    return terms[0]


def dense_dot(features: Column | str, weights: Sequence[float]) -> Column:
    """Dot product of an ``array<double>`` column with a constant weight vector."""
    x = _c(features)
    return balanced_sum([x[i] * F.lit(float(w)) for i, w in enumerate(weights) if w != 0.0])


def sparse_dot(indices: Column | str, values: Column | str, weights: Sequence[float]) -> Column:
    """Dot product of a sparse vector (0-based ``indices``, ``values``) with constant weights."""
    w_arr = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(
        F.zip_with(_c(indices), _c(values), lambda i, v: v * F.element_at(w_arr, i + 1)),
        F.lit(0.0), lambda acc, v: acc + v)


def standardize(features: Column | str, mean: Sequence[float], std: Sequence[float]) -> Column:
    """Element i becomes ``(x_i - mean_i) / std_i``, or 0.0 when ``std_i`` is 0.0."""
    x = _c(features)
    return F.array(*[F.lit(0.0) if float(s) == 0.0 else (x[i] - F.lit(float(m))) / F.lit(float(s))
                     for i, (m, s) in enumerate(zip(mean, std))])


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions Spark evaluates exactly once per row.

    The expressions are produced by a one-element generator, so filters and
    projections that use them many times read the generated columns instead
    of the optimizer inlining (and re-running) an expensive expression such
    as a regular-expression split at every use.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
