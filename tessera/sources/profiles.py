"""Profile records: exported ``key``/``value`` text pairs to labelled feature rows.

A record's key is ``<user_id>\\t<sex>[\\t...]`` and its value is 25 tab-separated
numbers: page views, then the percentage of views per web channel. The label is
one-versus-rest: 1.0 when the sex field is exactly ``male`` (case and spaces
count), else 0.0.

Validation runs in one projection, the first failing rule giving the reason:

``no_label_field``  the key has no tab after trailing tabs are dropped
``empty_value``     the value is empty after trailing tabs are dropped
``bad_number``      a field is empty, not a decimal number, or not finite
``bad_width``       the value has other than 25 fields

With ``mask_first=True`` field 0 (page views) is never read and becomes 0.0,
as the profile training job does; it still counts towards the width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import (
    DECIMAL_PATTERN, decimal_or_null, split_keep_empty, strip_trailing, with_computed_once)

PROFILE_WIDTH = 25
POSITIVE_SEX = "male"

REASONS = ("no_label_field", "empty_value", "bad_number", "bad_width")


def _parsed(records: DataFrame, mask_first: bool, width: int) -> DataFrame:
    """Split key and value once, in their own projection, then apply the rules."""
    value = strip_trailing("value")
    staged = with_computed_once(records, _kf=split_keep_empty(strip_trailing("key")),
                                _empty=value == "", _vf=split_keep_empty(value))
    kf, vf = F.col("_kf"), F.col("_vf")
    checked = F.slice(vf, 2, F.size(vf)) if mask_first else vf
    staged = staged.select("*", F.exists(checked, _bad_field).alias("_bad"))
    has_bad = F.col("_bad")
    value_reason = (F.when(F.col("_empty"), F.lit("empty_value"))
                    .when(has_bad, F.lit("bad_number"))
                    .when(F.size(vf) != width, F.lit("bad_width")))
    reason = F.when(F.size(kf) < 2, F.lit("no_label_field")).otherwise(value_reason)
    return staged.select(
        *records.columns, "_kf", "_vf",
        reason.alias("reason"),
        value_reason.alias("value_reason"),
    )


def _bad_field(f: Column) -> Column:
    """A field that is empty, not a decimal number, or not finite once trimmed."""
    t = F.trim(f)
    return ~t.rlike(DECIMAL_PATTERN) | ~(F.abs(t.try_cast("double")) < F.lit(float("inf")))


def _features(vf: Column, mask_first: bool, width: int) -> Column:
    """The parsed fields (only used for records that passed validation)."""
    if mask_first:
        return F.transform(vf, lambda f, i: F.when(i == 0, F.lit(0.0)).otherwise(decimal_or_null(F.trim(f))))
    return F.transform(vf, lambda f: decimal_or_null(F.trim(f)))


def classify_records(records: DataFrame, mask_first: bool = False,
                     width: int = PROFILE_WIDTH, positive: str = POSITIVE_SEX) -> DataFrame:
    """Every record with its parse: ``id, label, features, width, reason, value_reason``.

    ``reason`` is NULL for valid records. ``value_reason`` judges the value
    alone, so records without a sex field can still be scored; ``features`` is
    NULL exactly when ``value_reason`` is set.
    The record's own columns are kept, so callers can split the result into a
    points table and a quarantine with two filters on one cached parse.
    """
    parsed = _parsed(records, mask_first, width)
    kf, vf = F.col("_kf"), F.col("_vf")
    valid = F.col("value_reason").isNull()
    return parsed.select(
        *[c for c in records.columns],
        kf[0].alias("id"),
        F.when(F.get(kf, 1) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        F.when(valid, _features(vf, mask_first, width)).alias("features"),
        F.size(vf).cast("int").alias("width"),
        F.col("reason"),
        F.col("value_reason"),
    )


def profile_points(records: DataFrame, mask_first: bool = False,
                   width: int = PROFILE_WIDTH) -> DataFrame:
    """Valid records as ``id, label, features, width``; repeats stay repeated."""
    return (classify_records(records, mask_first, width)
            .where(F.col("reason").isNull())
            .select("id", "label", "features", "width"))


def profile_quarantine(records: DataFrame, mask_first: bool = False,
                       width: int = PROFILE_WIDTH) -> DataFrame:
    """Rejected records as ``key, value, reason``, with the first failing rule."""
    return (classify_records(records, mask_first, width)
            .where(F.col("reason").isNotNull())
            .select("key", "value", "reason"))


def sex_field(key: Column | str = "key") -> Column:
    """The key's second tab-separated field as written, NULL when there is none."""
    kf = split_keep_empty(strip_trailing(key))
    return F.when(F.size(kf) >= 2, F.get(kf, 1))


def user_id(key: Column | str = "key") -> Column:
    """The key up to its first tab (the whole key when it has none)."""
    return F.substring_index(F.col(key) if isinstance(key, str) else key, "\t", 1)
