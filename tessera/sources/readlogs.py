"""Reading-log lines: ``<user_id>\\t<doc_id>\\t<epoch_ms>\\t<client>`` to read events.

Lines are trimmed (which drops a trailing carriage return) and split on runs
of white space, so tab- and space-separated lines parse alike. A valid line
has exactly four tokens: a 16-hex-digit user id (any case, reported in lower
case), a 16-hex-digit document id (reported in upper case), a base-10 epoch
in milliseconds, and one of the known clients. Event days are UTC dates,
computed from the epoch alone so the session time zone does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import split_whitespace, trim_space, with_computed_once

CLIENTS = ("android", "iphone", "web", "ipad")
HEX16 = r"^[0-9A-Fa-f]{16}$"
INTEGER = r"^[0-9]+$"
# Epochs outside years 1-9999 cannot be timestamps.
MIN_MS, MAX_MS = -62135596800000, 253402300799999
MS_PER_DAY = 86400000


def folder_date(day: Column | str = "day") -> Column:
    """A ``yyyyMMdd`` folder name as a DATE (NULL when it is not one)."""
    d = F.col(day) if isinstance(day, str) else day
    return F.when(d.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(d, F.lit("yyyyMMdd")).cast("date"))


def classify_lines(logs: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL for a valid event).

    The token array is computed once in its own projection; every field and
    rule below reads that column instead of splitting the line again.
    """
    trimmed = trim_space("line")
    staged = with_computed_once(logs.select("day", "line"), _blank=trimmed == "",
                                _tok=split_whitespace(trimmed))
    tokens = F.col("_tok")
    t0, t1, t2, t3 = (F.get(tokens, i) for i in range(4))
    ms = F.col("_ms")
    staged = staged.select("day", "line", "_blank", "_tok",
                           F.when(t2.rlike(INTEGER), t2.try_cast("bigint")).alias("_ms"))
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(F.size(tokens) != 4, F.lit("token_count"))
              .when(~t0.rlike(HEX16), F.lit("bad_user_id"))
              .when(~t1.rlike(HEX16), F.lit("bad_doc_id"))
              .when(ms.isNull() | (ms < MIN_MS) | (ms > MAX_MS), F.lit("bad_time"))
              .when(~t3.isin(*CLIENTS), F.lit("bad_client")))
    staged = staged.select("day", "line", "_tok", "_ms", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        "day", "line",
        F.when(valid, F.lower(t0)).alias("user_id"),
        F.when(valid, F.upper(t1)).alias("doc_id"),
        F.when(valid, F.timestamp_millis(ms)).alias("event_time"),
        F.when(valid, F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))).alias("event_day"),
        F.when(valid, t3).alias("client"),
        folder_date("day").alias("folder_day"),
        "reason")


def read_events(logs: DataFrame) -> DataFrame:
    """Valid lines as ``user_id, doc_id, event_time, event_day, client, folder_day``."""
    return (classify_lines(logs).where(F.col("reason").isNull())
            .select("user_id", "doc_id", "event_time", "event_day", "client", "folder_day"))


def line_quarantine(logs: DataFrame) -> DataFrame:
    """Invalid lines with their folder day and reason."""
    return classify_lines(logs).where(F.col("reason").isNotNull()).select("day", "line", "reason")
