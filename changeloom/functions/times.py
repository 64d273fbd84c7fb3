"""Timestamps as text in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with a fraction of a second when there is one (no trailing zeros)."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return (F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)).cast("string")


def rfc3339(ts: Column) -> Column:
    """RFC 3339 text in UTC with microseconds."""
    text = utc_text(ts)
    micros = F.lpad(F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), micros, F.lit("Z"))


def utc_day(ts: Column) -> Column:
    """The UTC date as ``yyyy.MM.dd``."""
    return F.replace(F.substring(utc_text(ts), 1, 10), F.lit("-"), F.lit("."))
