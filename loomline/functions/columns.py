"""Column expressions shared by the reports and analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a hashed key.
NULL_TOKEN = "_null_"


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole elapsed minutes from ``start`` to ``end``, toward zero (negative when reversed)."""
    return F.timestamp_diff("MINUTE", start, end)


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole elapsed seconds from ``start`` to ``end``, toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def clock_minutes(start: Column, end: Column) -> Column:
    """Minutes between two instants after truncating both to the minute (10:00:50 to 10:02:10 is 2)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


def code_part(code: Column, index: int, sep: str = "-") -> Column:
    """Zero-based part ``index`` of ``code`` split on ``sep``; '' when absent or NULL."""
    return F.coalesce(F.get(F.split(code, sep), F.lit(index)), F.lit(""))


def clock(ts: Column) -> Column:
    """24-hour ``HH:mm`` text of a UTC instant."""
    return F.date_format(ts, "HH:mm")


def clock_range(start: Column, end: Column) -> Column:
    """``'HH:mm - HH:mm'``; the end part is '' when ``end`` is NULL, the whole is NULL when ``start`` is."""
    return F.concat(clock(start), F.lit(" - "), F.coalesce(clock(end), F.lit("")))


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before ``day`` (weeks start on Sunday)."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)


def hashed_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts written as ``_null_``."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_TOKEN)) for p in parts]))
