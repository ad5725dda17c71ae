"""Timestamp expressions: RFC 3339 text, UTC days and fixed windows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# date T time, optional fraction of 1-9 digits, Z or a numeric offset.
_RFC3339 = (r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?"
            r"([Zz]|[+-]\d{2}:\d{2})$")


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text to a timestamp, fraction truncated to microseconds.

    Null for anything that is not such a timestamp (including impossible
    dates). Spark timestamps hold microseconds, so digits 7-9 are cut, not
    rounded.
    """
    ok = text.rlike(_RFC3339)
    date = F.regexp_extract(text, _RFC3339, 1)
    clock = F.regexp_extract(text, _RFC3339, 2)
    frac = F.substring(F.rpad(F.regexp_extract(text, _RFC3339, 4), 6, "0"), 1, 6)
    zone = F.regexp_extract(text, _RFC3339, 5)
    zone = F.when(F.upper(zone) == "Z", F.lit("+00:00")).otherwise(zone)
    stamp = F.concat(date, F.lit(" "), clock, F.lit("."), frac, zone)
    return F.when(ok, F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp (the jobs pin the session zone to UTC)."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def window_seconds(minutes: float) -> int:
    """Window length of ``minutes`` in whole seconds, truncated.

    0.1 gives 6 s and 0.025 gives 1 s; anything under one second is refused.
    """
    seconds = int(math.floor(minutes * 60 + 1e-9))
    if seconds < 1:
        raise ValueError(f"window of {minutes} minutes is shorter than one second")
    return seconds


def fixed_window(ts: Column, seconds: int) -> tuple[Column, Column]:
    """Epoch-aligned ``[start, end)`` window of ``seconds`` holding ``ts``."""
    span = F.lit(seconds * 1_000_000).cast("long")
    micros = F.unix_micros(ts)
    start_us = micros - F.pmod(micros, span)  # integer arithmetic, exact at edges
    return F.timestamp_micros(start_us), F.timestamp_micros(start_us + span)
