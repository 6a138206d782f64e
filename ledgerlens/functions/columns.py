"""Column expressions shared by the ledger jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions import patterns as P

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
TOLERANCE = 1e-6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(c: str | Column) -> Column:
    """Remove white space, carriage returns and byte-order marks at both ends."""
    return F.trim(col(c), F.lit(P.STRIP_CHARS))


def capture(text: str | Column, pattern: str) -> Column:
    """First capture of ``pattern`` in ``text``; null when it does not match."""
    return F.nullif(F.regexp_extract(col(text), pattern, 1), F.lit(""))


def parse_decimal(c: str | Column) -> Column:
    """Read a captured number; anything but a plain signed decimal becomes null."""
    c = col(c)
    return F.when(c.rlike(P.DECIMAL), c.try_cast("double"))


def parse_instant(c: str | Column) -> Column:
    """Read an ISO-8601 UTC instant; malformed or impossible times become null."""
    c = col(c)
    # Times given to the minute get their seconds, so both forms parse alike.
    full = F.when(c.rlike(r"T[0-9]{2}:[0-9]{2}Z$"), F.regexp_replace(c, "Z$", ":00Z")).otherwise(c)
    return F.when(c.rlike(P.ISO_INSTANT), full.try_cast("timestamp"))


def nan_to_null(c: str | Column) -> Column:
    """NaN is treated as a missing value everywhere in the audit."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_true(c: Column) -> Column:
    """Two-valued flag: an unknown outcome counts as false."""
    return F.coalesce(c, F.lit(False))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month holding an instant."""
    return F.trunc(utc_day(ts), "month")


def zoneless_utc(ts: str | Column) -> Column:
    """The same instant as a zoneless UTC wall-clock time, for reports."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def from_zoneless_utc(ts: str | Column) -> Column:
    """A zoneless UTC wall-clock time as an instant again."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col(ts)))


def asc_last(*names: str) -> list[Column]:
    """Ascending sort keys with nulls last."""
    return [F.col(n).asc_nulls_last() for n in names]


def nulls_last_key(*names: str) -> list[Column]:
    """Struct fields that order like ``asc_last`` when compared as a struct."""
    out: list[Column] = []
    for n in names:
        out += [F.col(n).isNull().alias(f"{n}_missing"), F.col(n).alias(n)]
    return out
