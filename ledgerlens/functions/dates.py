"""Date expressions: month buckets, calendar shifts and display labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: str | dt.datetime | dt.date) -> Column:
    """A time-zone-free timestamp constant, comparable with ``timestamp_ntz`` columns.

    The value is cast from text, so the session time zone never shifts it and
    the comparison folds into a constant that Parquet can use to skip data.
    """
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def month_bucket(c: Column | str) -> Column:
    """The first day of the month of a date or timestamp, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def shift_months(c: Column | str, months: int) -> Column:
    """Calendar-month arithmetic on a date (negative ``months`` go back)."""
    return F.add_months(F.col(c) if isinstance(c, str) else c, months)


def period_label(c: Column | str, short: bool = False) -> Column:
    """``July 1998`` or, with ``short``, ``Jul 1998``, in English."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "MMM yyyy" if short else "MMMM yyyy")
