"""Time helpers: report-day windows, elapsed time and display formats.

All log times are ``timestamp_ntz`` (local server time with no zone). The helpers
here work on the stored wall-clock fields only, so results do not depend on the
session time zone, and daylight-saving gaps in the session zone cannot shift them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# The last instant a day owns: the reports' windows end at 23:59:59 exactly, so a
# time inside the final second (23:59:59.5) belongs to no report day.
LAST_SECOND_OF_DAY = 86_399

# English month abbreviations used in report timestamps ("05 Jan 2024 03:04:05").
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Coerce a date, datetime or ISO text into a ``datetime.date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value).strip()).date()


def report_day(as_of: dt.date | dt.datetime | str) -> dt.date:
    """The report day for a run at ``as_of``: the calendar day before it."""
    return as_date(as_of) - dt.timedelta(days=1)


@dataclass(frozen=True)
class ReportDays:
    """Which rows a report reads and which report_date each row counts for.

    ``per_day`` windows rank every calendar day in [first_day, last_day] on its
    own and keep only rows up to 23:59:59 of their day. Otherwise the whole
    window is one bucket labelled ``last_day`` (the weekly report); then only the
    last day's final second fraction is outside.
    """

    first_day: dt.date
    last_day: dt.date
    per_day: bool = True

    @staticmethod
    def single(day: dt.date | str) -> "ReportDays":
        d = as_date(day)
        return ReportDays(d, d, True)

    @staticmethod
    def for_as_of(as_of: dt.date | dt.datetime | str) -> "ReportDays":
        return ReportDays.single(report_day(as_of))

    @staticmethod
    def daily(first_day: dt.date | str, last_day: dt.date | str) -> "ReportDays":
        return ReportDays(as_date(first_day), as_date(last_day), True)

    @staticmethod
    def trailing(as_of: dt.date | dt.datetime | str, days: int = 7) -> "ReportDays":
        last = report_day(as_of)
        return ReportDays(last - dt.timedelta(days=days - 1), last, False)

    @property
    def lower(self) -> dt.datetime:
        return dt.datetime.combine(self.first_day, dt.time(0, 0, 0))

    @property
    def upper(self) -> dt.datetime:
        return dt.datetime.combine(self.last_day, dt.time(23, 59, 59))

    @property
    def single_day(self) -> bool:
        return self.first_day == self.last_day


def ntz_literal(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight as a decimal, fraction included (e.g. 86399.5)."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def inside_day_seconds(ts: Column) -> Column:
    """True unless ``ts`` falls after 23:59:59 of its own day."""
    return seconds_of_day(ts) <= F.lit(LAST_SECOND_OF_DAY)


def select_report_days(df: DataFrame, ts_col: str, days: ReportDays) -> DataFrame:
    """Keep the rows of ``df`` inside ``days`` and add their ``report_date``.

    The outer bounds are literal, so they reach the Parquet scan as pushed
    filters (and prune date partitions when the table is partitioned).
    """
    ts = F.col(ts_col)
    kept = df.where(ts.between(ntz_literal(days.lower), ntz_literal(days.upper)))
    if "report_date" in df.columns:
        # An ingested table is partitioned by the event's calendar date: this
        # bound prunes whole partitions before any file is opened.
        kept = kept.where(F.col("report_date").between(F.lit(days.first_day), F.lit(days.last_day)))
    if days.per_day:
        if not days.single_day:
            kept = kept.where(inside_day_seconds(ts))
        return kept.withColumn("report_date", F.to_date(ts))
    return kept.withColumn("report_date", F.lit(days.last_day))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    day_index = F.datediff(F.to_date(ts), F.lit(_EPOCH)).cast("long")
    return day_index * MICROS_PER_DAY + (seconds_of_day(ts) * MICROS_PER_SECOND).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """The ``timestamp_ntz`` that is ``micros`` after 1970-01-01 00:00:00."""
    seconds = (micros.cast("decimal(38,6)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds
    )


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return epoch_micros(end) - epoch_micros(start)


def truncating_div(value: Column, divisor: int) -> Column:
    """Integer quotient truncated toward zero (like SQL DIV), as ``long``."""
    return (value.cast("decimal(38,0)") / F.lit(divisor)).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero.

    Negative when the end precedes the start; NULL when either is NULL.
    """
    return truncating_div(micros_between(start, end), MICROS_PER_SECOND)


def elapsed_millis(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    return truncating_div(micros_between(start, end), 1000)


def millis_to_rounded_seconds(ms: Column) -> Column:
    """Milliseconds to whole seconds, halves rounded away from zero (2.5 -> 3)."""
    return F.round(ms.cast("decimal(20,0)") / F.lit(1000), 0).cast("long")


def micros_to_seconds(us: Column) -> Column:
    """Microseconds to whole seconds, truncated toward zero."""
    return truncating_div(us, MICROS_PER_SECOND)


def halved_count(n: Column) -> Column:
    """Half a count, rounded half up: 1 -> 1, 2 -> 1, 3 -> 2."""
    return F.round(n.cast("decimal(20,0)") / F.lit(2), 0).cast("long")


def format_timestamp(ts: Column) -> Column:
    """Render a timestamp as ``dd MMM yyyy HH:mm:ss`` with English months."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    text = F.format_string(
        "%02d %s %04d %02d:%02d:%02d",
        F.dayofmonth(ts),
        F.element_at(months, F.month(ts)),
        F.year(ts),
        F.hour(ts),
        F.minute(ts),
        F.second(ts),
    )
    return F.when(ts.isNotNull(), text)
