"""Date and time expressions.

All arithmetic is done on integer microseconds and divided last, so results
keep sub-second precision and sums do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
# yyyy-MM-dd HH:mm:ss with a blank or 'T' between date and time and an
# optional fraction of one to six digits.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date_prefix(c: Column | str) -> Column:
    """The date written before the first ``T`` of an ISO text; time and zone are ignored.

    Only ``yyyy-MM-dd`` is accepted: empty text, day/month/year text and
    impossible dates (month 13) give NULL instead of an error.
    """
    head = F.substring_index(_col(c), "T", 1)
    return F.when(head.rlike(ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (blank or ``T``).

    Anything else, impossible clock values included, gives NULL.
    """
    col = _col(c)
    return F.when(col.rlike(ISO_TIMESTAMP), col.try_cast("timestamp_ntz"))


def as_timestamp_literal(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal for an ``as_of`` argument."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def as_date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        return F.lit(value).cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def wall_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, read as wall-clock time.

    Built from the date, hour, minute and (fractional) second fields, which
    for a zone-less value never pass through the session time zone. Built-in
    timestamp differences do, and are off by an hour around daylight-saving
    changes in zones that have them.
    """
    col = _col(c)
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), col)
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(col).cast("bigint") * F.lit(MICROS_PER_HOUR)
        + F.minute(col).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in wall-clock microseconds (negative when end is earlier); NULL if either is NULL."""
    return wall_micros(end) - wall_micros(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` at microsecond precision."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def calendar_year_age(birth_date: Column | str, as_of: Column) -> Column:
    """Calendar-year age: year of ``as_of`` minus birth year; month and day are ignored."""
    return (F.year(as_of) - F.year(_col(birth_date))).cast("bigint")


def age_in_days(birth_date: Column | str, as_of: Column) -> Column:
    """Fractional days from midnight of ``birth_date`` to the timestamp ``as_of``."""
    start = _col(birth_date).cast("timestamp_ntz")
    return micros_between(start, as_of) / F.lit(float(MICROS_PER_DAY))


def date_span_days(lo: Column | str, hi: Column | str) -> Column:
    """Whole days from ``lo`` to ``hi`` as a number (plain ``-`` would give an interval)."""
    return F.datediff(_col(hi), _col(lo)).cast("bigint")
