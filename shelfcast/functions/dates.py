"""Date parsing and calendar arithmetic that do not depend on the session's time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schema import HORIZON_DAYS, HOURS_PER_DAY

_DATE_PATTERN = "((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_SECONDS_PER_HOUR = 3600


def parse_date(text: Column | str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. Return null for any other input."""
    return F.regexp_extract(text, rf"\A{_DATE_PATTERN}\z", 1).try_cast("date")


def parse_feed_date(text: Column | str) -> Column:
    """Parse a date like :func:`parse_date`, ignoring surrounding spaces and a time that follows a space or ``T``."""
    return F.regexp_extract(
        text, rf"\A *{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})? *\z", 1
    ).try_cast("date")


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal, or a typed null for ``None`` (such as the max date of an empty table)."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "date(NULL)")


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Return day-of-week (Monday is 0), weekend flag and month columns."""
    weekday = F.weekday(date_col)
    return {
        "dayofweek": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
        "month": F.month(date_col),
    }


def horizon_dates(origin: Column, days: int = HORIZON_DAYS) -> Column:
    """Return an array of the ``days`` dates after ``origin``."""
    return F.sequence(F.date_add(origin, 1), F.date_add(origin, days))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return F.timestamp_seconds(hour * _SECONDS_PER_HOUR)


def epoch_hour_to_date(hour: Column) -> Column:
    """Return the UTC date of an :func:`epoch_hour`."""
    return F.date_from_unix_date(F.floor(hour / HOURS_PER_DAY).cast("int"))


def day_start(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return hour_start(F.unix_date(date_col).cast("bigint") * HOURS_PER_DAY)
