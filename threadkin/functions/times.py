"""Helpers for comment timestamps, months and arrival slots, all independent of the session time zone."""

import calendar
import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadkin.functions.columns import as_column

SLOT_SECONDS = 10
DAY_SECONDS = 86_400

_EPOCH_PATTERN = r"\A[0-9]{1,10}\z"
_MONTHLY_FILE_PATTERN = r"RC_([0-9]{4}-[0-9]{2})\z"


def parse_epoch_seconds(text: Column | str) -> Column:
    """Parse a string of one to ten digits as epoch seconds. Return null for anything else."""
    return F.when(
        as_column(text).rlike(_EPOCH_PATTERN), as_column(text).try_cast("bigint")
    )


def epoch_millis(seconds: Column | str) -> Column:
    return as_column(seconds) * 1000


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def to_slot_start(timestamp: Column | str) -> Column:
    """Return the start of the timestamp's ten-second slot, in epoch seconds."""
    return floor_to(F.unix_seconds(timestamp), SLOT_SECONDS)


def to_epoch_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to whole UTC days since 1970-01-01."""
    return (floor_to(seconds, DAY_SECONDS) / DAY_SECONDS).cast("bigint")


def month_from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to the UTC month, formatted as ``YYYY_MM``."""
    return F.date_format(
        F.date_from_unix_date(to_epoch_day(seconds).cast("int")), "yyyy_MM"
    )


def month_from_path(path: Column | str) -> Column:
    """Extract ``YYYY_MM`` from a path ending in ``RC_YYYY-MM``. Return null for marker files and other paths."""
    return F.translate(
        F.substring(F.regexp_substr(path, F.lit(_MONTHLY_FILE_PATTERN)), -7, 7),
        "-",
        "_",
    )


def month_number(year_month: Column | str) -> Column:
    """Convert ``YYYY_MM`` to an index in which consecutive months differ by one."""
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(
        year_month, 6, 2
    ).cast("int")


def checked_month(text: str) -> str:
    """Validate the ``YYYY_MM`` format. Months are compared as strings, so ``2015_9`` would sort incorrectly."""
    if not re.fullmatch(r"[0-9]{4}_(0[1-9]|1[0-2])", text):
        raise ValueError(f"expected a month as YYYY_MM, got {text!r}")
    return text


def trailing_month_bounds(as_of: datetime) -> tuple[int, int]:
    """Return epoch seconds for one calendar month before ``as_of`` and for ``as_of``. Naive datetimes are UTC."""
    end = (
        as_of.astimezone(timezone.utc)
        if as_of.tzinfo
        else as_of.replace(tzinfo=timezone.utc)
    )
    year, month = (end.year, end.month - 1) if end.month > 1 else (end.year - 1, 12)
    start = end.replace(
        year=year, month=month, day=min(end.day, calendar.monthrange(year, month)[1])
    )
    return int(start.timestamp()), int(end.timestamp())
