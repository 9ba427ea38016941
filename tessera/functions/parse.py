"""Column expressions that turn delivered text into typed values.

Every parser returns NULL where the text does not parse instead of raising,
so one malformed value never fails a load.  All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates: a 1-2 digit day and month and a four-digit year.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_DATE_FORMAT = "d/M/yyyy"

# Integer text: optional sign and digits, then an optional fraction that is dropped.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+([.][0-9]*)?\z"

# Plain decimal text: optional sign, digits with an optional fraction, no exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text: Column | str) -> Column:
    """DATE from ``d/M/yyyy`` text; NULL for any other shape or an impossible day."""
    text = _col(text)
    parsed = F.try_to_timestamp(text, F.lit(DAY_FIRST_DATE_FORMAT)).cast("date")
    return F.when(text.rlike(DAY_FIRST_DATE_PATTERN), parsed)


def date_in_format(text: Column | str, date_format: str) -> Column:
    """DATE from text in a format of numbers such as ``yyyy-MM-dd``, each with exactly as many digits as letters."""
    text = _col(text)
    shape = re.sub("[A-Za-z]+", lambda letters: f"[0-9]{{{len(letters[0])}}}", re.escape(date_format))
    return F.when(text.rlike(rf"^{shape}\z"), F.try_to_timestamp(text, F.lit(date_format)).cast("date"))


def utc_midnight(day: Column | str) -> Column:
    """TIMESTAMP at midnight UTC of a DATE, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar DATE of a TIMESTAMP, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def day_first_timestamp(text: Column | str) -> Column:
    """Midnight-UTC TIMESTAMP from ``d/M/yyyy`` text, NULL where it does not parse."""
    return utc_midnight(day_first_date(text))


def integer_text(text: Column | str) -> Column:
    """INT from trimmed integer text; a fraction is truncated, overflow gives NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(INTEGER_TEXT_PATTERN), F.substring_index(trimmed, ".", 1).try_cast("int"))


def decimal_text(text: Column | str, precision: int, scale: int) -> Column:
    """DECIMAL(precision, scale) from trimmed plain decimal text.

    Rounds half away from zero; separators, currency signs, parentheses,
    exponents, empty text or too many digits give NULL.
    """
    trimmed = F.trim(_col(text))
    return F.when(
        trimmed.rlike(DECIMAL_TEXT_PATTERN),
        trimmed.try_cast(f"decimal({precision},{scale})"),
    )
