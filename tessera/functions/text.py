"""Column expressions that clean delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from product names: U+00C2 and U+00A0, debris of a
# UTF-8 non-breaking space read as Latin-1.
ENCODING_DEBRIS = "\u00c2\u00a0"

# Phone numbers are kept when they have this many digits, inclusive.
PHONE_MIN_DIGITS = 10
PHONE_MAX_DIGITS = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def column_name(name: str) -> str:
    """Normalised column name: spaces and hyphens become ``_``, then lower case."""
    return name.replace(" ", "_").replace("-", "_").lower()


def column_name_expr(name: Column | str) -> Column:
    """``column_name`` as a Spark expression, for names carried as data."""
    return F.lower(F.translate(_col(name), " -", "__"))


def letters_and_spaces(text: Column | str) -> Column:
    """Keep ASCII letters only, with white-space runs collapsed to one space."""
    kept = F.regexp_replace(F.trim(_col(text)), r"[^A-Za-z\s]", "")
    return F.trim(F.regexp_replace(kept, r"\s+", " "))


def name_part(cleaned: Column, position: int) -> Column:
    """Word ``position`` (1-based) of a cleaned name, ``""`` when it is missing."""
    return F.coalesce(F.split_part(cleaned, F.lit(" "), F.lit(position)), F.lit(""))


def display_name(first: Column, last: Column) -> Column:
    """Two name parts joined and title-cased; NULL when both are empty."""
    return F.nullif(F.initcap(F.trim(F.concat_ws(" ", first, last))), F.lit(""))


def phone_digits(text: Column | str) -> Column:
    """Digits of a phone number when there are 10 to 15 of them, else NULL."""
    digits = F.regexp_replace(_col(text), r"[^0-9]", "")
    return F.when(F.length(digits).between(PHONE_MIN_DIGITS, PHONE_MAX_DIGITS), digits)


def strip_encoding_debris(text: Column | str) -> Column:
    """Delete every U+00C2 and U+00A0; nothing else changes."""
    return F.translate(_col(text), ENCODING_DEBRIS, "")
