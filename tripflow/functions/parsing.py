"""Text-to-value parsing as Spark column expressions.

Every parser is a built-in expression (regular expressions, ``try_cast``,
``try_make_timestamp_ntz``), so parsing runs inside whole-stage code generation
and never in Python. Two families exist:

* strict parsers return NULL for an empty field and a *bad* flag for text that
  does not parse, so the caller can fail the job or quarantine the line;
* lenient parsers never fail and coerce bad text to a default.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, digits, leading zeros allowed, no spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Decimal text as a lenient reader accepts it: exponents and nan/inf words too.
FLOAT_TEXT = r"(?i)^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
# US 12-hour wall-clock time, e.g. 01/09/2019 03:51:49 PM; 1- or 2-digit
# month, day and hour; AM/PM in any letter case.
US_TIME_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])$"
# ISO date and time with a space, e.g. 2019-01-24 18:53:10.
ISO_SPACE_TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

_WHITESPACE_EDGES = r"^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(c, _WHITESPACE_EDGES, "")


def integer_or_null(c: Column, type_name: str = "bigint") -> Column:
    """The integer ``c`` spells, or NULL if it is not integer text or overflows."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def is_integer_text(c: Column, type_name: str = "bigint") -> Column:
    """True when ``c`` is integer text that fits ``type_name``; never NULL."""
    return F.coalesce(integer_or_null(c, type_name).isNotNull(), F.lit(False))


def _parts(c: Column, separators: str) -> tuple[Column, Callable[[int], Column]]:
    """Split time text at its separators; return the parts and an int getter.

    One split replaces a regular-expression extraction per component. The
    shape check (``rlike``) still decides validity, so the split only runs
    on text already known to have the expected layout.
    """
    parts = F.split(c, separators, -1)
    return parts, lambda i: F.get(parts, i).try_cast("int")


def _us_time(c: Column) -> Column:
    parts, n = _parts(c, "[/: ]")
    hour12 = n(3)
    is_pm = F.lower(F.get(parts, 6)) == "pm"
    hour = (hour12 % 12) + F.when(is_pm, 12).otherwise(0)
    valid = (F.size(parts) == 7) & c.rlike(US_TIME_TEXT) & hour12.between(1, 12) & (n(5) < 60)
    return F.when(valid, F.try_make_timestamp_ntz(n(2), n(0), n(1), hour, n(4), n(5)))


def _iso_space_time(c: Column) -> Column:
    parts, n = _parts(c, "[- :]")
    valid = (F.size(parts) == 6) & c.rlike(ISO_SPACE_TIME_TEXT) & (n(3) < 24) & (n(5) < 60)
    return F.when(valid, F.try_make_timestamp_ntz(n(0), n(1), n(2), n(3), n(4), n(5)))


def us_timestamp(c: Column) -> Column:
    """Parse US 12-hour text to TIMESTAMP_NTZ; anything else, bad dates included, is NULL."""
    return _us_time(c)


def us_or_iso_timestamp(c: Column) -> Column:
    """Parse US 12-hour or ``YYYY-MM-DD HH:MM:SS`` text; NULL when neither fits."""
    return F.coalesce(_us_time(c), _iso_space_time(c))


# ---------------------------------------------------------------- lenient

def lenient_int(c: Column) -> Column:
    """Trimmed signed digits give their INT value; anything else gives 0."""
    t = strip_whitespace(c)
    return F.coalesce(integer_or_null(t, "int"), F.lit(0))


def lenient_double(c: Column) -> Column:
    """Decimal text (exponents, nan, inf) gives its DOUBLE value; anything else 0.0."""
    t = strip_whitespace(c)
    return F.coalesce(F.when(t.rlike(FLOAT_TEXT), t.try_cast("double")), F.lit(0.0))


def lenient_flag(c: Column) -> Column:
    """True only for exactly ``Y``; never NULL."""
    return F.coalesce(c == F.lit("Y"), F.lit(False))


# ----------------------------------------------------------------- strict

def is_empty_field(c: Column) -> Column:
    """True for an empty or missing field, which a strict load reads as NULL."""
    return F.coalesce(c == F.lit(""), F.lit(True))


def strict_value(c: Column, kind: str, type_name: str | None = None) -> tuple[Column, Column]:
    """Parse one strict field; return ``(value, bad)``.

    An empty field is NULL and not bad. ``kind`` is one of ``int``, ``double``,
    ``decimal``, ``timestamp`` or ``char`` (one character).
    """
    empty = is_empty_field(c)
    if kind == "int":
        value = integer_or_null(c, "int")
    elif kind == "double":
        value = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    elif kind == "decimal":
        value = F.when(c.rlike(DECIMAL_TEXT), c.try_cast(type_name or "decimal(12,2)"))
    elif kind == "timestamp":
        value = us_or_iso_timestamp(c)
    elif kind == "char":
        value = F.when(F.length(c) == 1, c)
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    value = F.when(~empty, value)
    bad = ~empty & value.isNull()
    return value, bad
