"""Lenient text parsers for delivery fields.

Every raw field arrives as text and some of it is junk (``x``, ``n/a``,
``2024-13-45 25:61:00``).  With ANSI mode on, a plain ``cast`` raises on such
text, so each parser here validates the text with a regular expression first
and then uses ``try_cast``.  Dates are cast from validated ``yyyy-MM-dd``
text rather than parsed with a pattern, so a session's legacy time-parser
setting cannot make an invalid date roll over.  All of them are built-in Column
expressions: they stay inside whole-stage code generation and never call
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace and ISO control characters stripped around a severity text.
_EDGE_JUNK = r"^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+\z"
# Severity: optional sign, digits, optional '.' and digits.
_SEVERITY_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal reading: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A date in the first ten characters, followed by nothing, a space or 'T'.
_DATE_PREFIX_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"
# A full timestamp: date, space or 'T', time, optional fraction; or a date alone.
_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# A wall-clock time with a space separator and an optional fraction.
_SPACE_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def parse_severity(col: Column) -> Column:
    """Integer part of a severity text, else NULL.

    ``' 3 '`` gives 3, ``'2.7'`` gives 2, ``'x'`` and ``'unknown'`` give NULL.
    """
    text = F.regexp_replace(col, _EDGE_JUNK, "")
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(_SEVERITY_RE), whole.try_cast("int"))


def parse_decimal(col: Column) -> Column:
    """Double value of a decimal text; ``'NaN'`` gives NaN; junk gives NULL."""
    text = F.trim(col)
    return (
        F.when(text == F.lit("NaN"), F.lit(float("nan")))
        .when(text.rlike(_DECIMAL_RE), text.try_cast("double"))
    )


def parse_event_date(col: Column) -> Column:
    """Calendar date from the first ten characters of a time text, else NULL."""
    return F.when(col.rlike(_DATE_PREFIX_RE), F.substring(col, 1, 10).try_cast("date"))


def leading_date(col: Column) -> Column:
    """Date written in the first ten characters as ``yyyy-MM-dd``, whatever follows; else NULL."""
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), head.try_cast("date"))


def parse_local_timestamp(col: Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd[( |T)HH:mm:ss[.fff]]``, else NULL.

    A date alone means midnight.  The fraction is dropped.
    """
    normalized = F.regexp_replace(F.substring(col, 1, 19), "T", " ")
    return F.when(col.rlike(_TIMESTAMP_RE), normalized.try_cast("timestamp_ntz"))


def parse_wall_clock_seconds_ts(col: Column) -> Column:
    """Whole-second wall-clock time from ``yyyy-MM-dd HH:mm:ss[.fff]`` only.

    ``T``-separated and date-only texts give NULL here, as duration is
    defined only on the space-separated form.
    """
    return F.when(col.rlike(_SPACE_TIMESTAMP_RE), F.substring(col, 1, 19).try_cast("timestamp_ntz"))


def duration_minutes(start: Column, end: Column) -> Column:
    """``(end - start)`` in minutes over whole-second wall-clock times.

    Zone-less timestamps make a daylight-saving change irrelevant; negative
    durations are kept.
    """
    s = parse_wall_clock_seconds_ts(start)
    e = parse_wall_clock_seconds_ts(end)
    return F.timestamp_diff("SECOND", s, e).cast("double") / F.lit(60.0)
