"""Parsers and small scalar helpers for the raw lake and registry columns.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation; none of them raises on bad text.  Each parser
returns null for text it cannot read, and the cleaning step turns that null
into a quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss', an optional fraction of 1 to 9 digits, then an
# offset written +HH:MM, -HH:MM, +HHMM or -HHMM.
TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$"

# A plain decimal number, after the decimal comma became a point.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Registry text for an unknown coordinate.
UNKNOWN = "???"

INT32_MAX = 2147483647


def parse_utc_timestamp(text: Column) -> Column:
    """Parse offset timestamp text to a UTC instant truncated to microseconds.

    Text that does not follow :data:`TIMESTAMP_TEXT` or names no real instant
    (a 30 February, hour 25, offset +25:00) gives null.  The text is first
    rewritten to the canonical 'yyyy-MM-dd HH:mm:ss.SSSSSS+HH:MM' form: the
    fraction is padded with zeros and cut after six digits.
    """
    padded = F.regexp_replace(text, TIMESTAMP_TEXT, "$1.$2000000$3:$4")
    canonical = F.regexp_replace(padded, r"^(.{19}\.\d{6})\d*", "$1")
    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")),
    )


def timestamp_is_valid(text: Column, parsed: Column) -> Column:
    """True when the text is null or parsed to an instant."""
    return text.isNull() | parsed.isNotNull()


def decimal_comma_text(text: Column) -> Column:
    """The text with its first comma turned into a point."""
    return F.regexp_replace(text, r"^([^,]*),", "$1.")


def parse_decimal_comma(text: Column, unknown: str = UNKNOWN) -> Column:
    """Parse a decimal-comma number; null for null, the unknown marker or bad text."""
    dotted = decimal_comma_text(text)
    return F.when(
        text.isNotNull() & (text != F.lit(unknown)) & dotted.rlike(DECIMAL_TEXT),
        dotted.cast("double"),
    )


def decimal_comma_is_valid(text: Column, unknown: str = UNKNOWN) -> Column:
    """True when the text is null, the unknown marker, or a decimal number."""
    return text.isNull() | (text == F.lit(unknown)) | decimal_comma_text(text).rlike(DECIMAL_TEXT)


def parse_yyyymmdd(value: Column) -> Column:
    """Parse an integer written yyyyMMdd to a date; null when it is no real date."""
    text = value.cast("string")
    return F.when(
        text.rlike(r"^\d{8}$"),
        F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))),
    )


def yyyymmdd_is_valid(value: Column) -> Column:
    return value.isNull() | parse_yyyymmdd(value).isNotNull()


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def split_place(place: Column) -> tuple[Column, Column]:
    """Split 'locality, city' at the first comma into (locality, city).

    With a comma both parts are stripped.  Without one the locality is null
    and the city is the place exactly as given.
    """
    has_comma = place.contains(",")
    locality = F.when(has_comma, strip(F.substring_index(place, ",", 1)))
    city = F.when(has_comma, strip(F.regexp_extract(place, r"(?s)^[^,]*,(.*)$", 1))).otherwise(place)
    return locality, city


def size_needed(npts: Column, factor: int = 32) -> Column:
    """Object size as a 64-bit number: samples times the bytes per sample."""
    return npts.cast("bigint") * F.lit(factor).cast("bigint")


def fits_int32(value: Column) -> Column:
    return value.isNull() | (value <= F.lit(INT32_MAX))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone, which is UTC."""
    return F.to_date(ts)
