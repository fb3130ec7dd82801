"""Column expressions that read typed values out of raw text.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never raise on dirty input: what does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from trendlake.functions.text import as_col

# An optionally signed run of ASCII decimal digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Date layouts: ISO (yyyy-MM-dd) and the legacy day.month.two-digit-year form.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LEGACY_DATE_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"
# UTC instants: yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 6 digits, then Z.
_UTC_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_long(col) -> Column:
    """Text to a signed 64-bit integer.

    Surrounding spaces are removed; then the text must be an optional sign and
    base-10 digits that fit in 64 bits. Decimals, exponents, inner spaces, empty
    text and words give NULL.
    """
    text = F.trim(as_col(col))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def parse_iso_date(col) -> Column:
    """yyyy-MM-dd with exact digit counts and a real calendar date, else NULL."""
    text = as_col(col)
    return F.when(text.rlike(_ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_legacy_date(col) -> Column:
    """dd.MM.yy meaning the year 2000 + yy, exact digit counts and a real date, else NULL."""
    text = as_col(col)
    iso = F.concat(F.lit("20"), F.substring(text, 7, 2), F.lit("-"),
                   F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    return F.when(text.rlike(_LEGACY_DATE_TEXT), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_trending_date(col, legacy_only: bool = False) -> Column:
    """Chart date: ISO first, then the legacy form. ``legacy_only`` reads only the latter."""
    if legacy_only:
        return parse_legacy_date(col)
    return F.coalesce(parse_iso_date(col), parse_legacy_date(col))


def parse_utc_instant(col) -> Column:
    """yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z as a UTC instant, else NULL."""
    text = as_col(col)
    return F.when(text.rlike(_UTC_INSTANT_TEXT), text.try_cast("timestamp"))


def parse_flag(col) -> Column:
    """'true' or 'false' in any letter case to a boolean, anything else NULL."""
    text = F.lower(as_col(col))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def region_from_path(col) -> Column:
    """Text after the first 'region=' up to the next '/', NULL when absent or empty."""
    code = F.regexp_extract(as_col(col), r"region=([^/]*)", 1)
    return F.when(code != "", code)


def region_from_category_path(col) -> Column:
    """Country code of a category document: the file name's text before '_category_details.json',
    else the ``region=`` folder it lies in."""
    code = F.regexp_extract(as_col(col), r"([^/]*)_category_details\.json\z", 1)
    return F.when(as_col(col).rlike(r"_category_details\.json\z"), code).otherwise(region_from_path(col))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(as_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(date) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(as_col(date)) + 1).cast("int")


def week_start(date) -> Column:
    """The Monday on or before a date."""
    d = as_col(date)
    return F.date_sub(d, F.weekday(d))


def month_start(date) -> Column:
    return F.trunc(as_col(date), "month")


def stamp_snapshot_date(ts) -> Column:
    """The run's snapshot date as yyyy-MM-dd text: the UTC date of an instant."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")
