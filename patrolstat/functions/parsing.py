"""Lenient parsing of the raw text columns.

Every crime, income and station value arrives as text. These expressions type it once,
straight after the scan, and turn anything that is not what it claims to be into NULL
instead of failing the job. They are plain Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast to double also accepts 'NaN', 'Infinity', exponents ('1e3'), type suffixes
# ('1d') and hex forms; all of them contain a letter. Text without letters (upper case
# equals lower case) that casts is a plain decimal numeral. This check is cheaper per row
# than a regex or a character translation.
# Report dates come as 'MM/DD/YYYY hh:mm:ss AM|PM' or ISO 'YYYY-MM-DD', the latter
# optionally followed by 'T' or a space and a time of day.
US_DATE_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M$"
US_CLOCK = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M$"
US_DATE_TIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"

STREET = "STREET"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_no_letters(c: Column) -> Column:
    return F.upper(c) == F.lower(c)


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Text to an integer; only a whole decimal numeral parses ('0005' is 5, '12:30' is NULL).

    ``try_cast`` to an integer type already accepts exactly that (surrounding spaces, an
    optional sign, digits) and gives NULL for fractions, exponents, other text and values
    out of range, so no extra check is needed.
    """
    return _col(c).try_cast(type_name)


def decimal_number(c: Column | str) -> Column:
    """Text to a double; only a plain decimal numeral parses ('0' and '0.0' are 0.0)."""
    c = _col(c)
    return F.when(_has_no_letters(c), c.try_cast("double"))


def clean_digits(c: Column | str) -> Column:
    """Removes every character other than ASCII 0-9; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def parse_money(c: Column | str) -> Column:
    """Keeps digits and dots, then reads a number: '$52,806' is 52806.0, '---' is NULL.

    A minus sign is lost with the other characters, as in the source data's convention.
    """
    return decimal_number(F.regexp_replace(_col(c), "[^0-9.]", ""))


def parse_report_date(c: Column | str, patterns: Sequence[str] = ()) -> Column:
    """Parses a report date to a timestamp of the wall-clock time written.

    Accepts the two layouts of the crime files; impossible days ('02/30/2016') and any
    other text give NULL. ``patterns`` lists further datetime patterns (Spark's pattern
    letters) to try, in order, for text neither layout matches.
    """
    c = _col(c)
    parsed = F.when(c.rlike(US_DATE_TIME), F.try_to_timestamp(c, F.lit(US_DATE_TIME_PATTERN))).when(
        c.rlike(ISO_DATE), c.try_cast("timestamp")
    )
    if patterns:
        parsed = F.coalesce(parsed, *[F.try_to_timestamp(c, F.lit(p)) for p in patterns])
    return parsed


def report_date(c: Column | str) -> Column:
    """The calendar date of a report date, whatever the session's time zone; NULL for other text."""
    c = _col(c)
    us = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))
    return F.when(c.rlike(US_CLOCK), us.try_cast("date")).when(c.rlike(ISO_DATE), c.try_cast("timestamp_ntz").cast("date"))


def is_street(premise: Column | str, value: str = STREET) -> Column:
    """1 when the premise equals ``value`` exactly (case and spaces count), else 0, never NULL."""
    return F.when(_col(premise) == F.lit(value), F.lit(1)).otherwise(F.lit(0))
