"""Column expressions that type raw text the way the service's inputs require.

All parsing is pattern-checked before casting, so a malformed value becomes
null (and can be reported) instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.charclass import space_class

# An optional sign followed by ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+$"

# A decimal number with an optional sign and an optional '.' fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Epoch milliseconds as written in broker headers.
EPOCH_MS_PATTERN = r"^[0-9]+$"

MICROS_PER_DAY = 86_400_000_000


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    ws = space_class()
    return F.regexp_replace(c, f"^{ws}+|{ws}+$", "")


def parse_int(c: Column, type_name: str = "bigint") -> Column:
    """Integer value of text that is an optional sign and ASCII digits, else null."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast(type_name))


def is_int_text(c: Column) -> Column:
    """True when ``c`` is an optional sign and ASCII digits that fit a bigint."""
    return c.rlike(INT_PATTERN) & c.try_cast("bigint").isNotNull()


def parse_request_int(c: Column, type_name: str = "bigint") -> Column:
    """Integer value of a form field: surrounding white space removed first."""
    return parse_int(strip_space(c), type_name)


def parse_weight(c: Column) -> Column:
    """Rating from message text: a decimal number, or 'NaN' meaning null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_weight_text(c: Column) -> Column:
    """True when ``c`` is acceptable as a message weight (decimal or 'NaN')."""
    return c.rlike(DECIMAL_PATTERN) | (c == F.lit("NaN"))


def nan_to_null(c: Column) -> Column:
    """Read a NaN double as null."""
    return F.when(~F.isnan(c), c)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_ms_to_timestamp(text: Column) -> Column:
    """Timestamp from whole epoch milliseconds written as text; null if it's none or outside the years 1 to 9999."""
    millis = F.when(text.rlike(EPOCH_MS_PATTERN), text.try_cast("bigint"))
    return F.timestamp_millis(F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
