"""Parsing of the text fields delivered in the extract lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in the delivered files: the default missing-value
# tokens of the pandas text reader, matched exactly (case and spaces matter).
MISSING_TOKENS = [
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# A weather text is a number when, trimmed, it is digits with an optional sign
# and an optional decimal point followed by digits.  Decimal commas are not.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Notification dates are year-month-day with one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_FORMAT = "yyyy-M-d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when the text exactly equals one of :data:`MISSING_TOKENS`."""
    return _col(c).isin(MISSING_TOKENS)


def token_to_null(c: Column | str) -> Column:
    """The text itself, or NULL when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def weather_number(c: Column | str) -> Column:
    """Parse a delivered weather text to a double, NULL unless it is a plain number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def temperature_number(c: Column | str) -> Column:
    """Like :func:`weather_number`, but a temperature of exactly 0 means not measured."""
    v = weather_number(c)
    return F.when(v != 0.0, v)


def notification_date(c: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text naming a real calendar day; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def month_index(d: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month``; differences count calendar months."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)
