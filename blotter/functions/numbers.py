"""Numeric parsing and arithmetic that stays null-safe under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and digits, with white space allowed around them.
SIGNED_INT_PATTERN = r"^[ \t\n\x0B\f\r]*(-?\d+)[ \t\n\x0B\f\r]*$"
# Digits only, with white space allowed around them.
DIGITS_PATTERN = r"^[ \t\n\x0B\f\r]*(\d+)[ \t\n\x0B\f\r]*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def signed_int(col: Column | str) -> Column:
    """Integer value of text that is an optional minus sign and digits.

    Surrounding white space is ignored.  Anything else ('24.5', 'abc', 'NaN',
    empty, null) gives null.  Values beyond the long range saturate at its ends
    instead of becoming null, so they still compare correctly.  The pattern is
    matched once: an empty extract means no match.
    """
    digits = F.regexp_extract(_c(col), SIGNED_INT_PATTERN, 1)
    value = digits.try_cast("bigint")
    overflow = F.when(digits.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return F.when(digits != "", F.coalesce(value, overflow))


def _digits_value(col: Column | str) -> Column:
    """Value of digit-only text (white space around allowed); null otherwise or beyond long."""
    digits = F.regexp_extract(_c(col), DIGITS_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def recorded_age(col: Column | str, low: int = 1, high: int = 120) -> Column:
    """Age from digit-only text when it lies in [low, high]; 0 means not recorded."""
    value = _digits_value(col)
    return F.when(value.between(low, high), value.cast("int"))


def clock_minutes(col: Column | str) -> Column:
    """Minutes after midnight of an unpadded 24-hour time such as '5' or '1430'.

    Valid text is digits only (white space around allowed), at most 2359, with
    the last two digits below 60; anything else gives null.
    """
    value = _digits_value(col)
    ok = (value <= 2359) & (value % 100 < 60)
    return F.when(ok, (F.floor(value / 100) * 60 + value % 100).cast("int"))


def parse_currency(col: Column | str) -> Column:
    """Number from currency text: every '$' and ',' removed, then read as a decimal.

    '$52,431' gives 52431.0; text that is then not a number ('---', 'N/A',
    '$', '$250,000+', empty) gives null.
    """
    cleaned = F.regexp_replace(_c(col), r"[$,]", "")
    plain_number = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
    return F.when(cleaned.rlike(plain_number), cleaned.try_cast("double"))


def percentage(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` in double precision; null for a zero total.

    The division comes first: ``100 * part / total`` can differ in the last bit.
    """
    return F.try_divide(_c(part).cast("double"), _c(total)) * 100


def per_capita(amount: Column | str, units: Column | str, population: Column | str) -> Column:
    """``amount * units / population`` in double precision; null for a zero population."""
    product = _c(amount).cast("double") * _c(units).cast("double")
    return F.when(_c(population) != 0, F.try_divide(product, _c(population).cast("double")))
