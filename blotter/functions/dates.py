"""Date parsing for the feed's text dates.

The feed writes dates as ``MM/dd/yyyy hh:mm:ss a``.  A *strict* date is text
of exactly that shape (two-digit month and day, four-digit year, two-digit
12-hour clock, upper-case AM or PM) that also names a real calendar date, so
'02/30/2016 12:00:00 AM', '3/4/2015 12:00:00 AM' and '2016-03-04' are not
dates.  Parsing uses ``try_to_timestamp``, which gives null instead of raising
under ANSI mode.

``strict_date`` avoids the formatter altogether: once a regular expression has
checked the shape (including the month, day, hour, minute and second ranges),
the date is built with integer date arithmetic and rejected when the day is
past the end of its month.  This keeps the whole expression in generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# The shape a strict date must have: month 01-12, day 01-31, four-digit year,
# hour 01-12, minutes and seconds 00-59, upper-case AM or PM.
STRICT_DATE_RANGES = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12]\d|3[01])/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)\z"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_timestamp(col: Column | str) -> Column:
    """The timestamp of a strict date text, else null."""
    text = _c(col)
    shaped = text.rlike(STRICT_DATE_RANGES) & (F.substring(text, 7, 4).try_cast("int") >= 1)
    return F.when(shaped, F.try_to_timestamp(text, F.lit(STRICT_DATE_FORMAT)))


def strict_date(col: Column | str) -> Column:
    """The calendar date of a strict date text, else null.

    Gives the same dates as ``to_date(strict_timestamp(col))``.  The shape
    test runs once; the month is clamped to 1..12 before ``make_date`` so the
    date arithmetic never raises on text that is then rejected.
    """
    text = _c(col)
    year = F.substring(text, 7, 4).try_cast("int")
    month = F.least(F.greatest(F.substring(text, 1, 2).try_cast("int"), F.lit(1)), F.lit(12))
    day = F.substring(text, 4, 2).try_cast("int")
    first = F.make_date(year, month, F.lit(1))
    valid = text.rlike(STRICT_DATE_RANGES) & (year >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.date_add(first, day - 1))


def token_year(col: Column | str) -> Column:
    """Lenient year: the third piece of the text split at every '/' and space.

    No date check is made, so '02/30/2016 12:00:00 AM' gives 2016 and
    '3/4/2015 12:00:00 AM' gives 2015.  Text without an integer third piece
    (ISO dates, empty, null) gives null.
    """
    return F.get(F.split(_c(col), "[/ ]"), 2).try_cast("int")
