"""Column expressions over text that the operators share.

A word is a run of characters other than the six ASCII white-space characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\u000b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null, empty or blank text."""
    # Splitting at a plain space avoids a regular expression, which takes most of the time.
    spaced = F.coalesce(text, F.lit(""))
    for other in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """The number of words as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, UPPER, LOWER)


def unit_interval(*keys: Column) -> Column:
    """A number in (0, 1] that depends on the keys alone, evenly spread over different keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + 1).cast("double") * F.lit(2.0**-53)


def hashed_part(key: Column, parts: int) -> Column:
    """The remainder, 0 to ``parts - 1``, of the CRC-32 of ``key`` as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts
