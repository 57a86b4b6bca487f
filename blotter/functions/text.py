"""Text cleaning, keys and token handling."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.labels import remap

# White space removed by ``strip``: space, tab, line feed, carriage return,
# form feed and vertical tab.  Spark's ``trim`` removes spaces only.
WHITE_SPACE = " \t\n\r\f\x0b"

# Division names in the station file that the incident feed spells differently.
DIVISION_ALIASES = {
    "NORTH HOLLYWOOD": "N HOLLYWOOD",
    "WEST LOS ANGELES": "WEST LA",
}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Removes white space (not only spaces) at both ends."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def area_key(col: Column | str) -> Column:
    """Normalised area name: stripped and upper-cased; null when empty.

    'Central', 'CENTRAL' and 'Central ' share one key.
    """
    stripped = F.upper(strip(col))
    return F.when(stripped != "", stripped)


def upper_key(col: Column | str) -> Column:
    """Upper-cased, untrimmed text: the key the station reports join on."""
    return F.upper(_c(col))


def station_key(division: Column | str, aliases: Mapping[str, str] = DIVISION_ALIASES) -> Column:
    """Upper-cased division name with the feed's aliases applied."""
    return remap(F.upper(_c(division)), aliases)


def contains_any(col: Column | str, keywords: Iterable[str], ignore_case: bool = True) -> Column:
    """True when the text holds any keyword as a substring; null text is never a match.

    With ``ignore_case`` the text is upper-cased and the keywords must be given
    upper-case.  Matching is by substring, so 'BEGUN' holds 'GUN'.
    """
    text = F.upper(_c(col)) if ignore_case else _c(col)
    keywords = list(keywords)
    if not keywords:
        return F.lit(False)
    test = None
    for word in keywords:
        hit = text.contains(word)
        test = hit if test is None else (test | hit)
    return F.coalesce(test, F.lit(False))


def code_tokens(col: Column | str, keep_empty: bool = False) -> Column:
    """Splits a space-separated code list at each single space.

    Two adjacent spaces yield an empty token, which is dropped unless
    ``keep_empty``; a null list gives an empty array.
    """
    parts = F.split(_c(col), " ")
    if not keep_empty:
        parts = F.array_remove(parts, "")
    return F.coalesce(parts, F.array().cast("array<string>"))


def split_first(col: Column | str) -> Column:
    """Strips a line and splits it at its first space.

    Returns a struct ``(code, description)``.  The description keeps any
    further spaces (two spaces after the code leave one at its start); a line
    without a space gives a null description; a blank line gives a null code.
    """
    line = strip(col)
    pos = F.instr(line, " ")
    code = F.when(pos > 0, F.substring_index(line, " ", 1)).otherwise(line)
    description = F.when(pos > 0, line.substr(pos + 1, F.length(line)))
    return F.struct(F.when(line != "", code).alias("code"), description.alias("description"))
