"""Column expressions: each function takes and returns ``Column`` objects.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from blotter.functions.dates import (
    STRICT_DATE_FORMAT,
    strict_date,
    strict_timestamp,
    token_year,
)
from blotter.functions.geo import located, off_null_island, planar_km
from blotter.functions.labels import (
    AGE_GROUP_LABELS,
    age_group,
    flag,
    range_label,
    remap,
)
from blotter.functions.numbers import (
    clock_minutes,
    parse_currency,
    per_capita,
    percentage,
    recorded_age,
    signed_int,
)
from blotter.functions.text import (
    area_key,
    code_tokens,
    contains_any,
    split_first,
    station_key,
    strip,
    upper_key,
)

__all__ = [
    "AGE_GROUP_LABELS",
    "STRICT_DATE_FORMAT",
    "age_group",
    "area_key",
    "clock_minutes",
    "code_tokens",
    "contains_any",
    "flag",
    "located",
    "off_null_island",
    "parse_currency",
    "per_capita",
    "percentage",
    "planar_km",
    "range_label",
    "recorded_age",
    "remap",
    "signed_int",
    "split_first",
    "station_key",
    "strict_date",
    "strict_timestamp",
    "strip",
    "token_year",
    "upper_key",
]
