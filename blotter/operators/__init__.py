"""Reusable DataFrame operators.  They take column names, so they work on any table."""

from blotter.operators.aggregate import count_where, missing_value_counts, null_profile, rate_by
from blotter.operators.lookup import (
    DIMENSION_MAX_ROWS,
    broadcast_if_small,
    fits,
    join_normalized,
    lookup_codes,
    materialized,
)
from blotter.operators.ranking import top_k_per_group

__all__ = [
    "DIMENSION_MAX_ROWS",
    "broadcast_if_small",
    "count_where",
    "fits",
    "join_normalized",
    "lookup_codes",
    "materialized",
    "missing_value_counts",
    "null_profile",
    "rate_by",
    "top_k_per_group",
]
