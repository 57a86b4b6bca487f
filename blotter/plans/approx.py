"""Approximate statistics for inputs where exact answers cost a full shuffle of raw values.

* distinct report numbers per area: HyperLogLog++ sketches
  (``approx_count_distinct``), merged map-side, a few kilobytes per group
* delay and distance quantiles: Greenwald-Khanna summaries
  (``percentile_approx``), also merged map-side
* frequent codes: exact per-code counts; the code vocabulary is small, so the
  partial aggregate is already as compact as a sketch
* per-area samples: a hashed draw for each row
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import code_tokens
from blotter.operators import materialized
from blotter.plans.profiles import report_delays, with_area
from blotter.plans.reports import incidents_at_stations
from blotter.schemas import INCIDENT_COLUMNS

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY (0.1%),
# a tenth of the 1% the reports promise.
QUANTILE_ACCURACY = 1_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_distinct_incidents_by_area(incidents: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct report numbers per area."""
    return with_area(incidents).groupBy("area").agg(
        F.approx_count_distinct("incident_id", rsd).alias("approx_distinct_ids")
    )


def approx_report_delay_quantiles(
    incidents: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of the reporting delay per area.

    Each value returned is one of the area's delays, with rank error at most
    ``n / accuracy``.
    """
    rows = report_delays(with_area(incidents))
    q = rows.groupBy("area").agg(
        F.percentile_approx("delay_days", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "area",
        F.col("q")[0].cast("double").alias("p50_delay_days"),
        F.col("q")[1].cast("double").alias("p90_delay_days"),
    )


def approx_top_mo_codes(incidents: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Code tokens making up at least ``min_share`` of all code mentions, with counts.

    Counts are exact: tokens are counted with a partial aggregate, the small
    result is materialised, and the total number of mentions is summed from
    it, so the incidents are read once.
    """
    tokens = incidents.select(F.explode(code_tokens("mocodes")).alias("mo_code"))
    counts = materialized(tokens.groupBy("mo_code").agg(F.count("*").alias("est_occurrences")))
    total = counts.agg(F.sum("est_occurrences")).scalar()
    return counts.where(F.col("est_occurrences") >= F.lit(min_share) * total)


def approx_distance_median_by_division(
    incidents: DataFrame, stations: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median distance from incidents to their own division's station."""
    paired = incidents_at_stations(incidents.select("area_name", "lat", "lon"), stations)
    measured = paired.where(F.col("distance_km").isNotNull())
    return measured.groupBy("area_name").agg(
        F.percentile_approx("distance_km", 0.5, accuracy).alias("median_km")
    )


def sample_incidents_by_area(
    incidents: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A reproducible Bernoulli sample of incidents with an area.

    Each row with a non-empty area is kept with probability ``fraction``, so
    every area is sampled at that rate.  The draw is a hash of the seed and the
    row's ``file_name`` and ``row_index``, so it doesn't depend on how Spark
    splits the files.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "file_name", "row_index"), 11) * F.lit(2.0**-53)
    return with_area(incidents).where(draw < fraction).select(
        *INCIDENT_COLUMNS
    )
