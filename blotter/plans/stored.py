"""Analysis reports computed from ingested tables instead of raw files.

Raw files are parsed once; afterwards every report reads the typed Parquet
tables of one folder and is stored beside them, so a rerun replaces the
reports and nothing piles up.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import codes, geo, profiles, quality, reports
from blotter.plans.ingest import RawInputs, ingest_all, store_reports
from blotter.schemas import STORED_TABLES
from blotter.sources.files import read_table

# Each report as a function of the stored tables it reads.
STORED_REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "closure_rates_by_area_year": (profiles.closure_rates_by_area_year, ("incidents",)),
    "closure_rate_trend": (profiles.closure_rate_trend, ("incidents",)),
    "area_rank_changes": (profiles.area_rank_changes, ("incidents",)),
    "monthly_incident_counts": (profiles.monthly_incident_counts, ("incidents",)),
    "top_crime_types_per_area": (profiles.top_crime_types_per_area, ("incidents",)),
    "top_mo_codes_per_crime_type": (codes.top_mo_codes_per_crime_type, ("incidents",)),
    "victim_profile_by_crime": (profiles.victim_profile_by_crime, ("incidents",)),
    "weapon_usage_by_area": (profiles.weapon_usage_by_area, ("incidents",)),
    "report_delay_by_area": (profiles.report_delay_by_area, ("incidents",)),
    "late_reports": (profiles.late_reports, ("incidents",)),
    "premise_ranking": (profiles.premise_ranking, ("incidents",)),
    "mo_code_cooccurrence": (codes.mo_code_cooccurrence, ("incidents",)),
    "unknown_mo_codes": (codes.unlisted_codes, ("incidents", "mo_codes")),
    "weapon_incidents_by_station": (reports.weapon_incidents_by_station, ("incidents", "stations", "mo_codes")),
    "station_coverage": (quality.station_coverage, ("incidents", "stations")),
    "nearest_station_per_incident": (geo.nearest_station_per_incident, ("incidents", "stations")),
    "income_per_capita_bands": (lambda income, census: reports.income_bands(reports.income_per_capita_parsed(income, census)), ("income", "census")),
    "census_income_coverage": (quality.census_income_coverage, ("census", "income")),
}


def stored_tables(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """The tables that ingest stored under ``root``, by name."""
    return {name: read_table(spark, root, name) for name in STORED_TABLES}


def reports_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Computes every report from the tables stored under ``root`` and stores it there too.

    Returns ``report_name`` and ``n_rows`` of each stored report; earlier
    versions are replaced.
    """
    tables = stored_tables(spark, root)
    return store_reports({name: report(*(tables[t] for t in needs)) for name, (report, needs) in STORED_REPORTS.items()}, root)


def reports_on_stored_tables(spark: SparkSession, inputs: RawInputs, root: str) -> DataFrame:
    """Ingests the raw inputs into ``root``, then runs ``reports_from_tables``."""
    ingest_all(spark, inputs, root)
    return reports_from_tables(spark, root)
