"""Runnable jobs: each takes a ``SparkSession`` and a data root, returns a DataFrame.

The data root holds the raw tables described in ``blotter.sources.raw``.  Jobs
that write tables put them in a fresh folder under the session's shared
``spark.checkpoint.dir`` and return the stored result.  Every job can also be
run from the command line: ``python -m blotter <job> <data root> [<output>]``.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import addresses, alerts, approx, clusters, codes, drift, geo, ingest, models, positions, profiles, quality, release, reports, series, sites, views
from blotter.sources.workspace import work_dir
from blotter.sources.raw import (
    INCIDENT_EXTRACTS,
    raw_census,
    raw_code_lines,
    raw_income,
    raw_incidents,
    raw_stations,
    raw_table,
)


def victim_age_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.victim_age_groups(raw_incidents(spark, root))


def victim_age_groups_udf(spark: SparkSession, root: str) -> DataFrame:
    return reports.victim_age_groups_udf(raw_incidents(spark, root))


def top_closure_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_closure_rates(raw_incidents(spark, root))


def top_closure_rates_closed_only(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_closure_rates_closed_only(raw_incidents(spark, root))


def top_closure_rates_lenient(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_closure_rates_lenient(raw_incidents(spark, root))


def income_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return reports.income_per_capita(raw_income(spark, root), raw_census(spark, root))


def income_per_capita_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.income_per_capita_bands(raw_income(spark, root), raw_census(spark, root))


def code_list(spark: SparkSession, root: str) -> DataFrame:
    """The parsed modus operandi code list of a data root."""
    return reports.parse_code_lines(raw_code_lines(spark, root))


def weapon_mentions_by_station(spark: SparkSession, root: str) -> DataFrame:
    return reports.weapon_mentions_by_station(
        raw_incidents(spark, root), raw_stations(spark, root), code_list(spark, root)
    )


def weapon_incidents_by_station(spark: SparkSession, root: str) -> DataFrame:
    return reports.weapon_incidents_by_station(
        raw_incidents(spark, root), raw_stations(spark, root), code_list(spark, root)
    )


# Profiles by area, time and crime type -------------------------------------

def incidents_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.incidents_by_area_year(raw_incidents(spark, root))


def monthly_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.monthly_incident_counts(raw_incidents(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hour_of_day_profile(raw_incidents(spark, root))


def day_of_week_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.day_of_week_profile(raw_incidents(spark, root))


def cumulative_incidents_by_area(spark: SparkSession, root: str) -> DataFrame:
    return profiles.cumulative_incidents_by_area(raw_incidents(spark, root))


def top_crime_types_per_area(spark: SparkSession, root: str) -> DataFrame:
    return profiles.top_crime_types_per_area(raw_incidents(spark, root))


def premise_ranking(spark: SparkSession, root: str) -> DataFrame:
    return profiles.premise_ranking(raw_incidents(spark, root))


def area_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return profiles.area_rank_changes(raw_incidents(spark, root))


def crime_mix_share(spark: SparkSession, root: str) -> DataFrame:
    return profiles.crime_mix_share(raw_incidents(spark, root))


def closure_rates_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.closure_rates_by_area_year(raw_incidents(spark, root))


def closure_rates_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return profiles.closure_rates_by_crime_type(raw_incidents(spark, root))


def closure_rates_given_crime_mix(spark: SparkSession, root: str) -> DataFrame:
    return profiles.closure_rates_given_crime_mix(raw_incidents(spark, root))


def closure_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    return profiles.closure_rate_trend(raw_incidents(spark, root))


def victim_age_groups_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.victim_age_groups_by_year(raw_incidents(spark, root))


def victim_profile_by_crime(spark: SparkSession, root: str) -> DataFrame:
    return profiles.victim_profile_by_crime(raw_incidents(spark, root))


def weapon_usage_by_area(spark: SparkSession, root: str) -> DataFrame:
    return profiles.weapon_usage_by_area(raw_incidents(spark, root))


def report_delay_by_area(spark: SparkSession, root: str) -> DataFrame:
    return profiles.report_delay_by_area(raw_incidents(spark, root))


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    return profiles.late_reports(raw_incidents(spark, root))


def area_crime_mix_similarity(spark: SparkSession, root: str) -> DataFrame:
    return profiles.area_crime_mix_similarity(raw_incidents(spark, root))


# Modus operandi codes -------------------------------------------------------

def weapon_mo_codes(spark: SparkSession, root: str) -> DataFrame:
    return codes.weapon_mo_codes(raw_code_lines(spark, root))


def incident_mo_code_pairs(spark: SparkSession, root: str) -> DataFrame:
    return codes.incident_mo_code_pairs(raw_incidents(spark, root), raw_code_lines(spark, root))


def mo_code_list_issues(spark: SparkSession, root: str) -> DataFrame:
    return codes.mo_code_list_issues(raw_code_lines(spark, root))


def top_mo_codes_per_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return codes.top_mo_codes_per_crime_type(raw_incidents(spark, root))


def unknown_mo_codes(spark: SparkSession, root: str) -> DataFrame:
    return codes.unknown_mo_codes(raw_incidents(spark, root), raw_code_lines(spark, root))


def mo_code_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return codes.mo_code_cooccurrence(raw_incidents(spark, root))


def frequent_mo_code_sets(spark: SparkSession, root: str) -> DataFrame:
    return codes.frequent_mo_code_sets(raw_incidents(spark, root))


# Geography -----------------------------------------------------------------

def incident_station_distance(spark: SparkSession, root: str) -> DataFrame:
    return geo.incident_station_distance(raw_incidents(spark, root), raw_stations(spark, root))


def distance_bands_by_division(spark: SparkSession, root: str) -> DataFrame:
    return geo.distance_bands_by_division(raw_incidents(spark, root), raw_stations(spark, root))


def nearest_station_per_incident(spark: SparkSession, root: str) -> DataFrame:
    return geo.nearest_station_per_incident(raw_incidents(spark, root), raw_stations(spark, root))


def incidents_nearer_other_station(spark: SparkSession, root: str) -> DataFrame:
    return geo.incidents_nearer_other_station(raw_incidents(spark, root), raw_stations(spark, root))


def grid_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return geo.grid_hotspots(raw_incidents(spark, root))


# Data quality ---------------------------------------------------------------

def incidents_off_null_island(spark: SparkSession, root: str) -> DataFrame:
    return quality.incidents_off_null_island(raw_incidents(spark, root))


def incidents_matching_keywords(spark: SparkSession, root: str) -> DataFrame:
    return quality.incidents_matching_keywords(raw_incidents(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.preview_rows(raw_incidents(spark, root))


def date_parse_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_parse_check(raw_incidents(spark, root))


def dedupe_incidents(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_incidents(raw_incidents(spark, root))


def conflicting_incident_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_incident_ids(raw_incidents(spark, root))


def area_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.area_name_variants(raw_incidents(spark, root))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.station_coverage(raw_incidents(spark, root), raw_stations(spark, root))


def census_income_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.census_income_coverage(raw_census(spark, root), raw_income(spark, root))


def census_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.census_consistency_check(raw_census(spark, root))


def quarantine_invalid_incidents(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "quarantine_invalid_incidents")
    return quality.quarantine_invalid_incidents(raw_incidents(spark, root), out)


def standardize_incidents(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "standardize_incidents")
    return quality.standardize_incidents(raw_incidents(spark, root), out)


# Approximate statistics and samples ----------------------------------------

def approx_distinct_incidents_by_area(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_incidents_by_area(raw_incidents(spark, root))


def approx_report_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_report_delay_quantiles(raw_incidents(spark, root))


def approx_top_mo_codes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_mo_codes(raw_incidents(spark, root))


def approx_distance_median_by_division(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distance_median_by_division(raw_incidents(spark, root), raw_stations(spark, root))


def sample_incidents_by_area(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_incidents_by_area(raw_incidents(spark, root, with_position=True))


# Series, alerts and repairs -------------------------------------------------

def crime_series(spark: SparkSession, root: str) -> DataFrame:
    return series.crime_series(raw_incidents(spark, root))


def weekly_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.weekly_spike_alerts(raw_incidents(spark, root))


def fill_missing_positions(spark: SparkSession, root: str) -> DataFrame:
    return positions.fill_missing_positions(raw_incidents(spark, root))


def extract_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.extract_drift(*(raw_table(spark, root, name) for name in INCIDENT_EXTRACTS))


def similar_addresses(spark: SparkSession, root: str) -> DataFrame:
    return addresses.similar_addresses(raw_incidents(spark, root))


def neighbour_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return clusters.neighbour_hotspots(raw_incidents(spark, root))


def near_repeat_test(spark: SparkSession, root: str) -> DataFrame:
    return clusters.near_repeat_test(raw_incidents(spark, root))


def station_site_proposals(spark: SparkSession, root: str) -> DataFrame:
    return sites.station_site_proposals(raw_incidents(spark, root), raw_stations(spark, root))


def public_incident_release(spark: SparkSession, root: str) -> DataFrame:
    return release.public_incident_release(raw_incidents(spark, root))


def audit_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows and missing values of the ingested tables in ``root``."""
    return ingest.audit_stored_tables(spark, root)


# Table maintenance ------------------------------------------------------------

def store_incidents_by_year(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "store_incidents_by_year")
    return ingest.store_incidents_by_year(raw_incidents(spark, root), out)


def upsert_incidents(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "upsert_incidents")
    return ingest.upsert_incidents(
        spark, raw_table(spark, root, "crime_2010_2019"), raw_table(spark, root, "crime_2020_2025"), out
    )


# Models ----------------------------------------------------------------------

def kmeans_incident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return models.kmeans_incident_hotspots(raw_incidents(spark, root))


def closure_prediction(spark: SparkSession, root: str) -> DataFrame:
    return models.closure_prediction(raw_incidents(spark, root))


def weapon_involvement_prediction(spark: SparkSession, root: str) -> DataFrame:
    return models.weapon_involvement_prediction(raw_incidents(spark, root))


def victim_age_imputation(spark: SparkSession, root: str) -> DataFrame:
    return models.victim_age_imputation(raw_incidents(spark, root))


def incident_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.incident_volume_forecast(raw_incidents(spark, root))


def closure_rates_by_premise(spark: SparkSession, root: str) -> DataFrame:
    return profiles.closure_rates_by_premise(raw_incidents(spark, root))


def repeat_locations(spark: SparkSession, root: str) -> DataFrame:
    return profiles.repeat_locations(raw_incidents(spark, root))


# Single-step views ----------------------------------------------------------

def all_incidents(spark: SparkSession, root: str) -> DataFrame:
    return raw_incidents(spark, root)


def stored_incidents(spark: SparkSession, root: str) -> DataFrame:
    return views.stored_incidents(raw_incidents(spark, root), work_dir(spark, "stored_incidents"))


def located_incident_columns(spark: SparkSession, root: str) -> DataFrame:
    return views.located_incident_columns(raw_incidents(spark, root))


def occurrence_years(spark: SparkSession, root: str) -> DataFrame:
    return views.occurrence_years(raw_incidents(spark, root))


def station_positions(spark: SparkSession, root: str) -> DataFrame:
    return views.station_positions(raw_stations(spark, root))


def incidents_without_address(spark: SparkSession, root: str) -> DataFrame:
    return views.incidents_without_address(raw_incidents(spark, root))


def aggravated_assault_incidents(spark: SparkSession, root: str) -> DataFrame:
    return views.aggravated_assault_incidents(raw_incidents(spark, root))


def closed_incidents(spark: SparkSession, root: str) -> DataFrame:
    return views.closed_incidents(raw_incidents(spark, root))


def incidents_missing_latitude(spark: SparkSession, root: str) -> DataFrame:
    return views.incidents_missing_latitude(raw_incidents(spark, root))


def incident_count(spark: SparkSession, root: str) -> DataFrame:
    return views.incident_count(raw_incidents(spark, root))


def incident_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return views.incident_null_profile(raw_incidents(spark, root))


def closure_flags(spark: SparkSession, root: str) -> DataFrame:
    return views.closure_flags(raw_incidents(spark, root))


def station_keys(spark: SparkSession, root: str) -> DataFrame:
    return views.station_keys(raw_stations(spark, root))


def parsed_income(spark: SparkSession, root: str) -> DataFrame:
    return views.parsed_income(raw_income(spark, root))


def victim_ages(spark: SparkSession, root: str) -> DataFrame:
    return views.victim_ages(raw_incidents(spark, root))


def incident_code_lists(spark: SparkSession, root: str) -> DataFrame:
    return views.incident_code_lists(raw_incidents(spark, root))


def incident_code_tokens(spark: SparkSession, root: str) -> DataFrame:
    return views.incident_code_tokens(raw_incidents(spark, root))
