"""Single-step views of the raw tables.

Each view applies one building block to whole tables: a projection, a filter,
a parse, a count.  They are handy for checking a load or one rule of a report
on real data, and each has a SQL statement of its result next to it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import (
    code_tokens,
    flag,
    parse_currency,
    signed_int,
    station_key,
    strict_date,
)
from blotter.operators import null_profile
from blotter.plans import sql_text as q
from blotter.plans.reports import ASSAULT_PHRASE, is_closed
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources.files import write_table

ALL_INCIDENTS_SQL = f"SELECT * FROM {q.INCIDENTS} i"


def located_incident_columns(incidents: DataFrame) -> DataFrame:
    """The columns the station reports read: area, position and code list."""
    return incidents.select("area_name", "lat", "lon", "mocodes")


LOCATED_INCIDENT_COLUMNS_SQL = f"SELECT area_name, lat, lon, mocodes FROM {q.INCIDENTS} i"


def occurrence_years(incidents: DataFrame) -> DataFrame:
    """Each incident's id and occurrence text with the year of a strict date (else null)."""
    return incidents.select(
        "incident_id", "date_occ", F.year(strict_date("date_occ")).cast("int").alias("occ_year")
    )


OCCURRENCE_YEARS_SQL = f"SELECT incident_id, date_occ, {q.strict_year()} AS occ_year FROM {q.INCIDENTS} i"


def station_positions(stations: DataFrame) -> DataFrame:
    """Stations with their coordinates named as station positions."""
    return stations.withColumnsRenamed({"lon": "station_lon", "lat": "station_lat"})


STATION_POSITIONS_SQL = (
    "SELECT lon AS station_lon, lat AS station_lat, station_id, division, location, precinct "
    "FROM police_stations"
)


def incidents_without_address(incidents: DataFrame) -> DataFrame:
    """Incident rows without the street address columns."""
    return incidents.drop("location", "cross_street")


INCIDENTS_WITHOUT_ADDRESS_SQL = f"SELECT * EXCLUDE (location, cross_street) FROM {q.INCIDENTS} i"


def aggravated_assault_incidents(incidents: DataFrame, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """Incident rows whose crime description holds the phrase, case-sensitively."""
    return incidents.where(F.col("crime_desc").contains(phrase))


AGGRAVATED_ASSAULT_INCIDENTS_SQL = f"SELECT * FROM {q.INCIDENTS} i WHERE crime_desc LIKE '%AGGRAVATED ASSAULT%'"


def closed_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows whose status is neither of the open statuses (null status excluded)."""
    return incidents.where(is_closed("status_desc"))


CLOSED_INCIDENTS_SQL = f"SELECT * FROM {q.INCIDENTS} i WHERE {q.closed()}"


def incidents_missing_latitude(incidents: DataFrame) -> DataFrame:
    """Incident rows whose latitude is missing: null or NaN."""
    return incidents.where(F.col("lat").isNull() | F.isnan("lat"))


INCIDENTS_MISSING_LATITUDE_SQL = f"SELECT * FROM {q.INCIDENTS} i WHERE lat IS NULL OR isnan(lat)"


def incident_count(incidents: DataFrame) -> DataFrame:
    """The number of incident rows, as a one-row table."""
    return incidents.agg(F.count("*").alias("n_rows"))


INCIDENT_COUNT_SQL = f"SELECT count(*) AS n_rows FROM {q.INCIDENTS} i"


def incident_null_profile(incidents: DataFrame) -> DataFrame:
    """Rows and missing values (null, or NaN in coordinates) for every incident column."""
    return null_profile(incidents)


INCIDENT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT count(*) AS n_rows, '{c}' AS column_name, "
    f"CAST(count_if({c} IS NULL{' OR isnan(' + c + ')' if c in ('lat', 'lon') else ''}) AS BIGINT) AS n_missing "
    f"FROM {q.INCIDENTS} i HAVING n_missing > 0"
    for c in INCIDENT_COLUMNS
)


def closure_flags(incidents: DataFrame) -> DataFrame:
    """Each incident's id with a 0/1 closed flag (null status counts as open)."""
    return incidents.select("incident_id", flag(is_closed("status_desc")).alias("closed"))


CLOSURE_FLAGS_SQL = f"SELECT incident_id, CASE WHEN {q.closed()} THEN 1 ELSE 0 END AS closed FROM {q.INCIDENTS} i"


def station_keys(stations: DataFrame) -> DataFrame:
    """Each station with the key incident areas join on: upper-cased division, aliases applied."""
    return stations.select("station_id", "division", station_key("division").alias("area_key"))


STATION_KEYS_SQL = f"SELECT station_id, division, {q.station_key()} AS area_key FROM police_stations"


def parsed_income(income_raw: DataFrame) -> DataFrame:
    """Income rows with the currency text read as a number."""
    return income_raw.select("zip_code", "community", parse_currency("income_text").alias("median_income"))


PARSED_INCOME_SQL = (
    f"SELECT zip_code, community, {q.parse_currency('income_text')} AS median_income FROM income_2015_zip"
)


def victim_ages(incidents: DataFrame) -> DataFrame:
    """Each incident's id and age text with the age read as an optionally signed integer."""
    return incidents.select("incident_id", "victim_age", signed_int("victim_age").alias("age"))


VICTIM_AGES_SQL = f"SELECT incident_id, victim_age, {q.signed_int('victim_age')} AS age FROM {q.INCIDENTS} i"


def incident_code_lists(incidents: DataFrame) -> DataFrame:
    """Each incident's code list split at every single space (empty pieces kept)."""
    return incidents.select("incident_id", F.split("mocodes", " ").alias("codes"))


INCIDENT_CODE_LISTS_SQL = f"SELECT incident_id, string_split(mocodes, ' ') AS codes FROM {q.INCIDENTS} i"


def incident_code_tokens(incidents: DataFrame) -> DataFrame:
    """One row per non-empty code token of each incident, in the order written."""
    return incidents.select("incident_id", F.explode(code_tokens("mocodes")).alias("mo_code"))


INCIDENT_CODE_TOKENS_SQL = f"SELECT incident_id, unnest({q.tokens()}) AS mo_code FROM {q.INCIDENTS} i"


def stored_incidents(incidents: DataFrame, root: str) -> DataFrame:
    """Stores the incident rows as the table ``incidents`` under ``root`` and reads it back."""
    return write_table(incidents, root, "incidents")
