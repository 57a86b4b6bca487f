"""The raw tables of a data root, stored as Parquet.

A data root holds one Parquet table per raw input:

=================  ==========================================================
crime_2010_2019    incident report lines reported in 2010-2019
crime_2020_2025    incident report lines reported from 2020 on
police_stations    one row per police station
mo_code_lines      the modus operandi code list, one text line per row
census_2010_zip    population by ZIP code
income_2015_zip    income by ZIP code, as currency text
=================  ==========================================================
"""

from pyspark.sql import DataFrame, SparkSession

INCIDENT_EXTRACTS = ("crime_2010_2019", "crime_2020_2025")
RAW_TABLES = INCIDENT_EXTRACTS + (
    "police_stations",
    "mo_code_lines",
    "census_2010_zip",
    "income_2015_zip",
)


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the data root; a folder or a single ``.parquet`` file."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_incidents(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """All incident lines of both extracts, appended by column name.

    Repeated lines stay: nothing is de-duplicated.  ``with_position`` adds
    ``file_name`` and ``row_index``, which tell repeated lines apart.
    """
    position = ["_metadata.file_name", "_metadata.row_index"] if with_position else []
    first, *rest = [raw_table(spark, root, name).select("*", *position) for name in INCIDENT_EXTRACTS]
    for other in rest:
        first = first.unionByName(other)
    return first


def raw_stations(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "police_stations")


def raw_code_lines(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "mo_code_lines")


def raw_census(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "census_2010_zip")


def raw_income(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "income_2015_zip")
