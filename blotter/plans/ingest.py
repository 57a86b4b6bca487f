"""Ingest: raw CSV and text files into typed, stored tables; plus table maintenance jobs.

Raw files are read with declared schemas that bind columns by position.  Each
job writes its table once, replacing any earlier version, and returns the
stored table read back.  The names of the stored tables are shared with the
audit (``blotter.schemas.STORED_TABLES``), so every ingested table is audited.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.functions import parse_currency, strict_date
from blotter.plans import quality, reports
from blotter.plans import sql_text as q
from blotter.plans.reports import parse_code_lines
from blotter.schemas import (
    CENSUS_SCHEMA,
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    INCOME_TEXT_SCHEMA,
    STATION_SCHEMA,
    STORED_TABLES,
)
from blotter.sources.files import read_csv, read_lines, table_path, write_table
from blotter.sources.raw import INCIDENT_EXTRACTS


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Turns empty strings into nulls in every string column; other values pass unchanged."""
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_incident_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Incident report lines from headered CSV files, with the declared 28-column schema."""
    return empty_text_as_null(read_csv(spark, paths, INCIDENT_SCHEMA))


def ingest_incidents(spark: SparkSession, extract_paths: Sequence[str], root: str) -> DataFrame:
    """Merges the raw report extracts into the stored table ``incidents``.

    Each extract (a CSV file or folder of CSV files) is read with the declared
    schema and the extracts are appended by column name.  Every line is kept:
    nothing is trimmed, re-cased or de-duplicated; empty text becomes null.
    """
    frames = [read_incident_csv(spark, path) for path in extract_paths]
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.unionByName(other)
    return write_table(merged, root, "incidents")


def ingest_census(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Stores the census-by-ZIP file as the typed table ``census``.

    ZIP codes stay text, so leading zeros survive; NaN stays NaN; empty fields
    are null; repeated lines stay.
    """
    return write_table(empty_text_as_null(read_csv(spark, path, CENSUS_SCHEMA)), root, "census")


def ingest_income(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Stores the income-by-ZIP file as ``income`` with the currency text parsed.

    ``median_income`` is the income text with every '$' and ',' removed, read
    as a number; text that is then not a number gives null.
    """
    raw = read_csv(spark, path, INCOME_TEXT_SCHEMA)
    income = raw.select(
        F.when(F.col("zip_code") != "", F.col("zip_code")).alias("zip_code"),
        F.when(F.col("community") != "", F.col("community")).alias("community"),
        parse_currency("income_text").alias("median_income"),
    )
    return write_table(income, root, "income")


def ingest_stations(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Stores the police station file (longitude first) as the typed table ``stations``."""
    return write_table(empty_text_as_null(read_csv(spark, path, STATION_SCHEMA)), root, "stations")


def ingest_mo_codes(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Turns the plain-text code list into the table ``mo_codes`` (code, description).

    Lines are stripped of white space at both ends; blank lines are skipped;
    the rest splits at the first space.  A line without a space gives a null
    description; a code listed twice gives two rows.
    """
    return write_table(parse_code_lines(read_lines(spark, path)), root, "mo_codes")


def audit_stored_tables(
    spark: SparkSession, root: str, names: Sequence[str] = STORED_TABLES
) -> DataFrame:
    """Row and missing-value counts of every stored table under ``root``."""
    return quality.audit_tables(spark, root, names)


@dataclass(frozen=True)
class RawInputs:
    """Locations of the raw input files."""

    incident_extracts: Sequence[str]
    census: str
    income: str
    stations: str
    mo_codes: str

    @classmethod
    def in_folder(cls, folder: str) -> "RawInputs":
        """The files under the names that the feeds deliver them with."""
        folder = folder.rstrip("/")
        return cls(
            incident_extracts=[f"{folder}/{name}.csv" for name in INCIDENT_EXTRACTS],
            census=f"{folder}/census_2010_zip.csv",
            income=f"{folder}/income_2015_zip.csv",
            stations=f"{folder}/police_stations.csv",
            mo_codes=f"{folder}/mo_code_lines.txt",
        )


def ingest_all(spark: SparkSession, inputs: RawInputs, root: str) -> Mapping[str, DataFrame]:
    """Runs the five ingest jobs; returns the stored tables by name."""
    return {
        "incidents": ingest_incidents(spark, inputs.incident_extracts, root),
        "census": ingest_census(spark, inputs.census, root),
        "income": ingest_income(spark, inputs.income, root),
        "stations": ingest_stations(spark, inputs.stations, root),
        "mo_codes": ingest_mo_codes(spark, inputs.mo_codes, root),
    }


# --------------------------------------------------------------------------
# The four reports as stored tables
# --------------------------------------------------------------------------

REPORT_NAMES = (
    "victim_age_groups",
    "top_closure_rates",
    "income_per_capita",
    "weapon_mentions_by_station",
)


def build_reports(tables: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The four headline reports computed from the stored tables."""
    incidents = tables["incidents"]
    return {
        "victim_age_groups": reports.victim_age_groups(incidents),
        "top_closure_rates": reports.top_closure_rates(incidents),
        "income_per_capita": reports.income_per_capita_parsed(tables["income"], tables["census"]),
        "weapon_mentions_by_station": reports.weapon_mentions_by_station(
            incidents, tables["stations"], tables["mo_codes"]
        ),
    }


def run_reports(spark: SparkSession, inputs: RawInputs, root: str) -> DataFrame:
    """Ingests the raw inputs, then writes each headline report to its own table.

    Returns one row per report: ``report_name, n_rows`` (rows of the stored
    report table).  Every table is replaced on a rerun.
    """
    return store_reports(build_reports(ingest_all(spark, inputs, root)), root)


def store_reports(built: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Stores each report under its name and returns ``report_name, n_rows`` of the stored tables."""
    summaries = [
        write_table(report, root, name).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("report_name"), "n_rows")
        for name, report in built.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


# --------------------------------------------------------------------------
# Table maintenance
# --------------------------------------------------------------------------

def with_occurrence_year(incidents: DataFrame) -> DataFrame:
    """Adds ``occ_year``: the year of a strict occurrence date, else null."""
    return incidents.withColumn("occ_year", F.year(strict_date("date_occ")).cast("int"))


def store_incidents_by_year(incidents: DataFrame, root: str, name: str = "incidents_by_year") -> DataFrame:
    """Writes the incident table split into one folder per occurrence year.

    Rows without a year go to the null-year folder.  The rows are rebalanced
    on the year first (``rebalance`` hint): adaptive execution splits a heavy
    year into several advisory-size tasks and merges light ones, so each
    folder gets a few well-sized files instead of one file per input task,
    and no year is gathered into a single task.  Filters on ``occ_year`` then
    read only the matching folders (partition pruning).
    """
    return write_table(year_layout(incidents), root, name, partition_by=["occ_year"])


def year_layout(incidents: DataFrame) -> DataFrame:
    """Incident rows with ``occ_year``, rebalanced on it for a partitioned write."""
    return with_occurrence_year(incidents).hint("rebalance", "occ_year")


def replace_stored_years(corrections: DataFrame, root: str, name: str = "incidents_by_year") -> DataFrame:
    """Replaces the years that ``corrections`` hold in the table of ``store_incidents_by_year``.

    Only the folders of these years are written anew, in one step after all
    rows are stored; the files of other years are not touched.  Corrections
    without a year replace the rows without one.  Applying the same
    corrections again changes nothing.  They must not be read from the stored
    table itself.  Returns the whole table as it is afterwards.
    """
    rows, path = year_layout(corrections), table_path(root, name)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("occ_year").parquet(path)
    return corrections.sparkSession.read.schema(rows.schema).parquet(path)


def upsert_incidents(
    spark: SparkSession,
    base: DataFrame,
    updates: DataFrame,
    root: str,
    name: str = "incidents_current",
    key: str = "incident_id",
) -> DataFrame:
    """Builds a keyed table from ``base``, then merges ``updates`` into it by ``key``.

    The stored table holds one row per key.  Keys present in the updates take
    an updates row; other keys keep their stored row.  The merge writes a new
    version folder and returns it, so a rerun never reads a table it is
    overwriting.  Rows are reduced to one per key with an aggregate, which is
    combined map-side, so a key holding a large share of the rows never lands
    whole in one task; the stored side is already one row per key when it is
    anti-joined with the updated keys.
    """
    current = write_table(one_row_per_key(base, key), root, f"{name}/v0")
    fresh = one_row_per_key(updates, key)
    kept = current.join(fresh.select(key), key, "left_anti")
    return write_table(kept.unionByName(fresh), root, f"{name}/v1")


def one_row_per_key(rows: DataFrame, key: str = "incident_id") -> DataFrame:
    """One row per key: among a key's differing rows, the largest by column order."""
    others = [c for c in INCIDENT_COLUMNS if c != key]
    picked = rows.groupBy(key).agg(F.max(F.struct(*others)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*INCIDENT_COLUMNS)


# The partitioned table: every incident line plus its occurrence year.
STORE_INCIDENTS_BY_YEAR_SQL = f"SELECT *, {q.strict_year()} AS occ_year FROM {q.INCIDENTS} i"
