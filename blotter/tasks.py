"""Tasks between two folders: raw files or arriving files in, stored tables out.

Each task takes a session, a source folder and a target folder, and returns
what it stored or a summary of it.  A rerun replaces the tables in the target;
streams keep their progress in its ``_progress`` folder and take in only what
is new.  Started from the command line by ``python -m blotter <task> <source>
<target>``.

Raw inputs lie in the source folder under the names that
``RawInputs.in_folder`` lists; streams read CSV incident files from it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import ingest, intake, stored
from blotter.sources.files import read_table, table_path
from blotter.streaming import jobs as streaming


def ingest_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Stores the five raw inputs as typed tables and audits them."""
    ingest.ingest_all(spark, ingest.RawInputs.in_folder(source), target)
    return ingest.audit_stored_tables(spark, target)


def headline_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingests the raw inputs and stores the four headline reports."""
    return ingest.run_reports(spark, ingest.RawInputs.in_folder(source), target)


def reports_on_stored_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingests the raw inputs and stores the analysis reports computed from the stored tables."""
    return stored.reports_on_stored_tables(spark, ingest.RawInputs.in_folder(source), target)


def ingest_lookup_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Stores the police stations and the code list, which ``incident_intake`` needs, and audits them."""
    inputs = ingest.RawInputs.in_folder(source)
    ingest.ingest_stations(spark, inputs.stations, target)
    ingest.ingest_mo_codes(spark, inputs.mo_codes, target)
    return ingest.audit_stored_tables(spark, target, ("stations", "mo_codes"))


def incident_intake(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Checks a delivery of incident CSV files, stores its rows once and brings the stored reports up to date.

    The target is a folder kept for deliveries, with the tables of
    ``ingest_lookup_tables``.  A delivery may be loaded again after a stop.
    """
    lookups = (read_table(spark, target, name) for name in ("stations", "mo_codes"))
    return intake.take_in_delivery(ingest.read_incident_csv(spark, source), *lookups, target)


def _stream(job: Callable[..., DataFrame], spark: SparkSession, source: str, target: str, *tables: DataFrame) -> DataFrame:
    name = job.__name__.removeprefix("stream_")
    stream = streaming.incident_csv_stream(spark, source)
    return job(stream, *tables, table_path(target, name), f"{target.rstrip('/')}/_progress/{name}")


def stream_ingest_incidents(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Appends incident files that arrived since the last run."""
    return _stream(streaming.stream_ingest_incidents, spark, source, target)


def stream_dedupe_incidents(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Appends incident lines that were never seen before."""
    return _stream(streaming.stream_dedupe_incidents, spark, source, target)


def stream_late_report_alerts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Appends an alert for each incident reported a year or more after it occurred."""
    return _stream(streaming.stream_late_report_alerts, spark, source, target)


def stream_closure_rates(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Brings the closed-case rates per area and year up to date."""
    return _stream(streaming.stream_closure_rates, spark, source, target)


def stream_daily_counts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Brings the incident counts per area and report day up to date."""
    return _stream(streaming.stream_daily_counts, spark, source, target)


def stream_weapon_incidents(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Brings the weapon incidents per division up to date; needs ingested stations and codes in the target."""
    return _stream(streaming.stream_weapon_incidents, spark, source, target, *(read_table(spark, target, t) for t in ("stations", "mo_codes")))
