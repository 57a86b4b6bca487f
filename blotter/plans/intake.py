"""A store of incident reports that takes in one delivery after another.

Clean rows and rows that fail a check each have a table, split into folders by
the year of the report, and every distinct row is in its table once.  So a
delivery may repeat earlier rows, come in any order, or be loaded again after a
stop: only rows that are still missing are added.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import strict_date
from blotter.operators import broadcast_if_small, materialized
from blotter.plans import profiles, reports
from blotter.plans.quality import failed_checks, incident_checks, line_hashes
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources.files import table_path, write_table

# A delivery's rows take some 20 bytes each when they are looked up in the store.
BROADCAST_ROWS = 2_000_000
HASHES = ["hash_1", "hash_2"]


def add_missing_rows(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Adds those ``rows`` to the stored table ``name`` that it does not hold yet; returns the table.

    ``rows`` are distinct and have the incident columns, their ``line_hashes``
    and ``report_year``, by which the table is split.  Only the years that occur
    in ``rows`` are read, and files already stored stay as they are.
    """
    columns = [c for c in rows.columns if c not in HASHES]
    new = rows.select(*columns)
    path = table_path(root, name)
    new.limit(0).write.mode("ignore").partitionBy("report_year").parquet(path)
    table = rows.sparkSession.read.schema(new.schema).parquet(path)
    year = F.coalesce("report_year", F.lit(-1))
    years = [r[0] for r in rows.select(year).distinct().collect()]  # at most 10,000, as years have four digits
    # The store is looked through where it lies; only rows that come again are moved.
    stored = table.where(year.isin(years)).select(*line_hashes())
    again = stored.join(broadcast_if_small(rows.select(*HASHES), BROADCAST_ROWS), HASHES, "left_semi")
    missing = rows.join(again, HASHES, "left_anti").select(*columns)
    missing.hint("rebalance", "report_year").write.mode("append").partitionBy("report_year").parquet(path)
    return rows.sparkSession.read.schema(new.schema).parquet(path)


def take_in_delivery(delivery: DataFrame, stations: DataFrame, codes: DataFrame, root: str) -> DataFrame:
    """Checks a delivery, stores its rows under ``root`` and brings the stored reports up to date.

    Rows that pass every check of ``incident_checks`` go to ``incidents``, the
    others to ``quarantine`` with the names of the checks they fail.  Four reports on
    ``incidents`` are then stored anew.  Returns ``table_name`` and ``n_rows``
    of the six tables.
    """
    failed = failed_checks(incident_checks())
    rows = delivery.select(*INCIDENT_COLUMNS).distinct()
    rows = materialized(rows.select("*", failed.alias("failed_checks"), F.year(strict_date("date_reported")).alias("report_year"), *line_hashes()))
    incidents = add_missing_rows(rows.where(F.size("failed_checks") == 0).drop("failed_checks"), root, "incidents")
    quarantine = add_missing_rows(rows.where(F.size("failed_checks") > 0), root, "quarantine")
    built = {
        "closure_rates_by_area_year": profiles.closure_rates_by_area_year(incidents),
        "monthly_incident_counts": profiles.monthly_incident_counts(incidents),
        "report_delay_by_area": profiles.report_delay_by_area(incidents),
        "weapon_incidents_by_station": reports.weapon_incidents_by_station(incidents, stations, codes),
    }
    tables = {"incidents": incidents, "quarantine": quarantine} | {name: write_table(report, root, name) for name, report in built.items()}
    counts = [table.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)
