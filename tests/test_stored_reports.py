"""Reports on ingested tables, started from the command line, and the table that is corrected by year."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.__main__ import main
from blotter.plans import codes, geo, ingest, profiles, quality, reports
from blotter.plans.stored import STORED_REPORTS
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources.files import read_table, write_csv
from blotter.sources.raw import INCIDENT_EXTRACTS, RAW_TABLES, raw_incidents, raw_table
from blotter.sources.workspace import work_dir
from blotter.streaming import jobs as streaming
from tests.helpers import rows_of, same_rows

SQL = {name.lower().removesuffix("_sql"): text for module in (codes, geo, profiles, quality, reports)
       for name, text in vars(module).items() if name.endswith("_SQL")}


@pytest.fixture(scope="module")
def raw_files(spark, root_tiny):
    folder = work_dir(spark, "raw_files_test")
    for name in (*INCIDENT_EXTRACTS, "census_2010_zip", "income_2015_zip", "police_stations"):
        write_csv(raw_table(spark, root_tiny, name), f"{folder}/{name}.csv")
    raw_table(spark, root_tiny, "mo_code_lines").write.text(f"{folder}/mo_code_lines.txt")
    return folder


@pytest.fixture(scope="module")
def duck_without_empty_text(root_tiny):
    """The raw tables as DuckDB views in which empty text is null, as ingest stores it."""
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = f"read_parquet('{root_tiny}/{table}.parquet')"
        kinds = con.execute(f"DESCRIBE SELECT * FROM {path}").fetchall()
        columns = ", ".join(f"NULLIF({c[0]}, '') AS {c[0]}" if c[1] == "VARCHAR" else c[0] for c in kinds)
        con.execute(f"CREATE VIEW {table} AS SELECT {columns} FROM {path}")
    return con


def test_stored_reports_equal_reports_on_raw_tables(spark, raw_files, duck_without_empty_text, capsys):
    out = work_dir(spark, "stored_reports_test")
    for _ in range(2):  # the second run replaces what the first one stored
        assert main(["reports_on_stored_tables", raw_files, out]) == 0
        shown = capsys.readouterr().out
        for name in STORED_REPORTS:
            stored = rows_of(read_table(spark, out, name))
            assert same_rows(stored, rows_of(duck_without_empty_text.execute(SQL[name]).fetchall())), name
            assert f"|{name}" in shown


def test_other_tasks_start_from_the_command_line(spark, raw_files, root_tiny, capsys):
    out = work_dir(spark, "tasks_test")
    with pytest.raises(SystemExit):
        main(["ingest_tables", raw_files])
    assert main(["ingest_tables", raw_files, out]) == 0
    assert main(["audit_stored_tables", out]) == 0
    assert "incidents" in capsys.readouterr().out
    arriving = f"{out}/arriving"
    write_csv(raw_incidents(spark, root_tiny).limit(300), arriving)
    for task in ("stream_late_report_alerts", "stream_weapon_incidents", "stream_weapon_incidents"):
        assert main([task, arriving, f"{out}"]) == 0
    assert read_table(spark, out, "incidents").count() == raw_incidents(spark, root_tiny).count()


def files_of(folder):
    return {(path, name): os.stat(f"{path}/{name}").st_mtime_ns for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_corrections_replace_only_their_years(spark, root_tiny):
    out = work_dir(spark, "corrected_years_test").removeprefix("file:")
    rows = raw_incidents(spark, root_tiny)
    before = ingest.store_incidents_by_year(rows, out).groupBy("occ_year").count().collect()
    files = files_of(out)
    corrections = rows.where(F.year(F.try_to_timestamp("date_occ", F.lit("MM/dd/yyyy hh:mm:ss a"))).isin(2012, 2021)).limit(20)
    corrections = spark.createDataFrame(corrections.withColumn("status", F.lit("corrected")).collect(), rows.schema)
    years = {r["occ_year"]: r["count"] for r in ingest.with_occurrence_year(corrections).groupBy("occ_year").count().collect()}
    assert years
    for _ in range(2):
        table = ingest.replace_stored_years(corrections, out)
        assert table.columns == [*INCIDENT_COLUMNS, "occ_year"]
        after = {r["occ_year"]: r["count"] for r in table.groupBy("occ_year").count().collect()}
        assert after == {r["occ_year"]: r["count"] for r in before} | years
        assert table.where("status = 'corrected'").count() == corrections.count()
        untouched = {f: t for f, t in files.items() if not any(f"occ_year={y}" in f[0] for y in years)}
        assert untouched and untouched.items() <= files_of(out).items()


def test_streams_keep_two_versions_and_repeat_no_batch(spark, root_tiny):
    """Totals over five runs equal the report on all rows, and old versions are gone."""
    base = work_dir(spark, "stream_versions_test").removeprefix("file:")
    rows, codes_of = raw_incidents(spark, root_tiny), reports.parse_code_lines(raw_table(spark, root_tiny, "mo_code_lines"))
    stations = raw_table(spark, root_tiny, "police_stations")
    for part in rows.randomSplit([1.0] * 5, seed=2):
        part.write.mode("append").parquet(f"{base}/arriving")
        stream = streaming.incident_parquet_stream(spark, f"{base}/arriving")
        found = streaming.stream_weapon_incidents(stream, stations, codes_of, f"{base}/weapons", f"{base}/progress")
    expected = reports.weapon_incidents_by_station(rows, stations, codes_of).select(*found.columns)
    assert same_rows(rows_of(found), rows_of(expected))
    assert len([d for d in os.listdir(f"{base}/weapons") if "=" in d]) == 2
    last = streaming.latest_version(spark, f"{base}/progress/running_totals", found.schema, before=4)
    assert 0 < last.agg(F.sum("n_incidents")).first()[0] < found.agg(F.sum("n_incidents")).first()[0]
