"""Answers that must hold on dirty, damaged or very large input."""

import pytest

from blotter.functions.dates import strict_date
from blotter.functions.numbers import parse_currency
from blotter.plans import approx, geo, models, profiles, quality
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.files import write_table
from blotter.sources.raw import raw_incidents
from blotter.sources.workspace import work_dir
from blotter.streaming import jobs as streaming


def test_text_with_a_final_line_feed_is_neither_date_nor_number(spark):
    row = spark.createDataFrame([("01/02/2020 12:00:00 AM\n", "$5\n")], "d string, n string")
    assert tuple(row.select(strict_date("d"), parse_currency("n")).first()) == (None, None)


def test_audit_goes_on_past_a_damaged_file(spark):
    root = work_dir(spark, "damaged")
    spark.createDataFrame([(1, None), (2, "x")], "a int, b string").write.parquet(f"{root}/good")
    # A made-up damaged file: text where Parquet is expected.
    spark.createDataFrame([("not parquet " * 300,)], "value string").coalesce(1).write.text(f"{root}/bad")
    rows = {r["table_name"]: r for r in quality.audit_tables(spark, root, ["bad", "good", "none"]).collect()}
    assert tuple(rows["good"]) == ("good", 2, "b", 1, None)
    assert rows["bad"]["error"] and rows["none"]["error"]


def test_similarity_of_areas_with_billions_of_lines(spark, monkeypatch):
    counts = [("A", "1", 4_000_000_000), ("B", "1", 5_000_000_000), ("C", "2", 1)]
    table = spark.createDataFrame(counts, "area string, crime_code string, n long")
    monkeypatch.setattr(profiles, "materialized", lambda _: table)
    incidents = spark.createDataFrame([], ", ".join(f"{c} string" for c in INCIDENT_COLUMNS))
    found = {(r["area_a"], r["area_b"]): r["similarity"] for r in profiles.area_crime_mix_similarity(incidents).collect()}
    assert found == {("A", "B"): pytest.approx(1), ("A", "C"): 0, ("B", "C"): 0}


def incident_lines(spark, *lines):
    """Made-up incident lines; columns that a line does not name are null."""
    return spark.createDataFrame([tuple(line.get(c) for c in INCIDENT_COLUMNS) for line in lines], INCIDENT_SCHEMA)


STATIONS = "station_id int, division string, lat double, lon double"


def test_stations_without_a_position_are_never_nearest(spark):
    incidents = incident_lines(spark, {"incident_id": "1", "lat": 34.0, "lon": -118.0})
    lost = [(1, "Lost", None, -118.0), (2, "Odd", float("nan"), -118.0)]
    near = geo.nearest_station_per_incident(incidents, spark.createDataFrame([*lost, (3, "Central", 34.1, -118.0)], STATIONS))
    assert [r["station_id"] for r in near.collect()] == [3]
    nowhere = geo.nearest_station_per_incident(incidents, spark.createDataFrame(lost, STATIONS))
    assert [(r["incident_id"], r["station_id"]) for r in nowhere.collect()] == [("1", None)]


def test_many_stations_are_searched_exactly(spark):
    stations = [(i, f"D{i}", 33 + i * 0.37 % 2, -119 + i * 0.73 % 3) for i in range(geo.UNROLLED_STATIONS_MAX + 20)]
    places = [(33 + i * 0.21 % 2, -119 + i * 0.57 % 3) for i in range(40)] + [(-20.0, 30.0), (36.5, -118.0)]
    incidents = incident_lines(spark, *({"incident_id": str(i), "lat": y, "lon": x} for i, (y, x) in enumerate(places)))
    table = spark.createDataFrame(stations, STATIONS)
    distance = geo.planar_km("i.lat", "i.lon", "s.lat", "s.lon")
    each = incidents.alias("i").crossJoin(table.alias("s")).select("incident_id", distance.alias("km"), "station_id")
    expected = {}
    for r in sorted(each.collect(), key=lambda r: (r["km"], r["station_id"])):
        expected.setdefault(r["incident_id"], r["station_id"])
    assert {r["incident_id"]: r["station_id"] for r in geo.nearest_station_per_incident(incidents, table).collect()} == expected


def test_a_mistyped_future_date_does_not_move_the_forecast(spark):
    line = {"area_name": "Central", "date_reported": "02/01/2020 12:00:00 AM"}
    dates = ["01/05/2020 12:00:00 AM", "02/01/2020 12:00:00 AM", "12/31/2099 12:00:00 AM"]
    forecast = models.incident_volume_forecast(incident_lines(spark, *(line | {"date_occ": d} for d in dates)))
    assert min(r["month"] for r in forecast.collect()) == "2020-03"


def test_empty_tables_keep_their_types(spark):
    root = work_dir(spark, "empty")
    assert quality.quarantine_invalid_incidents(incident_lines(spark), root).count() == 0
    assert quality.clean_table(spark, root).count() == 0
    undated = spark.createDataFrame([("a", None)], "k string, year int")
    assert dict(write_table(undated, root, "undated", ["year"]).dtypes) == {"k": "string", "year": "int"}


def test_samples_do_not_depend_on_file_splits(spark, root_small):
    def sample():
        rows = approx.sample_incidents_by_area(raw_incidents(spark, root_small, with_position=True))
        return sorted(r["incident_id"] for r in rows.collect())

    usual, size = sample(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sample() == usual != []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_streams_start_on_an_empty_folder_and_publish_whole_versions(spark):
    base = work_dir(spark, "stream")
    incident_lines(spark).write.parquet(f"{base}/landing")
    line = {"area_name": "Central", "date_occ": "01/05/2020 12:00:00 AM", "status_desc": "Invest Cont"}

    def totals():
        stream = streaming.incident_parquet_stream(spark, f"{base}/landing")
        return [r["n_total"] for r in streaming.stream_closure_rates(stream, f"{base}/rates", f"{base}/state").collect()]

    assert totals() == []
    for n in (1, 2):
        incident_lines(spark, line).write.mode("append").parquet(f"{base}/landing")
        assert totals() == [n]
