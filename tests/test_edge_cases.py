"""Small hand-built inputs with known answers: boundaries, nulls, ties and dirty values.

All rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from blotter.plans import profiles, quality, reports
from blotter.schemas import INCIDENT_SCHEMA
from blotter.streaming import jobs as streaming
from tests.helpers import rows_of, same_rows

# Made-up incident rows: (id, date_occ, area_name, crime_desc, mocodes, victim_age, status_desc, lat, lon)
EDGE_INCIDENTS = [
    ("1", "01/02/2020 12:00:00 AM", "Central", "X AGGRAVATED ASSAULT", "0100 0200", "17", "Adult Arrest", 34.1, -118.0),
    ("2", "03/04/2020 01:00:00 PM", "Central", "AGGRAVATED ASSAULT", "0100", "18", "Invest Cont", 34.4, -118.0),
    ("3", "05/06/2020 12:00:00 PM", "N Hollywood", "AGGRAVATED ASSAULT", "0200  0200", "24", "Adult Other", 34.2, -118.3),
    ("4", "02/29/2020 12:00:00 AM", "West LA", "AGGRAVATED ASSAULT", "0100", "25", "UNK", 0.0, 0.0),
    ("5", "12/31/2020 11:59:59 PM", "West LA", "AGGRAVATED ASSAULT", "0300 9999", "64", "Juv Arrest", 34.0, -118.5),
    ("6", "07/08/2020 12:00:00 AM", "Harbor", "AGGRAVATED ASSAULT", "0100", "65", None, 33.7, -118.3),
    ("7", "01/01/2021 12:00:00 AM", "Central", "AGGRAVATED ASSAULT", None, "0", "Invest Cont", 34.0, -118.0),
    ("8", "02/03/2021 12:00:00 AM", "West LA", "AGGRAVATED ASSAULT", "0400", "-1", "Adult Arrest", None, -118.5),
    ("9", "04/05/2021 12:00:00 AM", "West LA", "AGGRAVATED ASSAULT", "0100", None, "unk", None, 0.0),
    ("10", "02/30/2022 12:00:00 AM", "Central", "aggravated assault", "", "30", "Adult Arrest", 0.0, -118.0),
    ("11", "06/07/2021 12:00:00 AM", None, None, "0100", "40", "Adult Arrest", 34.0, -118.0),
    ("12", "09/10/2020 12:00:00 AM", "Harbor", "AGGRAVATED ASSAULT", None, "abc", "Adult Arrest", 33.7, -118.3),
]

# Made-up stations: (lon, lat, station_id, division)
EDGE_STATIONS = [
    (-118.0, 34.0, 1, "CENTRAL"),
    (-118.4, 34.2, 2, "North Hollywood"),
    (-118.5, 34.0, 3, "WEST LOS ANGELES"),
    (-118.6, 34.3, 4, "UNUSED"),
]

# Made-up code list lines.
EDGE_CODE_LINES = ["0100 Pointed a handgun", "  0200 Weapon concealed ", "0300  Two spaces",
                   "0400 Attack had begun", "0500", ""]


@pytest.fixture(scope="module")
def incidents(spark):
    names = ["incident_id", "date_occ", "area_name", "crime_desc", "mocodes", "victim_age", "status_desc",
             "lat", "lon"]
    rows = spark.createDataFrame(EDGE_INCIDENTS, ", ".join(
        f"{n} {'double' if n in ('lat', 'lon') else 'string'}" for n in names))
    full = [F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
            for f in INCIDENT_SCHEMA.fields]
    return rows.select(*full)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame(EDGE_STATIONS, "lon double, lat double, station_id int, division string")


@pytest.fixture(scope="module")
def codes(spark):
    lines = spark.createDataFrame([(v,) for v in EDGE_CODE_LINES], "value string")
    return reports.parse_code_lines(lines)


def test_victim_age_groups(incidents):
    expected = [("children", 3), ("adults", 2), ("unknown", 2), ("young adults", 2), ("elderly", 1)]
    assert rows_of(reports.victim_age_groups(incidents)) == expected
    assert rows_of(reports.victim_age_groups_udf(incidents)) == expected


def test_top_closure_rates(incidents):
    expected = [(2020, "N Hollywood", 100.0, 1), (2020, "Central", 50.0, 2), (2020, "Harbor", 50.0, 3),
                (2021, "West LA", 100.0, 1), (2021, "Central", 0.0, 2)]
    assert rows_of(reports.top_closure_rates(incidents)) == expected


def test_top_closure_rates_closed_only(incidents):
    expected = [(2020, "N Hollywood", 100.0, 1), (2020, "Central", 50.0, 2), (2020, "Harbor", 50.0, 3),
                (2021, "West LA", 100.0, 1)]
    assert rows_of(reports.top_closure_rates_closed_only(incidents)) == expected


def test_top_closure_rates_lenient(incidents):
    expected = [(2020, "Harbor", 100.0, 1), (2020, "N Hollywood", 100.0, 2), (2020, "Central", 50.0, 3),
                (2021, None, 100.0, 1), (2021, "West LA", 100.0, 2), (2022, "Central", 100.0, 1)]
    assert rows_of(reports.top_closure_rates_lenient(incidents)) == expected


def test_income_per_capita(spark):
    # Made-up census and income rows.
    census = spark.createDataFrame(
        [("00501", 1000, 400), ("90002", 0, 0), ("90003", 300, 100), ("90004", 500, 200), ("90006", 1, 12345)],
        "zip_code string, total_population int, total_households int")
    income = spark.createDataFrame(
        [("00501", "$50,000"), ("90002", "$10,000"), ("90003", "---"), ("90005", "$1"), ("90006", "$54,321")],
        "zip_code string, income_text string")
    actual = rows_of(reports.income_per_capita(income, census), 4)
    assert sorted(actual[:2], key=repr) == [("90002", None), ("90003", None)]
    assert actual[2:] == [("00501", 20000.0), ("90006", 670592745.0)]


def test_weapon_mentions_by_station(incidents, stations, codes):
    expected = [("CENTRAL", 22.05, 3), ("N HOLLYWOOD", 10.3279, 2), ("WEST LA", None, 1)]
    assert rows_of(reports.weapon_mentions_by_station(incidents, stations, codes), 4) == expected


def test_weapon_mentions_without_inlined_codes(incidents, stations, codes):
    expected = [("CENTRAL", 22.05, 3), ("N HOLLYWOOD", 10.3279, 2), ("WEST LA", None, 1)]
    actual = reports.weapon_mentions_by_station(incidents, stations, codes, max_codes=1)
    assert rows_of(actual, 4) == expected


def test_weapon_incidents_by_station(incidents, stations, codes):
    expected = [("CENTRAL", 27.5625, 2), ("N HOLLYWOOD", 9.1186, 1), ("WEST LA", None, 1)]
    assert rows_of(reports.weapon_incidents_by_station(incidents, stations, codes), 4) == expected


def test_weapon_incidents_without_inlined_codes(incidents, stations, codes):
    expected = [("CENTRAL", 27.5625, 2), ("N HOLLYWOOD", 9.1186, 1), ("WEST LA", None, 1)]
    paired = reports.incidents_at_stations(incidents, stations)
    hits = reports.weapon_incident_flags(paired, codes, max_codes=1)
    per_key = hits.groupBy("area_name").agg(F.avg("distance_km"), F.count("*").alias("n"))
    assert sorted(rows_of(per_key, 4), key=repr) == sorted(expected, key=repr)


def test_weapon_incidents_of_a_stream_with_a_long_code_list(spark, incidents, stations, codes, tmp_path):
    more = spark.range(100_001).select(F.concat(F.lit("x"), "id").alias("code"), F.lit("Other").alias("description"))
    landing = f"{tmp_path}/landing"
    # The second half arrives after the first run has stopped.
    for half in (F.col("incident_id").cast("int") % 2 == 0, F.col("incident_id").cast("int") % 2 == 1):
        incidents.where(half).write.mode("append").parquet(landing)
        stream = streaming.incident_parquet_stream(spark, landing)
        found = streaming.stream_weapon_incidents(
            stream, stations, codes.select("code", "description").union(more), f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        )
    expected = [("CENTRAL", 27.5625, 2), ("N HOLLYWOOD", 9.1186, 1), ("WEST LA", None, 1)]
    assert sorted(rows_of(found, 4), key=repr) == sorted(expected, key=repr)


def test_off_null_island(incidents):
    kept = {r[0] for r in quality.incidents_off_null_island(incidents).select("incident_id").collect()}
    assert kept == {str(i) for i in range(1, 13)} - {"4", "9"}


def test_code_list_parsing(codes):
    assert sorted(rows_of(codes), key=repr) == sorted([
        ("0100", "Pointed a handgun"), ("0200", "Weapon concealed"), ("0300", " Two spaces"),
        ("0400", "Attack had begun"), ("0500", None)], key=repr)


def test_nearest_station_unrolled_and_by_map_cells_agree(spark, incidents, stations):
    from blotter.plans import geo

    unrolled = rows_of(geo.nearest_station_per_incident(incidents, stations))
    limit = geo.UNROLLED_STATIONS_MAX
    try:
        geo.UNROLLED_STATIONS_MAX = 1
        by_cells = rows_of(geo.nearest_station_per_incident(incidents, stations))
    finally:
        geo.UNROLLED_STATIONS_MAX = limit
    assert sorted(unrolled) == sorted(by_cells)
    assert {r[0] for r in unrolled} == {"1", "2", "3", "5", "6", "7", "10", "11", "12"}


def test_duplicates_and_conflicts_with_null_report_numbers(spark):
    from blotter.plans import quality
    from blotter.schemas import INCIDENT_SCHEMA

    # Made-up lines: a null report number repeated, a repeated line and a revised status.
    base = {f.name: None for f in INCIDENT_SCHEMA.fields}
    lines = [dict(base, incident_id=None, status="IC"), dict(base, incident_id=None, status="IC"),
             dict(base, incident_id=None, status="AA"), dict(base, incident_id="7", status="IC"),
             dict(base, incident_id="7", status="IC"), dict(base, incident_id="8", status="IC")]
    df = spark.createDataFrame([tuple(r[f.name] for f in INCIDENT_SCHEMA.fields) for r in lines], INCIDENT_SCHEMA)
    deduped = sorted((r.incident_id or "", r.status) for r in quality.dedupe_incidents(df).collect())
    assert deduped == [("", "AA"), ("", "IC"), ("7", "IC"), ("8", "IC")]
    conflicts = [tuple(r) for r in quality.conflicting_incident_ids(df).collect()]
    assert conflicts == [(None, 3, 2)]


def test_rows_without_a_date_count_in_no_month_and_no_delay(spark):
    first, tenth = "01/01/2020 12:00:00 AM", "02/10/2020 12:00:00 AM"
    rows = [
        ("Central", "510", first, tenth), ("central ", "510", first, tenth), ("Central", "510", tenth, first),
        ("Central", "510", "02/30/2020 12:00:00 AM", tenth), ("Central", None, first, None), ("Central", None, None, first),
        ("Harbor", "624", "2020-01-01", tenth), ("Harbor", "624", None, None), ("Olympic", "330", first, ""), (None, "330", first, first),
    ]
    incidents = spark.createDataFrame(rows, "area_name string, crime_code string, date_occ string, date_reported string")
    months = [("510", "2020-01", 2), ("510", "2020-02", 1), (None, "2020-01", 1), ("330", "2020-01", 2)]
    assert same_rows(rows_of(profiles.monthly_incident_counts(incidents)), months)
    assert rows_of(profiles.report_delay_by_area(incidents)) == rows_of([("CENTRAL", 3, 40 / 3, 40, 2)])
    assert profiles.monthly_incident_counts(incidents.limit(0)).count() == profiles.report_delay_by_area(incidents.limit(0)).count() == 0
