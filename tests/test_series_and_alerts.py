"""Crime series, weekly alerts, filled positions and drift on made-up rows with known answers."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.plans import alerts, drift, positions
from blotter.schemas import INCIDENT_SCHEMA
from tests.test_graph import plain_roots
from tests.test_plans import plan_of


def incidents(spark, rows, *names):
    """Incident rows with the given columns; all others are null."""
    kinds = {f.name: f.dataType for f in INCIDENT_SCHEMA.fields}
    table = spark.createDataFrame(rows, ", ".join(f"{n} {kinds[n].simpleString()}" for n in names))
    return table.select(*(F.col(n) if n in names else F.lit(None).cast(kind).alias(n) for n, kind in kinds.items())).repartition(3)


def feed_date(day):
    return (datetime.date(2015, 1, 1) + datetime.timedelta(days=day)).strftime("%m/%d/%Y 12:00:00 AM")


SERIES_COLUMNS = ("incident_id", "crime_code", "date_occ", "mocodes", "lat", "lon")


def busy_city(lat=34.0, n=900):
    """A crowded corner, thin surroundings, repeated numbers and rows that can't be placed."""
    rng, rows = random.Random(8), []
    for i in range(n):
        crowded = i % 3 == 0
        spread = 0.003 if crowded else 0.12
        day = rng.randint(0, 60 if crowded else 200)
        place = round(lat + rng.uniform(-spread, spread), 4), round(-118.2 + rng.uniform(-spread, spread), 4)
        codes = " ".join(rng.sample(["0100", "0200", "0300", "0400"], rng.randint(0, 2))) or None
        rows.append((str(rng.randint(1, n)), rng.choice(["510", "624"]), day, codes, *place))
    return rows


def plain_series(rows):
    links = []
    for i, a in enumerate(rows):
        for b in rows[:i]:
            shared = set((a[3] or "").split()) & set((b[3] or "").split())
            if a[0] != b[0] and a[1] == b[1] and shared and abs(a[2] - b[2]) <= 28:
                scale = math.cos(math.radians((a[4] + b[4]) / 2))
                if 110.25 * math.sqrt((a[4] - b[4]) ** 2 + ((a[5] - b[5]) * scale) ** 2) <= 1:
                    links.append((a[0], b[0]))
    roots = plain_roots(links)
    return {(i, root, sum(r == root for r in roots.values())) for i, root in roots.items()}


def test_weeks_without_reports_count_as_zero(spark):
    # Monday, 5 January 2015 is day 4.  Weeks are numbered from there.
    def reports(area, week, n):
        return [(area, feed_date(4 + 7 * week + i % 7)) for i in range(n)]

    rows = (
        reports("Central", 0, 8) + reports(" CENTRAL ", 8, 5) + reports("Central", 9, 4)  # means 1.0 and 5/8
        + reports("Harbor", 0, 1) + reports("Harbor", 7, 90)  # only seven weeks before it
        + reports("West LA", 0, 1) + reports("West LA", 20, 5) + reports("West LA", 21, 4)  # eight empty weeks before week 20
        + [(None, feed_date(4)), ("Central", "2015-01-05"), ("", feed_date(4))]
    )
    found = {tuple(r) for r in alerts.weekly_spike_alerts(incidents(spark, rows, "area_name", "date_reported")).collect()}
    week = lambda n: datetime.date(2015, 1, 5) + datetime.timedelta(weeks=n)
    assert found == {("CENTRAL", week(8), 5, 1.0), ("WEST LA", week(20), 5, 0.0)}


def test_positions_come_from_the_address_then_the_district(spark):
    rows = [
        ("1", "0101", "100  Main St ", 34.0, -118.0), ("2", "0101", "100 MAIN ST", 34.2, -118.2), ("3", "0101", "Elm", 34.7, -118.7),
        ("4", "0101", " 100 main\tst", None, -118.0), ("4", "0101", " 100 main\tst", None, -118.0), ("5", "0101", "Oak", 0.0, 0.0),
        ("6", "0102", "100 MAIN ST", 34.0, None), ("7", "0101", None, None, None),
    ]
    found = positions.fill_missing_positions(incidents(spark, rows, "incident_id", "district_no", "location", "lat", "lon"))
    rounded = sorted((r[0], r[1] and round(r[1], 6), r[2] and round(r[2], 6), r[3]) for r in found.collect())
    assert rounded == sorted([
        ("1", 34.0, -118.0, "recorded"), ("2", 34.2, -118.2, "recorded"), ("3", 34.7, -118.7, "recorded"),
        ("4", 34.1, -118.1, "address"), ("4", 34.1, -118.1, "address"), ("5", 34.3, -118.3, "district"),
        ("6", None, None, "none"), ("7", 34.3, -118.3, "district"),
    ])


def test_drift_tells_values_apart_exactly(spark):
    earlier = incidents(spark, [("Central",), ("Central",), ("CENTRAL",), (None,)], "area_name")
    later = incidents(spark, [("Central",), ("",)], "area_name")
    found = drift.extract_drift(earlier, later, ["area_name", "part_1_2"])
    assert {tuple(r) for r in found.collect()} == {
        ("area_name", "Central", 2, 1, 50.0, 50.0), ("area_name", "CENTRAL", 1, 0, 25.0, 0.0), ("area_name", None, 1, 0, 25.0, 0.0),
        ("area_name", "", 0, 1, 0.0, 50.0), ("part_1_2", None, 4, 2, 100.0, 100.0),
    }
    none_later = drift.extract_drift(earlier, later.limit(0), ["part_1_2"])
    assert [tuple(r) for r in none_later.collect()] == [("part_1_2", None, 4, 0, 100.0, None)]


def test_drift_reads_each_extract_once(spark, root_tiny, monkeypatch):
    plans, store = [], drift.materialized
    monkeypatch.setattr(drift, "materialized", lambda df: plans.append(plan_of(df)) or store(df))
    drift.extract_drift(*(spark.read.parquet(f"{root_tiny}/{t}.parquet") for t in ("crime_2010_2019", "crime_2020_2025")))
    assert len(plans) == 1 and plans[0].count("Location: InMemoryFileIndex") == 2
