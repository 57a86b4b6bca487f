"""Deliveries taken into a store, records made public and sites proposed, on small rows with known answers."""

import math
import random

from pyspark.sql import functions as F

from blotter.__main__ import main
from blotter.plans import intake, quality, release, sites
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.files import read_table, write_csv
from blotter.sources.raw import raw_incidents, raw_table
from blotter.sources.workspace import work_dir
from blotter.plans.reports import parse_code_lines
from tests.helpers import rows_of, same_rows

TABLES = ("incidents", "quarantine", "closure_rates_by_area_year", "monthly_incident_counts", "report_delay_by_area", "weapon_incidents_by_station")


def incidents_of(spark, rows):
    """Incident rows with the given fields; the others are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in INCIDENT_COLUMNS) for row in rows], INCIDENT_SCHEMA)


def test_deliveries_in_any_order_give_the_tables_of_a_single_load(spark, root_tiny):
    rows = raw_incidents(spark, root_tiny)
    lookups = raw_table(spark, root_tiny, "police_stations"), parse_code_lines(raw_table(spark, root_tiny, "mo_code_lines"))
    early, late = rows.where("incident_id < '15'"), rows.where("incident_id >= '14'")  # with an overlap
    stores = []
    for deliveries in ([rows], [late, early, late]):
        store = work_dir(spark, "intake_test")
        for delivery in deliveries:
            counts = intake.take_in_delivery(delivery, *lookups, store)
        stores.append({name: rows_of(read_table(spark, store, name)) for name in TABLES})
        assert {r["table_name"]: r["n_rows"] for r in counts.collect()} == {name: len(found) for name, found in stores[-1].items()}
    for name in TABLES:
        assert same_rows(stores[0][name], stores[1][name]), name
    distinct = rows.distinct()
    failing = distinct.where(F.size(quality.failed_checks(quality.incident_checks())) > 0).count()
    assert (len(stores[0]["quarantine"]), len(stores[0]["incidents"])) == (failing, distinct.count() - failing)


def test_a_delivery_is_taken_in_from_the_command_line(spark, root_tiny, capsys):
    base = work_dir(spark, "intake_files_test")
    write_csv(raw_table(spark, root_tiny, "police_stations"), f"{base}/raw/police_stations.csv")
    raw_table(spark, root_tiny, "mo_code_lines").write.text(f"{base}/raw/mo_code_lines.txt")
    write_csv(raw_incidents(spark, root_tiny).limit(200), f"{base}/delivery")
    assert main(["ingest_lookup_tables", f"{base}/raw", f"{base}/store"]) == 0
    shown = []
    for _ in range(2):
        capsys.readouterr()
        assert main(["incident_intake", f"{base}/delivery", f"{base}/store"]) == 0
        shown.append(capsys.readouterr().out)
    assert "quarantine" in shown[0] and shown[0] == shown[1]


def test_records_lose_details_until_five_incidents_share_them(spark):
    def victims(prefix, n, **fields):
        given = {"area_name": " central", "date_reported": "03/01/2021 12:00:00 AM", "crime_code": "230", "victim_age": "30", "victim_sex": "F"}
        return [given | {"incident_id": f"{prefix}{i}"} | fields for i in range(n)]

    rows = [
        *victims("a", 5, victim_descent="H"),
        *victims("b", 4, victim_descent="W"), *victims("c", 1),  # five together without the descent
        *victims("d", 3, victim_sex="M"), *victims("e", 2, victim_age="70"),  # five together by area and year
        *victims("f", 4, area_name="Harbor"), *victims("f", 4, area_name="Harbor", crime_code="624"),  # four incidents in eight records
        *victims("g", 9, area_name=" "), *victims("h", 9, date_reported="2021"),
    ]
    found = rows_of(release.public_incident_release(incidents_of(spark, rows + rows[:3])))
    assert same_rows(found, [("CENTRAL", 2021, "230", *details) for details in (("adults", "F", "H"), ("adults", "F", None), (None, None, None)) for _ in range(5)])


def test_sites_equal_a_search_over_all_cells(spark):
    rng = random.Random(5)
    places = [(34 + rng.gauss(0, 0.1), -118 + rng.gauss(0, 0.1)) for _ in range(300)]
    places += [(34.5001, -117.2001)] * 40 + [(-71.0, 20.0), (89.95, 10.0)]  # far ones, one of them near a pole
    stations = [(34.0, -118.0), (34.1, -118.2)]

    def km(a, b):
        return 110.25 * math.hypot(a[0] - b[0], (a[1] - b[1]) * math.cos(math.radians(b[0])))

    cells = sorted({(math.floor(lat * 100), math.floor(lon * 100)) for lat, lon in places})
    taken, expected = list(stations), []
    for number in (1, 2, 3):
        before = [min(km(p, s) for s in taken) for p in places]
        total, best = min((sum(min(d, km(p, ((y + 0.5) / 100, (x + 0.5) / 100))) for p, d in zip(places, before)), (y, x)) for y, x in cells)
        site = ((best[0] + 0.5) / 100, (best[1] + 0.5) / 100)
        taken.append(site)
        expected.append((number, *site, sum(before) / len(places), total / len(places), sum(km(p, site) < d for p, d in zip(places, before))))
    odd = [{"incident_id": "x", "lat": lat, "lon": lon} for lat, lon in ((0.0, 0.0), (None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0))]
    rows = incidents_of(spark, [{"incident_id": str(i), "lat": lat, "lon": lon} for i, (lat, lon) in enumerate(places)] + odd)
    table = spark.createDataFrame([(i, f"D{i}", lat, lon) for i, (lat, lon) in enumerate(stations)], "station_id int, division string, lat double, lon double")
    assert rows_of(sites.station_site_proposals(rows, table)) == rows_of(expected)
    assert sites.station_site_proposals(rows.limit(0), table).count() == 0
