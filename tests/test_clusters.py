"""Near repeats against a comparison of all pairs and against dealt dates; similar addresses and scored cells worked out by hand."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from blotter.plans import addresses
from tests.test_series_and_alerts import incidents

COLUMNS = ("incident_id", "crime_code", "date_occ", "lat", "lon")


def close(a, b):
    scale = math.cos(math.radians((a[3] + b[3]) / 2))
    return 110.25 * math.sqrt((a[3] - b[3]) ** 2 + ((a[4] - b[4]) * scale) ** 2) <= 0.2


def made_up_crimes():
    """Code 1 by chance, code 2 with a planted run of repeats, codes 3 and 4 with few points."""
    rng = random.Random(6)
    spot = lambda: (round(34 + rng.uniform(0, 0.012), 4), round(-118 + rng.uniform(0, 0.012), 4))
    rows = [(str(i), "1", rng.randint(0, 300), *spot()) for i in range(150)]
    rows += [(str(i), "2", rng.randint(0, 300), *spot()) for i in range(110)]
    rows += [(f"r{i}", "2", 100 + i, 34.005, -117.9950) for i in range(12)]
    return rows + [("a", "3", 1, 34.0, -118.0), ("b", "3", 2, 34.0, -118.0), ("c", "4", 1, 34.0, -118.0)]


def test_addresses_written_differently(spark):
    rows = [("100 N MAIN ST",), ("100  n main st ",), ("100 MAIN ST",), ("100 N MAIN AV",), ("200 N MAIN ST",), ("5",), ("5 ",), (None,), (" ",)]
    found = {(r[0], r[1]): (round(r[2], 6), r[3], r[4]) for r in addresses.similar_addresses(incidents(spark, rows, "location"), 0.6).collect()}
    # '100 N MAIN ST' has 11 pieces, '100 MAIN ST' 9 of which 7 are shared; '100 N MAIN AV' shares 9 of 11.
    assert found == {("100 MAIN ST", "100 N MAIN ST"): (round(8 / 12, 6), 1, 2), ("100 N MAIN AV", "100 N MAIN ST"): (round(9 / 13, 6), 1, 2)}


def test_similar_addresses_match_all_pairs(spark):
    # Made-up addresses: digits in streets, no house number, notes behind the street, one set of pieces for several.
    rng = random.Random(3)
    houses = ["1", "15", "100", "500", "11110", "HOLLYWOODLAND", "AAAA", "\u00c91"]
    parts = ["N", "A", "AA", "AAAA", "AAAAA", "500", "5 0", "0 5TH", "MAIN", "MAINE", "ST", "AV", "NOTE SEE THE ALLEY BEHIND", "NOTE SEE THE ALLEY BESIDE", "\U0001f600X"]
    places = sorted({" ".join([rng.choice(houses), *rng.choices(parts, k=rng.randint(0, 4))]) for _ in range(1200)})
    pieces = {a: {a[i : i + 3] for i in range(max(len(a) - 2, 1))} for a in places}
    alike = lambda a, b: len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b])
    pairs = [(a, b) for a, b in combinations(places, 2) if a.split(" ")[0] == b.split(" ")[0]]
    table = spark.createDataFrame([(a,) for a in places], "location string")
    for least in (0.75, 0.5):
        found = [(r[0], r[1], round(r[2], 9)) for r in addresses.similar_addresses(table, least).collect()]
        assert sorted(found) == [(a, b, round(alike(a, b), 9)) for a, b in pairs if alike(a, b) >= least]


def test_streets_are_compared_once_for_all_house_numbers(spark, monkeypatch):
    compared, keep = [], addresses.materialized

    def counted(table):
        kept = keep(table)
        if "rarest" in kept.columns:
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(addresses, "materialized", counted)
    for houses in (2, 40):
        rows = [(f"{100 + n} {street}",) for n in range(houses) for street in ("N MADE UP AV", "MADE UP AV", "S OTHER ST")]
        assert addresses.similar_addresses(spark.createDataFrame(rows, "location string"), 0.6).count() == houses
    assert compared[0] == compared[1]
