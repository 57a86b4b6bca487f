"""Approximate, sampled and model outputs checked against exact answers and held-out data."""

import itertools
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import models
from blotter.plans.reports import is_closed
from blotter.sources.raw import raw_incidents


@pytest.fixture(scope="module")
def exact_delays(duck_small):
    from blotter.plans import sql_text as q

    return duck_small.execute(f"""
        SELECT {q.area_key()} AS area, CAST({q.strict_date('date_reported')} - {q.strict_date('date_occ')} AS INTEGER) AS d
        FROM {q.INCIDENTS} i WHERE {q.area_key()} IS NOT NULL
          AND {q.strict_date('date_reported')} IS NOT NULL AND {q.strict_date('date_occ')} IS NOT NULL
    """).df()


def _rank_ok(values: pd.Series, answer: float, q: float, tolerance: float = 0.01) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_approx_distinct_within_five_percent(spark, root_small, duck_small):
    from blotter.plans import sql_text as q

    exact = dict(duck_small.execute(
        f"SELECT {q.area_key()} a, count(DISTINCT incident_id) FROM {q.INCIDENTS} i WHERE a IS NOT NULL GROUP BY a"
    ).fetchall())
    approx = dict(jobs.approx_distinct_incidents_by_area(spark, root_small).collect())
    assert approx.keys() == exact.keys()
    for area, n in exact.items():
        assert abs(approx[area] - n) <= 0.05 * n


def test_approx_delay_quantiles_within_rank_tolerance(spark, root_small, exact_delays):
    result = jobs.approx_report_delay_quantiles(spark, root_small).collect()
    assert {r["area"] for r in result} == set(exact_delays["area"])
    for r in result:
        values = exact_delays.loc[exact_delays["area"] == r["area"], "d"]
        assert _rank_ok(values, r["p50_delay_days"], 0.5)
        assert _rank_ok(values, r["p90_delay_days"], 0.9)


def test_approx_top_codes_thresholds(spark, root_small, duck_small):
    from blotter.plans import sql_text as q

    counts = dict(duck_small.execute(
        f"SELECT t, count(*) FROM (SELECT unnest({q.tokens()}) t FROM {q.INCIDENTS} i) GROUP BY t").fetchall())
    total = sum(counts.values())
    reported = dict(jobs.approx_top_mo_codes(spark, root_small).collect())
    for token, n in counts.items():
        if n >= 0.01 * total:
            assert token in reported
        if n < 0.005 * total:
            assert token not in reported
    for token, est in reported.items():
        assert abs(est - counts[token]) <= 0.001 * total


def test_approx_distance_median(spark, root_small, duck_small):
    from blotter.plans import geo

    exact = duck_small.execute(geo.INCIDENT_STATION_DISTANCE_SQL).df().dropna(subset=["distance_km"])
    for r in jobs.approx_distance_median_by_division(spark, root_small).collect():
        values = exact.loc[exact["area_name"] == r["area_name"], "distance_km"]
        assert _rank_ok(values.round(9), round(r["median_km"], 9), 0.5)


def test_sample_laws(spark, root_small):
    sample = jobs.sample_incidents_by_area(spark, root_small)
    again = jobs.sample_incidents_by_area(spark, root_small)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    from blotter.functions import area_key

    incidents = raw_incidents(spark, root_small)
    sizes = dict(incidents.groupBy(area_key("area_name").alias("a")).count().where("a IS NOT NULL").collect())
    taken = dict(sample.groupBy(area_key("area_name").alias("a")).count().collect())
    for area, n in sizes.items():
        k = taken.get(area, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(incidents).count() == 0


def _auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().values
    positive = pd.Series(labels).astype(bool).values
    n1, n0 = positive.sum(), (~positive).sum()
    return (ranks[positive].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_closure_prediction_auc(spark, root_small):
    incidents = raw_incidents(spark, root_small)
    scored = models.train_and_score(incidents, is_closed("status_desc"), "p_closed", with_label=True).toPandas()
    assert scored["p_closed"].between(0, 1).all()
    assert _auc(scored["p_closed"], scored["label"]) >= 0.55
    assert jobs.closure_prediction(spark, root_small).count() == len(scored)


def test_weapon_prediction_auc(spark, root_small):
    incidents = raw_incidents(spark, root_small)
    scored = models.train_and_score(incidents, models.weapon_label(), "p_weapon", with_label=True).toPandas()
    assert scored["p_weapon"].between(0, 1).all()
    assert _auc(scored["p_weapon"], scored["label"]) >= 0.75


def test_kmeans_sizes_cover_located_incidents(spark, root_small):
    from blotter.functions import located

    clusters = jobs.kmeans_incident_hotspots(spark, root_small).collect()
    assert len(clusters) == models.HOTSPOT_CLUSTERS
    n_located = raw_incidents(spark, root_small).where(located("lat", "lon")).count()
    assert sum(r["n_incidents"] for r in clusters) == n_located


def test_age_imputation_on_held_out_ages(spark, root_small):
    """Held-out recorded ages are hidden, imputed and compared with the truth.

    In these tables the other fields carry no information about the age, so
    the best achievable error is that of the training ages' median; the
    imputation must come within 1% of it and give every row an age.
    """
    from blotter.functions import recorded_age

    incidents = raw_incidents(spark, root_small).withColumn("__rid", F.monotonically_increasing_id())
    hide = F.xxhash64("__rid") % 5 == 0
    known = incidents.where(recorded_age("victim_age").isNotNull())
    held = known.where(hide)
    train_median = known.where(~hide).select(F.median(recorded_age("victim_age"))).first()[0]
    masked = incidents.withColumn(
        "victim_age", F.when(hide, F.lit("0")).otherwise(F.col("victim_age"))
    ).withColumn("incident_id", F.col("__rid").cast("string"))
    imputed = models.victim_age_imputation(masked)
    assert imputed.where(F.col("age").isNull()).count() == 0
    truth = held.select(F.col("__rid").cast("string").alias("incident_id"),
                        recorded_age("victim_age").alias("true_age"))
    joined = truth.join(imputed, "incident_id").toPandas()
    model_error = (joined["age"] - joined["true_age"]).abs().mean()
    baseline_error = (float(train_median) - joined["true_age"]).abs().mean()
    assert model_error <= baseline_error * 1.01


def test_volume_forecast_on_held_out_months(spark, root_small):
    forecast = jobs.incident_volume_forecast(spark, root_small)
    months = {r["month"] for r in forecast.select("month").distinct().collect()}
    assert len(months) == models.FORECAST_MONTHS
    assert forecast.where(F.col("forecast_incidents") < 0).count() == 0
    # Held-out check at sf0.1, where monthly counts are large enough to compare: fit on data
    # before the last six months, compare with those months, against the mean of each area's
    # whole history as the naive forecast.
    from blotter.functions import strict_date
    from tests.conftest import data_root

    incidents = raw_incidents(spark, data_root("sf0.1"))
    cut = incidents.where(strict_date("date_occ") < F.lit("2024-07-01").cast("date"))
    predicted = models.incident_volume_forecast(cut).toPandas()
    assert set(predicted["month"]) == {f"2024-{m:02d}" for m in range(7, 13)}
    actual = models.monthly_area_counts(incidents).withColumn(
        "month", F.date_format("month_start", "yyyy-MM")).toPandas()
    merged = predicted.merge(actual, on=["area", "month"], how="left").fillna({"n": 0})
    model_error = (merged["forecast_incidents"] - merged["n"]).abs().mean()
    flat = actual[actual["month"] < "2024-07"].groupby("area")["n"].mean().rename("flat")
    merged = merged.join(flat, on="area")
    baseline_error = (merged["flat"] - merged["n"]).abs().mean()
    assert model_error < baseline_error


def test_volume_forecast_learns_the_yearly_rhythm(spark):
    """It beats the mean of the last four years at several ends of the data."""
    from blotter.functions import strict_date
    from blotter.sources.raw import raw_table
    from tests.conftest import data_root

    incidents = raw_table(spark, data_root("sf0.1"), "crime_history")
    actual = models.monthly_area_counts(incidents).toPandas()
    actual["month_start"] = pd.to_datetime(actual["month_start"])
    for end in ("2021-10-01", "2023-02-01", "2024-06-01"):
        predicted = models.incident_volume_forecast(incidents.where(strict_date("date_occ") < F.lit(end).cast("date"))).toPandas()
        first = pd.Timestamp(end)
        before = actual[(actual["month_start"] < first) & (actual["month_start"] >= first - pd.DateOffset(months=48))]
        recent = before.groupby("area")["n"].sum().rename("recent") / 48
        actual["month"] = actual["month_start"].dt.strftime("%Y-%m")
        merged = predicted.merge(actual, on=["area", "month"], how="left").fillna({"n": 0}).join(recent, on="area")
        assert len(merged) == 6 * predicted["area"].nunique()
        assert (merged["forecast_incidents"] - merged["n"]).abs().mean() < 0.7 * (merged["recent"] - merged["n"]).abs().mean()


def test_volume_forecast_of_a_regular_year(spark):
    """Ten incidents in every July and two in other months come back; a new area keeps its only count."""
    from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA

    def row(area, year, month):
        day = f"{month:02d}/01/{year} 12:00:00 AM"
        given = {"incident_id": "1", "area_name": area, "date_occ": day, "date_reported": day}
        return tuple(given.get(c) for c in INCIDENT_COLUMNS)

    months = [(year, month) for year in range(2015, 2020) for month in range(1, 13)] + [(2020, m) for m in range(1, 5)]
    rows = [row("Old", *m) for m in months for _ in range(10 if m[1] == 7 else 2)] + [row("New", 2020, 4)] * 3
    found = {(r["area"], r["month"]): round(r["forecast_incidents"], 6) for r in models.incident_volume_forecast(spark.createDataFrame(rows, INCIDENT_SCHEMA)).collect()}
    old = [found["OLD", f"2020-{m:02d}"] for m in range(5, 11)]
    assert old == [10 if m == 7 else 2 for m in range(5, 11)]
    assert found["NEW", "2020-05"] == 3 and len(found) == 12


def test_age_imputation_uses_the_kind_of_crime(spark):
    """Where ages go with the crime, hidden ages are estimated clearly better than by the overall median."""
    from blotter.functions import recorded_age
    from blotter.sources.raw import raw_table
    from tests.conftest import data_root

    incidents = raw_table(spark, data_root("sf0.1"), "crime_history").where(recorded_age("victim_age").isNotNull())
    hide = F.xxhash64("incident_id") % 5 == 0
    median = incidents.where(~hide).select(F.median(recorded_age("victim_age"))).first()[0]
    truth = incidents.where(hide).select("incident_id", recorded_age("victim_age").alias("truth")).dropDuplicates(["incident_id"])
    imputed = models.victim_age_imputation(incidents.withColumn("victim_age", F.when(hide, "0").otherwise(F.col("victim_age"))))
    errors = truth.join(imputed, "incident_id").agg(F.avg(F.abs(F.col("age") - F.col("truth"))), F.avg(F.abs(F.lit(median) - F.col("truth")))).first()
    assert errors[0] < 0.95 * errors[1]


def test_frequent_code_sets_match_brute_force(spark, root_small, duck_small):
    from blotter.plans import sql_text as q

    baskets = [set(b) for (b,) in duck_small.execute(
        f"SELECT list_distinct({q.tokens()}) FROM {q.INCIDENTS} i WHERE len({q.tokens()}) > 0").fetchall()]
    n = len(baskets)
    expected = {}
    frequent = {frozenset([t]) for b in baskets for t in b}
    size = 1
    while frequent:
        counts = {s: sum(1 for b in baskets if s <= b) for s in frequent}
        kept = {s: c for s, c in counts.items() if c * 100 >= n}
        expected.update(kept)
        size += 1
        items = sorted({t for s in kept for t in s})
        frequent = {frozenset(c) for c in itertools.combinations(items, size)
                    if all(frozenset(sub) in kept for sub in itertools.combinations(c, size - 1))}
    actual = {frozenset(r["itemset"]): r["n_rows"] for r in jobs.frequent_mo_code_sets(spark, root_small).collect()}
    assert actual == expected
