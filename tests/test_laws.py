"""Relations between reports, and file-handling behaviour of the readers and writers."""

import re

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.schemas import CENSUS_SCHEMA
from blotter.sources.files import read_csv, read_table, write_table
from blotter.sources.workspace import work_dir
from tests.test_plans import plan_of


def test_incident_counts_never_exceed_mentions(spark, root_small):
    mentions = dict((r[0], r[2]) for r in jobs.weapon_mentions_by_station(spark, root_small).collect())
    incidents = dict((r[0], r[2]) for r in jobs.weapon_incidents_by_station(spark, root_small).collect())
    for area, n in incidents.items():
        assert n <= mentions[area]


def test_closure_counts_add_up(spark, root_small):
    rates = jobs.closure_rates_by_area_year(spark, root_small)
    assert rates.where(F.col("n_closed") > F.col("n_total")).count() == 0
    from blotter.functions import strict_date
    from blotter.sources.raw import raw_incidents

    with_area_and_year = raw_incidents(spark, root_small).where(
        F.col("area_name").isNotNull() & strict_date("date_occ").isNotNull()
    )
    assert rates.agg(F.sum("n_total")).first()[0] == with_area_and_year.count()


def test_cumulative_totals_end_at_area_counts(spark, root_small):
    cumulative = jobs.cumulative_incidents_by_area(spark, root_small)
    last = cumulative.groupBy("area").agg(F.max_by("running_total", "month").alias("last"))
    totals = cumulative.groupBy("area").agg(F.sum("n_incidents").alias("n"))
    assert last.join(totals, "area").where(F.col("last") != F.col("n")).count() == 0


def test_crime_mix_shares_add_to_100(spark, root_small):
    shares = jobs.crime_mix_share(spark, root_small).groupBy("area").agg(F.sum("share_pct").alias("s"))
    assert shares.where(F.abs(F.col("s") - 100) > 1e-9).count() == 0


def _scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE))


def test_rates_read_each_extract_once(spark, root_tiny):
    assert _scans(plan_of(jobs.closure_rates_by_area_year(spark, root_tiny))) == 2


def test_audit_is_one_aggregate_per_table(spark, root_tiny):
    from blotter.plans import quality
    from blotter.sources.raw import raw_census

    assert _scans(plan_of(quality.audit_table("census", raw_census(spark, root_tiny)))) == 1


@pytest.fixture
def scratch(spark):
    return work_dir(spark, "file_tests")


def test_csv_binds_by_position_and_pads_short_rows(spark, scratch):
    # Made-up CSV text: a header with other names, a short row and an empty field.
    lines = ["zip,pop,age,m,f,hh,size", "00501,10,30.5,4,6,3,2.5", "90002,5", "90003,,NaN,1,1,0,"]
    path = f"{scratch}/census_csv"
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    rows = {r["zip_code"]: r for r in read_csv(spark, path, CENSUS_SCHEMA).collect()}
    assert rows["00501"]["total_population"] == 10 and rows["00501"]["avg_household_size"] == 2.5
    assert rows["90002"]["total_population"] == 5 and rows["90002"]["median_age"] is None
    assert rows["90003"]["total_population"] is None
    assert rows["90003"]["median_age"] != rows["90003"]["median_age"]


def test_second_write_replaces_the_first(spark, scratch):
    write_table(spark.range(10), scratch, "t")
    write_table(spark.range(3), scratch, "t")
    assert read_table(spark, scratch, "t").count() == 3


def test_one_aggregate_rate_equals_joined_counts(spark, root_small):
    from blotter.functions import strict_date
    from blotter.operators import count_where, rate_by
    from blotter.plans.reports import is_closed
    from blotter.sources.raw import raw_incidents

    rows = raw_incidents(spark, root_small).select(
        "area_name", F.year(strict_date("date_occ")).alias("year"), is_closed("status_desc").alias("closed")
    ).where(F.col("year").isNotNull() & F.col("area_name").isNotNull())
    keys = ["area_name", "year"]
    rates = rate_by(rows, keys, F.col("closed")).select(*keys, "n_total", "n_matching", "pct")
    closed = count_where(rows, keys, F.col("closed"))
    totals = rows.groupBy(*keys).agg(F.count("*").alias("n_total"))
    joined = totals.join(closed, keys).select(
        *keys, "n_total", "n_matching", (F.col("n_matching") / F.col("n_total") * 100).alias("pct")
    )
    assert rates.exceptAll(joined).count() == 0 and joined.exceptAll(rates).count() == 0
