"""Laws of the jobs that write tables: partitioned store, upsert, quarantine, standardisation."""

from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import ingest, quality
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources.raw import raw_incidents, raw_table
from blotter.sources.workspace import work_dir
from tests.test_plans import plan_of


def test_store_by_year_prunes_partitions(spark, root_small):
    stored = jobs.store_incidents_by_year(spark, root_small)
    one_year = stored.where(F.col("occ_year") == 2015)
    assert "PartitionFilters: [isnotnull(occ_year" in plan_of(one_year)
    expected = ingest.with_occurrence_year(raw_incidents(spark, root_small)).where(F.col("occ_year") == 2015)
    assert one_year.exceptAll(expected).count() == 0 and expected.exceptAll(one_year).count() == 0
    nulls = stored.where(F.col("occ_year").isNull()).count()
    assert nulls == ingest.with_occurrence_year(raw_incidents(spark, root_small)).where("occ_year IS NULL").count()


def test_upsert_laws(spark, root_small):
    base = raw_table(spark, root_small, "crime_2010_2019")
    updates = raw_table(spark, root_small, "crime_2020_2025")
    out = work_dir(spark, "upsert_test")
    merged = ingest.upsert_incidents(spark, base, updates, out)
    ids = base.select("incident_id").union(updates.select("incident_id")).distinct().count()
    assert merged.count() == ids
    assert merged.select("incident_id").distinct().count() == ids
    new_ids = updates.select("incident_id").distinct()
    from_updates = merged.join(new_ids, "incident_id", "left_semi")
    assert from_updates.select(*INCIDENT_COLUMNS).exceptAll(updates.select(*INCIDENT_COLUMNS)).count() == 0
    from_base = merged.join(new_ids, "incident_id", "left_anti")
    assert from_base.select(*INCIDENT_COLUMNS).exceptAll(base.select(*INCIDENT_COLUMNS)).count() == 0
    again = ingest.upsert_incidents(spark, merged, updates, work_dir(spark, "upsert_test"))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_quarantine_splits_input_exactly(spark, root_small):
    incidents = raw_incidents(spark, root_small)
    out = work_dir(spark, "quarantine_test")
    quality.quarantine_invalid_incidents(incidents, out)
    clean = quality.clean_table(spark, out)
    held = quality.quarantine_table(spark, out)
    assert clean.count() + held.count() == incidents.count()
    both = clean.unionByName(held.select(*INCIDENT_COLUMNS))
    assert both.exceptAll(incidents).count() == 0 and incidents.exceptAll(both).count() == 0
    assert held.where(F.size("failed_checks") == 0).count() == 0


def test_standardized_schema(spark, root_small):
    table = jobs.standardize_incidents(spark, root_small)
    assert [f.name for f in table.schema.fields] == [
        "incident_id", "occurred_on", "reported_on", "occ_minute", "area", "crime_code", "victim_age",
        "closed", "mo_codes", "lat", "lon"]
    assert dict(table.dtypes)["mo_codes"] == "array<string>"
    assert table.where((F.col("lat") == 0) & (F.col("lon") == 0)).count() == 0


def test_partitioned_store_rebalances_by_year(spark, root_tiny):
    plan = plan_of(ingest.year_layout(raw_incidents(spark, root_tiny)))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "hashpartitioning(occ_year" in plan
