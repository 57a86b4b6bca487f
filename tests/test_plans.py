"""Physical plan shapes: pushdown, pruning, broadcasts, per-group limits, no Python in hot paths."""

import contextlib
import io

import pytest

from blotter import jobs
from blotter.plans import profiles
from blotter.sources.raw import INCIDENT_EXTRACTS, raw_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BUILT_IN_ONLY = [
    "victim_age_groups", "top_closure_rates", "top_closure_rates_lenient", "income_per_capita",
    "weapon_mentions_by_station", "weapon_incidents_by_station", "nearest_station_per_incident",
    "incidents_by_area_year", "mo_code_cooccurrence", "dedupe_incidents", "conflicting_incident_ids",
    "grid_hotspots", "area_crime_mix_similarity", "unknown_mo_codes", "incident_volume_forecast",
]


@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_no_python_in_built_in_reports(spark, root_tiny, name):
    plan = plan_of(getattr(jobs, name)(spark, root_tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_udf_report_uses_arrow_batches(spark, root_tiny):
    plan = plan_of(jobs.victim_age_groups_udf(spark, root_tiny))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_assault_filter_and_columns_reach_the_scan(spark, root_tiny):
    plan = plan_of(jobs.victim_age_groups(spark, root_tiny))
    assert "StringContains(crime_desc,AGGRAVATED ASSAULT)" in plan
    assert "ReadSchema: struct<crime_desc:string,victim_age:string>" in plan


def test_ranking_uses_per_group_limit(spark, root_tiny):
    plan = plan_of(jobs.top_closure_rates(spark, root_tiny))
    assert "WindowGroupLimit" in plan


def test_weapon_reports_broadcast_the_small_tables(spark, root_tiny):
    for name in ("weapon_mentions_by_station", "weapon_incidents_by_station"):
        plan = plan_of(getattr(jobs, name)(spark, root_tiny))
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan


def test_weapon_incidents_test_codes_in_place(spark, root_tiny):
    plan = plan_of(jobs.weapon_incidents_by_station(spark, root_tiny))
    assert "Generate" not in plan and "arrays_overlap" in plan


def test_nearest_station_needs_no_join(spark, root_tiny):
    plan = plan_of(jobs.nearest_station_per_incident(spark, root_tiny))
    for node in ("Join", "CartesianProduct", "Exchange hashpartitioning"):
        assert node not in plan.split("Subquery")[0]


def test_dedupe_combines_map_side(spark, root_tiny):
    plan = plan_of(jobs.dedupe_incidents(spark, root_tiny))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("report, n_dates", [(profiles.monthly_incident_counts, 1), (profiles.report_delay_by_area, 2)])
def test_each_date_is_parsed_once(spark, root_tiny, report, n_dates):
    plan = plan_of(report(raw_table(spark, root_tiny, INCIDENT_EXTRACTS[0])))
    assert plan.count("RLIKE") == n_dates


def _all_jobs():
    from blotter.__main__ import available_jobs

    return available_jobs()


@pytest.mark.parametrize("name", sorted(set(_all_jobs()) - {"victim_age_groups_udf"}))
def test_no_job_runs_python_per_row(spark, root_tiny, name):
    plan = plan_of(_all_jobs()[name](spark, root_tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_grouped_reports_combine_before_the_shuffle(spark, root_tiny):
    """Every aggregate of these reports is planned partial + final, so a key holding a large
    share of the rows is reduced inside each task before anything crosses the network."""
    names = ["victim_age_groups", "top_closure_rates", "incidents_by_area_year", "crime_mix_share",
             "weapon_mentions_by_station", "weapon_incidents_by_station", "conflicting_incident_ids",
             "top_mo_codes_per_crime_type", "mo_code_cooccurrence", "report_delay_by_area",
             "approx_distinct_incidents_by_area", "approx_report_delay_quantiles", "weapon_usage_by_area"]
    for name in names:
        plan = plan_of(getattr(jobs, name)(spark, root_tiny))
        finals = plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate")
        assert "partial_" in plan, name
        assert finals >= 2, name
