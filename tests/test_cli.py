"""The command line lists jobs and stores a job's result."""

from blotter.__main__ import available_jobs, available_tasks, main
from blotter.sources.workspace import work_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_closure_rates" in listed and "weapon_mentions_by_station" in listed
    assert set(listed) == set(available_jobs() | available_tasks())


def test_stores_a_result(spark, root_tiny):
    out = work_dir(spark, "cli_test")
    assert main(["incident_count", root_tiny, out]) == 0
    stored = spark.read.parquet(out).collect()
    assert stored[0]["n_rows"] == spark.read.parquet(f"{root_tiny}/crime_2010_2019.parquet").count() + \
        spark.read.parquet(f"{root_tiny}/crime_2020_2025.parquet").count()
