"""Command line: run one job on a data root, or one task between two folders.

    python -m blotter --list
    python -m blotter top_closure_rates /data/crime
    python -m blotter top_closure_rates /data/crime /out/top_closure_rates
    python -m blotter reports_on_stored_tables /raw/crime /warehouse/crime

With ``spark-submit``, pass this file's module path the same way.  A job's
result is shown, or written as Parquet to the output path, replacing what was
there.  A task stores its tables in the output folder and shows a summary.
"""

import argparse
import inspect
import sys
from types import ModuleType

from pyspark.sql import SparkSession

from blotter import jobs, tasks


def public_functions(module: ModuleType, parameters: list[str]) -> dict:
    """The functions that ``module`` defines with exactly these parameters, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == parameters
    }


def available_jobs() -> dict:
    """Every job of ``blotter.jobs``: public functions taking ``(spark, root)``."""
    return public_functions(jobs, ["spark", "root"])


def available_tasks() -> dict:
    """Every task of ``blotter.tasks``: public functions taking ``(spark, source, target)``."""
    return public_functions(tasks, ["spark", "source", "target"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job or task name (see --list)")
    parser.add_argument("root", nargs="?", help="data root holding the raw tables, or a task's source folder")
    parser.add_argument("output", nargs="?", help="folder to store the result as Parquet, or a task's target folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and tasks and exit")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not storing")
    args = parser.parse_args(argv)
    found, between = available_jobs(), available_tasks()
    if args.list:
        print("\n".join(sorted(found | between)))
        return 0
    if args.job not in found | between or not args.root:
        parser.error("give a job or task name from --list and a folder")
    if args.job in between and not args.output:
        parser.error(f"{args.job} needs a source and a target folder")
    spark = SparkSession.builder.appName(f"blotter {args.job}").getOrCreate()
    if args.job in between:
        between[args.job](spark, args.root, args.output).show(args.rows, truncate=False)
        return 0
    result = found[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
