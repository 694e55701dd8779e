"""Run one job and write its result: ``python -m postfold JOB BASE_DIR OUTPUT``.

JOB is the name of a job function in :mod:`postfold.plans` or :mod:`postfold.streaming`
(for example ``coverage_report`` or ``load_by_postcode``), BASE_DIR the folder holding the
input tables, OUTPUT the folder the result is written to as Parquet. Under ``spark-submit``
the session comes from the submit settings; ``spark.checkpoint.dir`` should name a folder
shared by all executors.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from postfold.plans import capture_jobs, directory_jobs, feed_jobs, history_jobs, insight_jobs, load_jobs, report_jobs
from postfold.streaming import jobs as stream_jobs

JOB_MODULES = (feed_jobs, capture_jobs, directory_jobs, load_jobs, report_jobs, history_jobs, insight_jobs, stream_jobs)


def jobs() -> dict:
    """Every public job function, by name: functions of (spark, base_dir) defined in the job modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. coverage_report")
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--table", help="company table that a load continues, or creates when absent")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; one of: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"postfold {args.job}").getOrCreate()
    options = {"table_path": args.table} if args.table else {}
    available[args.job](spark, args.base_dir, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
