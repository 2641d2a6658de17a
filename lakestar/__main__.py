"""Run a lakestar job from the command line.

    python -m lakestar run_etl /data/arrivals-2016 --out /lake/star
    python -m lakestar top_countries /data/arrivals-2016 --show 10
    spark-submit --py-files lakestar.zip lakestar/__main__.py refresh_month /data/2016-07 --out /lake/typed

The job name is any job of the ``lakestar.plans`` modules or of
``lakestar.streaming.arrivals``; cluster settings come from spark-submit.
Jobs that write receive ``--out`` as their output location.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

# Parameter names under which jobs take their output location.
_OUTPUT_PARAMETERS = ("root", "path", "folder", "store", "out_dir")

_MODULES = (
    "lakestar.plans.reports",
    "lakestar.plans.star",
    "lakestar.plans.checks",
    "lakestar.plans.sketches",
    "lakestar.plans.sinks",
    "lakestar.plans.warehouse",
    "lakestar.plans.refresh",
    "lakestar.plans.history",
    "lakestar.plans.stays",
    "lakestar.streaming.arrivals",
)


def find_job(name: str):
    """The job function called ``name``: first parameters (spark, data_dir)."""
    for module_name in _MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module_name:
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakestar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. run_etl or top_countries")
    parser.add_argument("data_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="output location for jobs that write")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"lakestar-{args.job}").getOrCreate()
    kwargs = {}
    if args.out:
        outputs = [p for p in inspect.signature(job).parameters if p in _OUTPUT_PARAMETERS]
        if not outputs:
            raise SystemExit(f"{args.job} does not write output")
        kwargs[outputs[0]] = args.out
    job(spark, args.data_dir, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
