"""Run one analysis job from the command line and write its result.

    python -m cartwheel rfm_scores /data/shop /out/rfm_scores
    python -m cartwheel revenue_trend /data/shop /out/trend --param grain=week --param periods=4
    python -m cartwheel --list

The job reads the tables of the data folder (``<table>.parquet``) and its
result is written as Parquet (or ``--format json|csv``), replacing the output
folder. The Spark session comes from the environment (``spark-submit`` or
``pyspark`` settings).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartwheel.plans import jobs

HELPERS = {"silver_models", "model_set"}


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in HELPERS)


def _parse_param(text: str) -> tuple[str, object]:
    key, sep, value = text.partition("=")
    if not sep:
        raise argparse.ArgumentTypeError(f"parameters are key=value, not {text!r}")
    for convert in (int, float):
        try:
            return key, convert(value)
        except ValueError:
            pass
    return key, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartwheel", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="output folder (replaced)")
    parser.add_argument("--param", action="append", default=[], type=_parse_param,
                        help="job parameter as key=value, e.g. as_of=2026-01-01")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_folder and args.output):
        parser.error("job, data_folder and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cartwheel-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data_folder, **dict(args.param))
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
