"""Run one job over a folder of tables and write its result as parquet.

    spark-submit --py-files tidemark.zip tidemark/run.py anomaly_detector /data/feeds /data/out/alerts
    python -m tidemark.run compare_replica /data/feeds /data/out/compare
    python -m tidemark.run anomaly_detector_stream /data/feeds /data/out/now --param root=/data/work/detector
    python -m tidemark.run late_lines /data/feeds /data/out/late --param delay_s=3600

The job is looked up by name among the batch jobs (``tidemark.plans``) and the
streaming jobs (``tidemark.streaming.jobs``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import changes, detector, late, rates, replica
from tidemark.streaming import jobs, text_logs

MODULES = (detector, changes, replica, late, rates, jobs, text_logs)


def find_job(name: str):
    """The job of that name: a function of (spark, folder of tables or logs, ...) that one of the job modules defines."""
    for module in MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__:
            if list(inspect.signature(job).parameters)[:2] in (["spark", "tables_dir"], ["spark", "logs_dir"]):
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output (overwrite, append, ...)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a keyword argument of the job, e.g. delay_s=3600 (integers are converted)")
    args = parser.parse_args(argv)
    params = dict(_param(p) for p in args.param)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.tables_dir, **params).write.mode(args.mode).parquet(args.output)


def _param(text: str) -> tuple[str, object]:
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise SystemExit(f"--param needs NAME=VALUE, got {text!r}")
    try:
        return name, int(value)
    except ValueError:
        return name, value


if __name__ == "__main__":
    main()
