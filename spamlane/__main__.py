"""Command line: run one job over a folder of input tables and write its result as parquet.

    spark-submit --py-files spamlane.zip spamlane/__main__.py mnb_batch_metrics /data/tables /data/out/mnb
    python -m spamlane mnb_batch_metrics /data/tables
    python -m spamlane --list

Cluster settings (master, memory, ``spark.checkpoint.dir`` for run folders) come from the Spark
configuration the job is submitted with.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spamlane.plans import codec_jobs, email_jobs, featurize_jobs, filter_jobs, learner_jobs, replay_jobs, report_jobs, text_jobs

MODULES = (email_jobs, text_jobs, featurize_jobs, learner_jobs, replay_jobs, codec_jobs, report_jobs, filter_jobs)


def jobs() -> dict:
    """Every documented public function of the job modules that takes (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and fn.__doc__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spamlane", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?", help="parquet folder for the result (default: print 20 rows)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {available[name].__doc__.strip().splitlines()[0]}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = SparkSession.builder.appName(f"spamlane-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
