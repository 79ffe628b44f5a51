"""Run one job from the command line.

    python -m souk JOB SOURCE_DIR [--out PATH] [--rows N]

JOB is any function of ``souk.jobs`` or ``souk.blocks``; SOURCE_DIR holds
the raw tables as ``<table>.parquet``.  With ``--out`` the result is written
as Parquet (replacing PATH); otherwise the first rows are printed.  Spark
settings come from the usual ``spark-submit`` / ``SPARK_*`` configuration;
set ``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from souk import blocks, jobs


def find_job(name: str):
    for module in (jobs, blocks):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m souk", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"souk-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
