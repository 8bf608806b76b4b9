"""Run one job from the command line.

    python -m encore plans.model.top_recommendations /data/listening \\
        --out /data/exports/top_recommendations

or, on a cluster, ``spark-submit --py-files encore.zip encore/__main__.py ...``
with the same arguments.  The job is named by its module path inside the
package and must take ``(spark, data_dir)``.  The result is written as
Parquet to ``--out``, which must not exist yet, or only counted when no
output is given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve_job(name: str):
    module_name, _, func_name = name.rpartition(".")
    if not module_name.startswith("plans.") and not module_name.startswith("streaming."):
        raise SystemExit(f"{name}: jobs live in encore.plans or encore.streaming")
    module = importlib.import_module(f"encore.{module_name}")
    job = getattr(module, func_name, None)
    if job is None or not callable(job):
        raise SystemExit(f"{name}: no such job")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="e.g. plans.prepare.prepare_dataset")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (a new path)")
    args = parser.parse_args(argv)

    job = resolve_job(args.job)
    spark = SparkSession.builder.appName(f"encore {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
