"""Run one job from the command line and write its result as Parquet.

    python -m tablecraft.run shop.daily_status_counts /data/warehouse /data/out/daily_status_counts

The job is ``tablecraft.plans.<module>.run_<name>``, called with the session and the data folder. With
``--master`` a local session is started (for trials); otherwise the session configured by ``spark-submit`` is used.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tablecraft.session import configure, local_session


def resolve(job: str):
    module_name, _, name = job.partition(".")
    if not name:
        raise SystemExit("job must be <module>.<name>, e.g. shop.daily_status_counts")
    module = importlib.import_module(f"tablecraft.plans.{module_name}")
    fn = getattr(module, f"run_{name}", None)
    if fn is None:
        raise SystemExit(f"tablecraft.plans.{module_name} has no job {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--master", help="start a local session, e.g. 'local[8]'")
    args = parser.parse_args(argv)
    if args.master:
        spark = local_session("tablecraft", cores=args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        spark = configure(SparkSession.builder.getOrCreate())
    resolve(args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
