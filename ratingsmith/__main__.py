"""Command line for the two batch jobs.

    python -m ratingsmith prepare   --reviews PATH --output PATH [--strict] [--min-support K]
                                    [--format parquet|json] [--reports PATH]
    python -m ratingsmith recommend --ratings PATH --output PATH [--catalog PATH]
                                    [--catalog-format parquet|json] [--n 10] [--users 10]
                                    [--exclude-seen]

The same module can be given to ``spark-submit``. The session comes from
``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are whatever the launcher configures. ``prepare``
exits with status 2 and names the failed rules when the quality gate fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ratingsmith.operators.quality import QualityGateError
from ratingsmith.plans.jobs import prepare_ratings_job, recommend_items_job


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratingsmith")
    jobs = parser.add_subparsers(dest="job", required=True)
    prep = jobs.add_parser("prepare", help="raw reviews to a validated ratings table")
    prep.add_argument("--reviews", required=True)
    prep.add_argument("--output", required=True)
    prep.add_argument("--format", default="parquet")
    prep.add_argument("--min-support", type=int, default=5)
    prep.add_argument("--strict", action="store_true", help="keep the k-core and gate on support")
    prep.add_argument("--reports", default=None, help="folder for profile, histogram and gate report")
    rec = jobs.add_parser("recommend", help="tune ALS and write titled top-N lists")
    rec.add_argument("--ratings", required=True)
    rec.add_argument("--output", required=True)
    rec.add_argument("--catalog", default=None)
    rec.add_argument("--catalog-format", default="parquet")
    rec.add_argument("--n", type=int, default=10)
    rec.add_argument("--users", type=int, default=10)
    rec.add_argument("--exclude-seen", action="store_true", help="never list an item the user rated")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the process exit status."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ratingsmith-{args.job}").getOrCreate()
    if args.job == "prepare":
        try:
            result = prepare_ratings_job(
                spark,
                args.reviews,
                args.output,
                min_support=args.min_support,
                strict=args.strict,
                fmt=args.format,
                report_dir=args.reports,
            )
        except QualityGateError as err:
            print(err, file=sys.stderr)
            return 2
        print(f"wrote {args.output}: {result.profile}")
        return 0
    result = recommend_items_job(
        spark,
        args.ratings,
        args.catalog,
        args.output,
        n=args.n,
        n_users=args.users,
        catalog_fmt=args.catalog_format,
        exclude_seen=args.exclude_seen,
    )
    print(f"wrote {result.tuning_path} and {result.recommendations_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
