"""Run one job from the command line.

    python -m courtside <job> <data folder> [--out <folder>] [--show N]

With ``--out`` the result is written there as Parquet (replacing the folder); otherwise the
first rows are shown.  ``python -m courtside --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--window", type=int, default=25, help="matches per rolling value of full_analysis")
    parser.add_argument("--min-matches", type=int, default=50, help="fewest matches of a player in full_analysis")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    from courtside.plans.catalog import JOBS

    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = SparkSession.builder.appName(f"courtside-{args.job}").getOrCreate()
    own = {"window": args.window, "min_matches": args.min_matches} if args.job == "full_analysis" else {}
    df = JOBS[args.job](spark, args.folder, **own)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
