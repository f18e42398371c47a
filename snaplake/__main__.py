"""Run one job from the command line.

    python -m snaplake JOB BASE_DIR [--out PATH] [--param NAME=VALUE ...]
    spark-submit snaplake/__main__.py JOB BASE_DIR ...

``BASE_DIR`` holds the input tables.  Parameters are passed to the job as
keyword arguments (integers when they look like integers, comma-separated
integers as a list).  With ``--out`` the result is written there as Parquet;
otherwise its row count and first rows are printed.
"""

from __future__ import annotations

import argparse
import sys


def _value(text: str):
    parts = text.split(",")
    if all(p.strip().lstrip("-").isdigit() for p in parts):
        numbers = [int(p) for p in parts]
        return numbers if len(parts) > 1 else numbers[0]
    return text


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from snaplake.jobs import JOBS

    parser = argparse.ArgumentParser(prog="snaplake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"snaplake {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
