"""Run one read-only job over a data folder and write its result.

    spark-submit --py-files homerange.zip homerange/__main__.py country_daily /data/mobility /reports/country_daily
    python -m homerange long_distance /data/mobility /reports/long_distance --format parquet

The job name is any public function of ``homerange.plans.jobs``; the
result is written with the given format (Parquet by default) to an output
folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from homerange.plans import jobs


def available_jobs() -> dict:
    """Public job functions of (spark, data folder), by name."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="homerange", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_folder")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"homerange-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_folder)
    result.write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()
