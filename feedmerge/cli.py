"""Command-line entry of the daily job: ``python -m feedmerge --input DIR --output DIR``.

Run it with ``spark-submit`` on a cluster (the session comes from the
submit settings) or directly for a local session. Both locations are
required; the output is replaced by a year-partitioned snapshot of the
unified film view of the input's five feed tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedmerge.plans.published import full_refresh


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="feedmerge", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the five feed tables")
    parser.add_argument("--output", required=True, help="folder to publish the year-partitioned film table to")
    parser.add_argument(
        "--delivered-files",
        action="store_true",
        help="the input holds the five delivered CSV/JSON files instead of the loaded feed tables",
    )
    parser.add_argument("--no-preview", action="store_true", help="do not print the 20-row preview")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("feedmerge-refresh").getOrCreate()
    full_refresh(spark, args.input, args.output, show=not args.no_preview, delivered_files=args.delivered_files)


if __name__ == "__main__":
    main()
