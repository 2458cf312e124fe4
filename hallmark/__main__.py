"""Command line: run the inventory, demand and pricing studies over one folder of tables.

    python -m hallmark suite ROOT OUT

ROOT holds the chain's tables, OUT receives every study's tables. The exit
status is 1 when any study failed, so a scheduler sees the run as failed.
"""

from __future__ import annotations

import argparse
import sys

from hallmark.plans.studies import run_suite
from hallmark.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hallmark")
    sub = parser.add_subparsers(dest="command", required=True)
    suite = sub.add_parser("suite", help="run the inventory, demand and pricing studies in order")
    suite.add_argument("root", help="folder holding bill_lines.parquet, stock_counts.parquet and catalogue.parquet")
    suite.add_argument("out", help="folder for the studies' tables")
    args = parser.parse_args(argv)
    spark = build_session("hallmark-suite")
    try:
        outcomes, ok = run_suite(spark, args.root, args.out)
    finally:
        spark.stop()
    for job, position, succeeded in outcomes:
        print(f"{position}. {job}: {'ok' if succeeded else 'FAILED'}")
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())
