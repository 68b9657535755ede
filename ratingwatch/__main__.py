"""Run one query or job on a folder of tables.

    python -m ratingwatch drift_report /data/warehouse
    python -m ratingwatch monitor_drift /data/warehouse --out /data/reports/drift
    python -m ratingwatch --list

Read-only queries come from ``ratingwatch.plans.queries``, writing jobs from
``ratingwatch.plans.runs``.  The result is shown, or written as Parquet with
``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratingwatch.plans import queries, runs
from ratingwatch.session import build_session

_HELPERS = {"tables", "work_store"}


def available() -> dict:
    out = {}
    for module in (queries, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratingwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?", help="query or job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet file per table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    names = available()
    if args.list:
        print("\n".join(sorted(names)))
        return 0
    if not args.query or not args.data_dir or args.query not in names:
        parser.error(f"name one of: {', '.join(sorted(names))}; and a data folder")
    spark = build_session(args.master)
    result = names[args.query](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
