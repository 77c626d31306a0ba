"""Run a job by name: ``python -m tessera JOB DATA_DIR [--out PATH] [--show N]``.

JOB is a job function of ``tessera.plans`` (for example ``seller_revenue_share``);
``python -m tessera --list`` prints them. Without ``--out`` the first rows are shown;
with it the result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import churn, names, sales, streams, text, trips
from tessera.session import build_session

MODULES = [sales, names, text, churn, trips, streams]


def jobs() -> dict[str, object]:
    """Job functions taking (spark, data_dir) as their first two parameters."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        print(f"unknown job or missing data folder: {args.job}", file=sys.stderr)
        return 2
    spark = build_session(f"tessera-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
