"""Run one report or job over a folder of tables from the command line.

    python -m clickpulse list
    python -m clickpulse top_products /data/shop
    python -m clickpulse product_changelog /data/shop --out /data/shop/product_history_export

With ``--out`` the result is written as Parquet; otherwise up to ``--show``
rows are printed.  The session is local unless ``--master`` names a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from clickpulse.plans import batch, serving
from clickpulse.session import build_session
from clickpulse.streaming import jobs as streams


def available() -> dict:
    """Every job taking (spark, folder), by name; streaming jobs shadow batch ones of the same name."""
    found = {}
    for module in (batch, serving, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    jobs = available()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
