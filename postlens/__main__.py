"""Run one job over a database folder from the command line.

    python -m postlens list
    python -m postlens retweets.top_retweets /data/collection --show 30
    python -m postlens followers.follower_churn /data/collection --out /data/reports/churn

A job is ``<module>.<function>`` of ``postlens.plans``; it reads the tables of
the database folder and returns a DataFrame, which is shown or written as
Parquet to ``--out`` (a folder that must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from postlens import plans
from postlens.session import get_session


def jobs() -> dict[str, object]:
    """Every public function of the plans modules that takes (spark, root, ...)."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[f"{info.name}.{name}"] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of postlens.plans, or 'list'")
    parser.add_argument("root", nargs="?", help="database folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in available.items():
            print(f"{name:45s} {(inspect.getdoc(fn) or '').splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing database folder; see 'list'")
    spark = get_session(f"postlens {args.job}", master=args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
