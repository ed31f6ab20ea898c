"""Command line: run a named analysis or the queued report requests.

    spark-submit --py-files epipanel.zip -m epipanel query NAME --tables DIR [--out DIR]
    python -m epipanel run-reports --tables DIR --out DIR
    python -m epipanel list

``query`` runs one function of ``epipanel.queries`` and writes its result as
Parquet to ``--out``, which must not exist yet (or shows 20 rows when no
folder is given).  Stored
tables, ledgers and stream progress go under ``spark.checkpoint.dir``, which
must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from epipanel import queries
from epipanel.session import build_session


def _names() -> list[str]:
    return sorted(
        n
        for n, f in vars(queries).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epipanel")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one named analysis")
    q.add_argument("name", choices=_names())
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    q.add_argument("--out", help="folder to write the result to, as Parquet")
    r = sub.add_parser("run-reports", help="run the queued report requests")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True, help="root folder of the requested exports")
    sub.add_parser("list", help="list the named analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_names()))
        return 0
    spark = build_session("epipanel")
    if args.command == "run-reports":
        queries.run_reports(spark, args.tables, out_root=args.out).show(200, truncate=False)
        return 0
    result = getattr(queries, args.name)(spark, args.tables)
    if args.out:
        # An existing folder is refused rather than replaced.
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
