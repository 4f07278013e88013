"""Command line: list the jobs, or run one over a folder of tables.

    python -m rowtide list
    python -m rowtide run NAME TABLES_DIR [--out PATH] [--show N]

``run`` prints the first rows, or writes the whole result as Parquet to
``--out``.  The session comes from ``spark-submit`` when there is one; set
``spark.checkpoint.dir`` to a shared folder for the streaming and mutation
jobs on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rowtide.plans import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowtide")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:32s} {doc}")
        return 0

    spark = SparkSession.builder.appName(f"rowtide-{args.name}").getOrCreate()
    df = JOBS[args.name](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
