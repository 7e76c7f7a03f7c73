"""Command line: run one job over a data folder and write its table.

    python -m scoutlens list
    python -m scoutlens run build_feature_table --data /path/to/tables --out /path/to/output
"""

from __future__ import annotations

import argparse
import sys

from scoutlens.jobs import JOBS
from scoutlens.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scoutlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="output folder (must not exist yet)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the submitter's")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = get_session(master=args.master)
    JOBS[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
