"""Command line: list the jobs, or run one and write its result.

    python -m fletch list
    python -m fletch run clean_matches --data /data/tables --out /data/out/clean_matches
    python -m fletch run api_match_results --data ... --out ... --format csv
"""

from __future__ import annotations

import argparse

from fletch.plans.catalog import PARTITIONED, jobs
from fletch.session import build_session, checkpoint_dir
from fletch.sources import sinks


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fletch")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the stored tables")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.cmd == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master, args.shuffle_partitions)
    checkpoint_dir(spark)
    df = catalog[args.job](spark, args.data)
    if args.format == "csv":
        sinks.write_csv(df, args.out)
    elif args.format == "json":
        sinks.write_json(df, args.out)
    else:
        sinks.write_parquet(df, args.out, PARTITIONED.get(args.job))


if __name__ == "__main__":
    main()
