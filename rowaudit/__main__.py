"""Run one report or job from the command line.

    spark-submit -m rowaudit NAME TABLES_DIR [--out PATH] [--show N]
    python -m rowaudit load TABLES_DIR --csv FILE_OR_FOLDER ...
    python -m rowaudit --list

``TABLES_DIR`` holds one Parquet dataset per table (``timesheets.parquet`` and so on).
``load`` stores headered CSV files as its timesheet table.
With ``--out`` the result is written as Parquet; with ``--show`` the first rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rowaudit.plans.catalog import QUERIES
from rowaudit.plans.csv_load import load_timesheet_csv
from rowaudit.sources.storage import write_table
from rowaudit.sources.tables import TIMESHEETS, table_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowaudit", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="report or job name")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--csv", nargs="+", help="CSV files or folders for the load job")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list every report and job")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        for name, fn in sorted(QUERIES.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.name == "load" and args.tables_dir and args.csv:
        spark = SparkSession.builder.appName("rowaudit-load").getOrCreate()
        table = load_timesheet_csv(spark, args.csv, table_path(args.tables_dir, TIMESHEETS))
        print(f"{table.count()} rows loaded")
        return
    if args.name not in QUERIES or not args.tables_dir:
        parser.error("give a known NAME and a TABLES_DIR (see --list)")
    spark = SparkSession.builder.appName(f"rowaudit-{args.name}").getOrCreate()
    result = QUERIES[args.name](spark, args.tables_dir)
    if args.out:
        write_table(result, args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
