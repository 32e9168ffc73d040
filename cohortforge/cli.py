"""Command-line entry point, for ``spark-submit`` or ``python -m cohortforge``.

    python -m cohortforge run --drop-zone /landing/drop-zone --lake /lake \\
        --date 2024-03-31 --codes /reference/icd10_codes.csv
    python -m cohortforge job split_distribution --root /data/exports [--out /reports/splits]
    python -m cohortforge register --lake /lake

``run`` loads the drop zone as bronze batch D, rebuilds silver snapshot D and
writes gold version D, printing the audit table; ``--layer`` runs one of the
three by itself.  ``job`` runs one named job over an export root and prints
every row as JSON, or writes the result as Parquet with ``--out``.
``register`` exposes the lake's layers as SQL tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortforge.plans import jobs
from cohortforge.plans.bronze import drop_zone_sources
from cohortforge.plans.run import LAYERS, StorageLayout, run_all_layers, run_layer
from cohortforge.sources import catalog


def named_jobs() -> dict:
    """Every public job of :mod:`cohortforge.plans.jobs` taking (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            found[name] = fn
    return found


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cohortforge", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="bronze load, silver cleaning and gold build for one date")
    run.add_argument("--drop-zone", required=True, help="folder holding one sub-folder of CSV exports per table")
    run.add_argument("--lake", required=True, help="storage root for bronze/, silver/ and gold/")
    run.add_argument("--date", required=True, help="batch, snapshot and version date, YYYY-MM-DD")
    run.add_argument("--codes", required=True, help="headered CSV of valid diagnosis codes (column 'code')")
    run.add_argument("--layer", choices=LAYERS, help="run only this layer")
    run.add_argument("--resume", action="store_true", help="go on after the last complete layer of a run that stopped")
    run.add_argument("--train", type=float, default=0.70)
    run.add_argument("--val", type=float, default=0.15)

    job = sub.add_parser("job", help="run one named job over an export root")
    job.add_argument("name", choices=sorted(named_jobs()))
    job.add_argument("--root", required=True, help="folder holding <table>.parquet for each exported table")
    job.add_argument("--out", help="write the result here as Parquet instead of printing it")

    reg = sub.add_parser("register", help="register bronze, silver and gold as SQL tables")
    reg.add_argument("--lake", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cohortforge-{args.command}").getOrCreate()
    if args.command == "run":
        layout = StorageLayout(args.lake)
        sources = drop_zone_sources(args.drop_zone)
        if args.layer:
            done = run_layer(spark, args.layer, layout, args.date, sources, args.codes, args.train, args.val)
            for item, rows in done.rows.items():
                print(args.layer, item, rows)
        else:
            audit = run_all_layers(spark, sources, layout, args.date, args.codes, args.train, args.val, resume=args.resume)
            for row in audit.collect():
                print(*row)
    elif args.command == "job":
        result = named_jobs()[args.name](spark, args.root)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            for row in result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toLocalIterator():
                print(row[0])
    else:
        layout = StorageLayout(args.lake)
        catalog.register_bronze(spark, layout.bronze)
        catalog.register_silver(spark, layout.silver)
        catalog.register_gold(spark, layout.gold)
    return 0


if __name__ == "__main__":
    sys.exit(main())
