"""Command line: run the daily warehouse or any single job.

    spark-submit campuslake/__main__.py daily --landed /data/landed --out /data/warehouse --day 20260601
    python -m campuslake refresh --landed /data/landed --out /data/warehouse --landing-day 20260602
    python -m campuslake job top3_paying_members --landed /data/landed --out /data/reports/top3

``daily`` runs every layer for one day (resumable) and prints the summary;
``refresh`` adds one landing day to a warehouse that holds all earlier ones;
``job`` computes one job of :mod:`campuslake.plans.queries` and writes its
result as Parquet to ``--out`` (or shows it when ``--out`` is omitted).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from campuslake.plans import layers, queries
from campuslake.plans.refresh import landing_day_refresh
from campuslake.session import configure


def _jobs() -> dict:
    """Public functions of :mod:`campuslake.plans.queries` returning a DataFrame."""
    jobs = {}
    for name, fn in vars(queries).items():
        if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", "DataFrame | None"):
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campuslake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run every layer for one day")
    daily.add_argument("--landed", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--day", required=True)
    daily.add_argument("--strategy", default="broadcast", choices=layers.SALES_STRATEGIES, help="how the sales detail is joined")
    refresh = sub.add_parser("refresh", help="add one landing day to the warehouse")
    refresh.add_argument("--landed", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--landing-day", required=True)
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--landed", required=True)
    job.add_argument("--out")
    job.add_argument("--day")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"campuslake-{args.command}").getOrCreate())
    if args.command == "daily":
        summary = layers.warehouse_daily_run(spark, args.landed, args.out, args.day, strategy=args.strategy)
        summary.orderBy("table", "dt", "dn").show(1000, False)
        return
    if args.command == "refresh":
        landing_day_refresh(spark, args.landed, args.out, args.landing_day).orderBy("table", "dt", "dn").show(1000, False)
        return
    fn = _jobs()[args.name]
    kwargs = {"day": args.day} if args.day and "day" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.landed, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, False)


if __name__ == "__main__":
    main()
