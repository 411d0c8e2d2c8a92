"""Command line: ``python -m rollcall <command> ...``.

Commands:

* ``load SOURCE WAREHOUSE``: build, audit and publish the warehouse from the
  raw tables in SOURCE; exits non-zero when an audit fails.
* ``report WAREHOUSE OUTPUT [--format F]``: run the reporting job on the
  newest published run and write the chart datasets.
* ``run SOURCE WAREHOUSE OUTPUT [--format F]``: load, then report on what was
  published; writes nothing downstream when the load fails.
* ``export SOURCE OUTPUT [--format F]``: chart datasets straight from the raw
  tables, without publishing a warehouse.
* ``payroll SOURCE PAYROLL``: release monthly timesheets to payroll, or hold them
  back with the records to correct.
* ``restate DELIVERY SOURCE STORE TAG``: land one delivery of newly received
  attendance records (a Parquet folder) and restate the months it touches.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from rollcall.operators.star import build_star, dim_employee, dim_shift, star_from_tables
from rollcall.plans import jobs
from rollcall.plans.payroll import payroll_release_run
from rollcall.plans.restatement import restate_months
from rollcall.schemas import RAW_ATTENDANCE
from rollcall.session import RECOMMENDED_CONF
from rollcall.sources import warehouse
from rollcall.sources.raw import read_raw_tables


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("rollcall").config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rollcall")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, target in (("load", "warehouse"), ("payroll", "payroll")):
        p = sub.add_parser(name)
        p.add_argument("source")
        p.add_argument(target)
    for name, args in (("report", ("warehouse", "output")),
                       ("run", ("source", "warehouse", "output")),
                       ("export", ("source", "output"))):
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
        p.add_argument("--format", default="parquet", choices=warehouse.EXPORT_FORMATS)
    p = sub.add_parser("restate")
    for a in ("delivery", "source", "store", "tag"):
        p.add_argument(a)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")

    spark = _session()
    try:
        if args.command == "load":
            jobs.attendance_etl_run(spark, args.source, args.warehouse).show(truncate=False)
        elif args.command == "report":
            star = star_from_tables(warehouse.read_published(spark, args.warehouse))
            jobs.dashboard_report_run(spark, star, args.output, args.format).show(truncate=False)
        elif args.command == "run":
            jobs.etl_and_dashboard_run(spark, args.source, args.warehouse, args.output,
                                       args.format).show(truncate=False)
        elif args.command == "export":
            star = build_star(read_raw_tables(spark, args.source))
            jobs.export_chart_datasets(spark, star, args.output, args.format).show(truncate=False)
        elif args.command == "payroll":
            raw = read_raw_tables(spark, args.source)
            payroll_release_run(spark, raw.attendance, dim_employee(raw.employees), dim_shift(raw.shifts),
                                args.payroll).groupBy("released").count().show()
        elif args.command == "restate":
            raw = read_raw_tables(spark, args.source)
            delivery = spark.read.schema(RAW_ATTENDANCE).parquet(args.delivery)
            restate_months(spark, delivery, raw.employees, raw.shifts, raw.departments,
                           args.store, args.tag).show(truncate=False)
    except jobs.LoadAuditError as err:
        logging.error("%s", err)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
