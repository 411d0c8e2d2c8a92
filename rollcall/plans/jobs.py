"""End-to-end jobs: the warehouse load, the reporting job, and chart exports.

* :func:`attendance_etl_run` reads the raw tables with declared schemas, builds
  the star, writes it into a new run folder, audits what was written, and
  publishes it (completion marker last) only when every audit is clean.
* :func:`dashboard_report_run` computes the four reports on a star, logs the
  top-list warnings without stopping, and writes the five chart datasets.
* :func:`etl_and_dashboard_run` chains the two, reporting only on what the load
  published.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rollcall.operators import quality
from rollcall.operators.star import (FACT_COLUMNS, NUMBERED_COLUMNS, Star, build_star, in_buckets,
                                     number_facts, resolve_facts, star_from_tables)
from rollcall.plans import charts, reports, validation
from rollcall.plans.measures import partial_sums
from rollcall.plans.quarantine import set_aside
from rollcall.sources import warehouse
from rollcall.sources.raw import RawTables, read_raw_tables
from rollcall.sources.staging import stored

log = logging.getLogger("rollcall")

LOAD_SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published", T.BooleanType()),
])
DATASET_SUMMARY = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
EXPORT_SUMMARY = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
CHART_DATASETS = ("monthly_trend", "status_distribution", "shift_lateness",
                  "lateness_leaderboard", "weekday_heatmap")


#: Table of a run that lists the raw records it leaves out.
QUARANTINE = "load_quarantine"


class LoadAuditError(RuntimeError):
    """A load whose audits found problems; nothing was published.

    ``findings`` counts them by audit; ``store`` is the folder that holds them all,
    one table for each audit.
    """

    def __init__(self, message: str, summary: DataFrame, findings: dict[str, int], store: str):
        super().__init__(message)
        self.store = store
        self.summary = summary
        self.findings = findings


def audit_warehouse(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four constraint audits a load must pass before publishing."""
    return {
        "audit_primary_key": quality.audit_primary_key(tables),
        "audit_not_null": quality.audit_not_null(tables),
        "audit_foreign_keys": quality.audit_foreign_keys(tables),
        "audit_lengths": quality.audit_lengths(tables),
    }


def write_star(spark: SparkSession, raw: RawTables, folder: str) -> dict[str, DataFrame]:
    """Build the five warehouse tables, write them into ``folder`` and read them back.

    Dimensions come first: the facts are resolved against the written copies and
    stored while they are numbered, so no part of the star is computed twice.
    """
    dims = {n: t for n, t in build_star(raw).tables().items() if n != "fact_attendance"}
    warehouse.write_tables(dims, folder)
    written = warehouse.read_tables(spark, folder, list(dims))
    resolved = resolve_facts(in_buckets(raw.attendance), written["dim_employee"], written["dim_shift"],
                             written["dim_department"]).select(*NUMBERED_COLUMNS[:-3])
    fact = number_facts(resolved, written["dim_date"], stage=lambda ranked: stored(ranked, "resolved-facts")).select(*FACT_COLUMNS)
    warehouse.write_tables({"fact_attendance": fact}, folder)
    return warehouse.read_tables(spark, folder)


def attendance_etl_run(spark: SparkSession, source_dir: str, warehouse_dir: str,
                       strict: bool = True, quarantine: bool = False) -> DataFrame:
    """Load the warehouse from the raw tables and publish it as one new run.

    Returns one row per table with its row count and whether the run was
    published. When an audit finds anything, the run is removed, the previous
    published run stays the newest readable one, and (``strict``) a
    :class:`LoadAuditError` with their counts and the folder that holds them is raised.

    With ``quarantine``, records that the audits would find are left out and
    published beside the tables as ``load_quarantine``, with the reason for each.
    """
    raw, rejected = read_raw_tables(spark, source_dir), None
    if quarantine:
        raw, rejected = set_aside(raw)
    run_id = warehouse.new_run_id()
    folder = warehouse.run_folder(warehouse_dir, run_id)
    try:
        written = write_star(spark, raw, folder)
        if quarantine:
            warehouse.write_tables({QUARANTINE: rejected}, folder)
    except Exception:
        warehouse.remove_own_folder(spark, folder)
        raise
    tables = written | ({QUARANTINE: spark.read.parquet(f"{folder}/{QUARANTINE}")} if quarantine else {})
    counts = warehouse.run_concurrently({name: df.count for name, df in tables.items()})
    # Every finding is stored beside the runs, where it outlives a load that fails.
    audits = audit_warehouse(written)
    store = f"{warehouse_dir.rstrip('/')}/findings/{run_id}"
    warehouse.write_tables(audits, store)
    found = warehouse.run_concurrently(
        {name: spark.read.schema(audit.schema).parquet(f"{store}/{name}").count for name, audit in audits.items()})
    findings = {name: n for name, n in found.items() if n}
    published = not findings
    if published:
        warehouse.write_marker(spark, folder)
    else:
        warehouse.remove_own_folder(spark, folder)
    summary = spark.createDataFrame(
        [(name, counts[name], published) for name in tables], LOAD_SUMMARY)
    if not published:
        message = (f"warehouse load not published; findings are stored in {store}: "
                   + ", ".join(f"{name} {n}" for name, n in findings.items()))
        log.error(message)
        if strict:
            raise LoadAuditError(message, summary, findings, store)
    return summary


def _warn_top_list(top: DataFrame) -> None:
    # The top list is bounded (k rows), so inspecting it on the driver is safe.
    codes = quality.audit_duplicate_codes(top).collect()
    if codes:
        log.warning("repeated employee codes on the lateness list: %s",
                    [r["employee_code"] for r in codes])
    conflicts = quality.audit_department_conflicts(top).collect()
    if conflicts:
        log.warning("names under several departments on the lateness list: %s",
                    sorted({r["employee_name"] for r in conflicts}))


#: What the monthly, daily and shift reports group by, and the employee report.
CALENDAR_KEYS = ["year", "month_name", "work_date", "day_name", "department", "shift_code", "description"]
PERSON_KEYS = ["employee_id", "employee_code", "employee_name", "employee_department", "job_title"]


def chart_datasets(star: Star, by_day: DataFrame, people: Star) -> dict[str, DataFrame]:
    """The five chart datasets of the dashboard, as lazy DataFrames.

    ``by_day`` and the facts of ``people`` are facts or their partial sums.
    """
    monthly = reports.monthly_summary(by_day)
    daily = reports.daily_attendance(by_day)
    top = reports.employee_stats(people.facts)
    shifts = reports.shift_stats(by_day)
    departments = [r[0] for r in star.dim_department.select("department")
                   .where(F.col("department").isNotNull()).distinct().collect()]
    return {
        "monthly_trend": charts.monthly_trend(monthly),
        "status_distribution": charts.status_distribution(monthly),
        "shift_lateness": charts.shift_lateness(shifts),
        "lateness_leaderboard": validation.lateness_leaderboard(people, top),
        "weekday_heatmap": charts.weekday_heatmap(daily, departments),
    }


def dashboard_report_run(spark: SparkSession, star: Star, output_dir: str,
                         fmt: str = "parquet") -> DataFrame:
    """Compute the reports, log top-list warnings, write the five chart
    datasets into ``output_dir/<dataset>`` and return their row counts."""
    # The facts are read twice, once for each set of sums; every report rolls up one of them.
    sums = warehouse.run_concurrently(
        {name: (lambda name=name, keys=keys: stored(partial_sums(star.facts, keys), name))
         for name, keys in (("sums-by-day", CALENDAR_KEYS), ("sums-by-person", PERSON_KEYS))})
    people = replace(star, facts=sums["sums-by-person"])
    _warn_top_list(reports.employee_stats(people.facts))

    def write_and_count(name: str, df: DataFrame) -> int:
        path = f"{output_dir.rstrip('/')}/{name}"
        warehouse.write_dataset(df, path, fmt)
        return warehouse.read_dataset(spark, path, fmt).count()

    written = warehouse.run_concurrently(
        {name: (lambda name=name, df=df: write_and_count(name, df))
         for name, df in chart_datasets(star, sums["sums-by-day"], people).items()})
    return spark.createDataFrame(list(written.items()), DATASET_SUMMARY)


def export_chart_datasets(spark: SparkSession, star: Star, target_dir: str,
                          fmt: str = "parquet") -> DataFrame:
    """Write the five chart datasets in ``fmt`` (parquet, csv or json), one
    folder each, replacing earlier output; return dataset, format and rows."""
    written = dashboard_report_run(spark, star, target_dir, fmt)
    return written.select("dataset", F.lit(fmt).alias("format"), "row_count")


def etl_and_dashboard_run(spark: SparkSession, source_dir: str, warehouse_dir: str,
                          output_dir: str, fmt: str = "parquet", quarantine: bool = False) -> DataFrame:
    """The load, then the reporting job on the run it published. A load that
    does not publish raises its error and writes no chart dataset."""
    attendance_etl_run(spark, source_dir, warehouse_dir, strict=True, quarantine=quarantine)
    star = star_from_tables(warehouse.read_published(spark, warehouse_dir))
    return dashboard_report_run(spark, star, output_dir, fmt)
