"""Restating the monthly summary for months that late records touch.

Records keep arriving after their month has been reported. Each run lands the
newly received records, finds the months they fall in, recomputes those
months from every landed record, and replaces exactly those months' stored
rows. Stored months nobody touched are left as they were, and after any number
of runs the stored table equals a full recomputation.

Layout under ``store_dir``:

* ``records/run=<tag>/year=Y/month=M`` landed valid records. A run overwrites
  its own tag, so rerunning after a stop does not land records twice; reads
  keep one row per ``src_ord`` in case runs overlap.
* ``runs/<id>`` what one restatement stored: ``months``, the months it
  recomputed, and ``monthly_summary``, their rows. Its marker is written last, and
  readers take each month from the newest run that has one. A month therefore
  switches from old to new at once, and a run that stops part way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rollcall.operators.star import dim_department, dim_employee, dim_shift, resolve_facts, \
    valid_records
from rollcall.plans import reports
from rollcall.schemas import RAW_ATTENDANCE
from rollcall.sources import warehouse


LANDED = T.StructType([*RAW_ATTENDANCE.fields, T.StructField("year", T.IntegerType()),
                       T.StructField("month", T.IntegerType())])

#: Tables of a restatement run.
MONTHS, SUMMARY = "months", "monthly_summary"
STORED = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("month_label", "month_name")],
    T.StructField("year", T.IntegerType()), T.StructField("department", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("records", "on_time", "late", "absent", "on_leave")],
    *[T.StructField(c, T.DoubleType()) for c in ("avg_late_min", "avg_overtime_min", "attendance_pct")]])


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records; the declared schema also reads a delivery that left no files."""
    return spark.read.schema(LANDED).parquet(folder)


def restate_months(spark: SparkSession, new_records: DataFrame, employees: DataFrame,
                   shifts: DataFrame, departments: DataFrame, store_dir: str,
                   run_tag: str) -> DataFrame:
    """Land ``new_records`` under ``run_tag`` and rewrite the touched months.

    Returns the stored monthly summary (all months), in report order.
    """
    store_dir = store_dir.rstrip("/")
    valid = valid_records(new_records).select(
        *[F.col(c).cast("string").alias(c) if c == "work_date" else F.col(c)
          for c in RAW_ATTENDANCE.fieldNames()],
        F.year("work_date").alias("year"), F.month("work_date").alias("month"))
    (valid.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "month").parquet(f"{store_dir}/records/run={run_tag}"))
    # At most one row per calendar month; as a filter on the partition columns the
    # list keeps untouched months' files from being read.
    month = F.col("year") * 12 + F.col("month")
    touched = [r[0] for r in _landed(spark, f"{store_dir}/records/run={run_tag}").select(month).distinct().collect()]
    if not touched:
        return read_monthly_summary(spark, store_dir)
    month_records = (_landed(spark, f"{store_dir}/records").where(month.isin(touched))
                     .dropDuplicates(["src_ord"]).select(*RAW_ATTENDANCE.fieldNames()))
    facts = resolve_facts(month_records, dim_employee(employees), dim_shift(shifts),
                          dim_department(departments))
    folder = warehouse.run_folder(store_dir, warehouse.new_run_id())
    warehouse.write_tables({
        MONTHS: spark.createDataFrame([(m,) for m in touched], "month_number int"),
        SUMMARY: reports.monthly_summary(facts)}, folder)
    warehouse.write_marker(spark, folder)
    return read_monthly_summary(spark, store_dir)


def read_monthly_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored monthly summary in report order (empty before the first run)."""
    runs = warehouse.published_runs(spark, store_dir)
    if not runs:
        return spark.createDataFrame([], STORED)
    run = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3).alias("run")
    months = spark.read.schema("month_number int").parquet(*[f"{r}/{MONTHS}" for r in runs]).select("*", run)
    newest = months.groupBy("month_number").agg(F.max("run").alias("run"))
    name = F.concat_ws(" ", F.lit("1"), F.col("month_name"), F.col("year").cast("string"))
    rows = (spark.read.schema(STORED).parquet(*[f"{r}/{SUMMARY}" for r in runs])
            .select("*", run, (F.col("year") * 12 + F.month(F.to_date(name, "d MMMM yyyy"))).alias("month_number")))
    return (rows.join(newest, ["month_number", "run"], "left_semi").select(*STORED.fieldNames())
            .orderBy("year", "month_name", "department"))
