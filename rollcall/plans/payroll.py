"""The hand-over to payroll: timesheets that can be paid, and what holds back the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rollcall.operators.presence import placed_records, short_rest_breaks, worked_records
from rollcall.plans.workforce import monthly_timesheets
from rollcall.schemas import DEFAULT_STATUSES, StatusVocabulary
from rollcall.sources import warehouse
from rollcall.sources.staging import stored

TIMESHEETS = T.StructType([
    T.StructField("employee_code", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("days_worked", T.LongType()),
    T.StructField("worked_min", T.LongType()), T.StructField("incomplete_records", T.LongType()),
    T.StructField("overlapping_records", T.LongType()), T.StructField("released", T.BooleanType())])
CORRECTIONS = T.StructType([
    T.StructField("src_ord", T.LongType()), T.StructField("employee_code", T.StringType()),
    T.StructField("work_date", T.DateType()), T.StructField("reason", T.StringType())])

#: The outputs of a run: timesheets to pay, timesheets held back, and the records to correct.
OUTPUTS = {"released": TIMESHEETS, "held": TIMESHEETS, "corrections": CORRECTIONS}


def records_to_correct(attendance: DataFrame, employees_dim: DataFrame, shifts_dim: DataFrame,
                       vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Worked records that lack a clock time, or that start before an earlier one of the employee ended."""
    incomplete = (worked_records(attendance, employees_dim, vocabulary).where("clock_in is null or clock_out is null")
                  .withColumn("reason", F.lit("incomplete")))
    overlapping = (short_rest_breaks(placed_records(attendance, employees_dim, shifts_dim, vocabulary), min_rest=0)
                   .withColumn("reason", F.lit("overlapping")))
    columns = CORRECTIONS.fieldNames()
    return incomplete.select(*columns).unionByName(overlapping.select(*columns))


def payroll_release_run(spark: SparkSession, attendance: DataFrame, employees_dim: DataFrame, shifts_dim: DataFrame,
                        payroll_dir: str, vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Write which monthly timesheets are released to payroll, and return them all.

    A timesheet is released if no record of its month needs correction, so that no time
    is unknown or counted twice. The three ``OUTPUTS`` go to a new run folder under
    ``payroll_dir``, which readers see once it is complete; until then, and if this run
    stops part way, they get those of the run before.
    """
    corrections = stored(records_to_correct(attendance, employees_dim, shifts_dim, vocabulary), "corrections")
    counts = (corrections.where("reason = 'overlapping'")
              .groupBy("employee_code", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("overlapping_records")))
    sheets = stored(monthly_timesheets(attendance, employees_dim, vocabulary)
                    .join(counts, ["employee_code", "year", "month"], "left")
                    .withColumn("overlapping_records", F.coalesce("overlapping_records", F.lit(0)))
                    .withColumn("released", (F.col("incomplete_records") == 0) & (F.col("overlapping_records") == 0))
                    .select(*TIMESHEETS.fieldNames()), "timesheets")
    folder = warehouse.run_folder(payroll_dir, warehouse.new_run_id())
    warehouse.write_tables({"released": sheets.where("released"), "held": sheets.where("not released"),
                            "corrections": corrections}, folder)
    warehouse.write_marker(spark, folder)
    outputs = read_payroll(spark, payroll_dir)
    return outputs["released"].unionByName(outputs["held"])


def read_payroll(spark: SparkSession, payroll_dir: str) -> dict[str, DataFrame]:
    """The outputs of the newest complete run; raises when there is none."""
    folder = warehouse.newest_published_run(spark, payroll_dir)
    if folder is None:
        raise FileNotFoundError(f"no complete payroll run under {payroll_dir}")
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in OUTPUTS.items()}
