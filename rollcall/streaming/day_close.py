"""Closing days: each date's figures are issued once, when it is complete, and never change.

The live reports restate a day whenever a late record arrives. Here a work date closes a
fixed number of days later; from then on its figures stand, and later records are only
set aside for review. The clock that closes dates is the feed's own: the latest time at
which any record was received.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from rollcall.operators.star import resolve_facts
from rollcall.plans.measures import partial_sums, summarize
from rollcall.sources import warehouse
from rollcall.streaming.feed import read_all_batches, read_stored, run_to_end, write_batch_partition

CLOSED_DAYS = T.StructType([
    T.StructField("work_date", T.DateType()), T.StructField("department", T.StringType()),
    T.StructField("closed_at", T.TimestampNTZType()), T.StructField("records", T.LongType()),
    T.StructField("on_time", T.LongType()), T.StructField("late", T.LongType()),
    T.StructField("avg_late_min", T.DoubleType()), T.StructField("attendance_pct", T.DoubleType())])
CLOCK = T.StructType([T.StructField("received_at", T.TimestampNTZType())])


def closing_time(work_date: Column, days: int) -> Column:
    """Midnight at which ``work_date`` closes."""
    return F.date_add(work_date, days + 1).cast("timestamp_ntz")


def stream_closed_days(spark: SparkSession, stream: DataFrame, dims: tuple[DataFrame, ...], checkpoint_dir: str,
                       output_dir: str, days: int = 7) -> DataFrame:
    """Append the figures of each date and department once the date has closed; return all issued so far.

    ``dims`` are the employee, shift and department dimensions. A fact counts if its record
    was received before its date closed. Every micro-batch stores the sums of its facts and
    the time it reached, then issues the dates that closed since the one before. All three
    are replaced, not added to, if the batch is repeated after a failure.
    """
    root = output_dir.rstrip("/")
    issued_dir, sums_dir, clock_dir = f"{root}/closed_days", f"{root}/sums", f"{root}/clock"

    def close(batch: DataFrame, batch_id: int) -> None:
        in_time = F.col("received_at") < closing_time(F.col("work_date"), days)
        received = batch.select("src_ord", "received_at")
        facts = resolve_facts(batch, *dims).join(received, "src_ord").where(in_time)
        sums = partial_sums(facts, ["work_date", "department"])
        write_batch_partition(sums, sums_dir, batch_id)
        before = read_stored(spark, clock_dir, CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("received_at")).first()[0]
        now = max(filter(None, (before, batch.agg(F.max("received_at")).first()[0])), default=None)
        write_batch_partition(spark.createDataFrame([(now,)], CLOCK), clock_dir, batch_id)
        if now is None:
            return
        closed_at = closing_time(F.col("work_date"), days)
        closed = (read_stored(spark, sums_dir, sums.schema).where(F.col("batch_id") <= batch_id)
                  .where((closed_at <= F.lit(now)) & (closed_at > F.lit(before or dt.datetime.min))))
        figures = summarize(closed, ["work_date", "department"], ["records", "on_time", "late", "avg_late_min", "attendance_pct"])
        write_batch_partition(figures.withColumn("closed_at", closed_at).select(*CLOSED_DAYS.fieldNames()), issued_dir, batch_id)

    query = (stream.writeStream.foreachBatch(close).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_all_batches(spark, issued_dir, CLOSED_DAYS)
