"""Streaming jobs.

* Live reports (:func:`stream_report`): the batch report functions applied to
  the stream joined with static dimensions. Spark keeps the per-group partial
  aggregates in its state store, so late records simply update their group;
  there is no watermark, because a late record must never be dropped. Each
  micro-batch writes the complete current result as a snapshot; readers take
  the newest snapshot, in which every group appears once.
* :func:`late_record_quarantine`: records arriving a week or more after their
  work date, appended to a file sink (exactly once through its commit log).
* :func:`stream_dedupe_records`: passes each record on once, dropping resent
  copies by content, whenever they arrive.
* :func:`attendance_incremental_append`: appends the facts of newly arrived
  records to a fact table, numbering new dates and facts after the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rollcall.operators import keys
from rollcall.operators.quality import RESENT_CONTENT
from rollcall.operators.star import FACT_COLUMNS, resolve_facts, valid_records
from rollcall.schemas import (DEFAULT_STATUSES, DIM_DATE, FACT_ATTENDANCE, RAW_ATTENDANCE,
                              StatusVocabulary)
from rollcall.functions.measures import count_status
from rollcall.functions.times import calendar_attributes
from rollcall.sources import warehouse
from rollcall.sources.staging import stored
from rollcall.streaming.feed import (BATCH_COLUMN, read_all_batches, read_batch,
                                     read_batches_before, read_stored, run_to_end,
                                     write_batch_partition)

SNAPSHOTS = "snapshots"

#: Employee rows (about 200 bytes each) that are sent to every executor at most.
BROADCAST_EMPLOYEES = 500_000

#: Parts into which each employee's records are dealt where there are more employees.
PARTS = 16
COUNTERS = T.StructType([T.StructField("last_date_id", T.LongType()),
                         T.StructField("last_attendance_id", T.LongType())])
SLICE_COLUMN = "work_month"
SLICE_FIELD = T.StructField(SLICE_COLUMN, T.StringType())
SEEN = T.StructType([T.StructField("content", T.BinaryType())])


# ---------------------------------------------------------------- live reports
def _live_facts(stream: DataFrame, employees: DataFrame, shifts: DataFrame, departments: DataFrame) -> DataFrame:
    """Facts of a stream, with no task that has to join all records of a very common employee code.

    Spark splits such a task at run time for tables, but not for streams with state.
    Employees that are too many to send to every executor are therefore repeated for
    each part, and the records of a code are dealt out over the parts.
    """
    if employees.count() <= BROADCAST_EMPLOYEES:
        return resolve_facts(stream, F.broadcast(employees), shifts, departments)
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return resolve_facts(stream, employees.withColumn("part", part), shifts, departments, parts=PARTS)


def stream_report(spark: SparkSession, stream: DataFrame, dims: tuple[DataFrame, ...],
                  report: Callable[[DataFrame], DataFrame], checkpoint_dir: str,
                  output_dir: str, order: list | None = None) -> DataFrame:
    """Keep ``report(facts)`` current as records stream in, then return it.

    ``dims`` are the static employee, shift and department dimensions. The
    query runs until all available records are processed (available-now
    trigger); run it again on the same folders to pick up new records.
    """
    result = report(_live_facts(stream, *dims))
    snapshots = f"{output_dir.rstrip('/')}/{SNAPSHOTS}"
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{snapshots}/{batch_id:020d}"
        batch.write.mode("overwrite").parquet(folder)
        warehouse.write_marker(spark, folder)
        # The snapshot before this one may still be being read; older ones of this run go.
        written.append(folder)
        if len(written) > 2:
            warehouse.remove_own_folder(spark, written.pop(0))

    query = (result.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_to_end(query)
    return read_report_snapshot(spark, output_dir, result.schema, order)


def read_report_snapshot(spark: SparkSession, output_dir: str, schema,
                         order: list | None = None) -> DataFrame:
    """The newest complete snapshot of a live report (empty before the first)."""
    snapshots = f"{output_dir.rstrip('/')}/{SNAPSHOTS}"
    for name in reversed(warehouse.list_dirs(spark, snapshots)):
        folder = f"{snapshots}/{name}"
        if warehouse.path_exists(spark, f"{folder}/{warehouse.MARKER}"):
            df = spark.read.schema(schema).parquet(folder)
            return df.orderBy(*order) if order else df
    return spark.createDataFrame([], schema)


def employee_lateness(facts: DataFrame,
                      vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Records, late count and late minutes per employee code."""
    return facts.groupBy("employee_code").agg(
        F.count(F.lit(1)).alias("records"),
        count_status("status", vocabulary.late).alias("late"),
        F.sum("late_min").cast("long").alias("total_late_min"))


# ------------------------------------------------------------------ quarantine
QUARANTINE = T.StructType([
    T.StructField("src_ord", T.LongType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("work_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("days_late", T.IntegerType()),
])


def late_records(records: DataFrame, days: int = 7) -> DataFrame:
    """Valid records received at or after midnight starting work_date + 1 + days."""
    late = F.datediff(F.col("received_at").cast("date"), F.col("work_date"))
    return (valid_records(records).withColumn("days_late", late.cast("int"))
            .where(F.col("days_late") >= days + 1)
            .select(*QUARANTINE.fieldNames()))


def late_record_quarantine(spark: SparkSession, stream: DataFrame, checkpoint_dir: str,
                           output_dir: str, days: int = 7) -> DataFrame:
    """Append late records to a Parquet quarantine folder; return its content.

    The records are set aside for review only; other jobs still process them.
    """
    query = (late_records(stream, days).writeStream.format("parquet").outputMode("append")
             .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(QUARANTINE).parquet(output_dir)


# ---------------------------------------------------------------- resent copies
def _month_slice(work_date: str = "work_date") -> F.Column:
    # A copy has the same work_date text as its first record, so both fall in
    # the same slice. Slices are year-month prefixes plus one for malformed
    # dates, so there are at most as many as calendar months.
    prefix = F.substring(F.col(work_date), 1, 7)
    return F.when(prefix.rlike("^[0-9]{4}-[0-9]{2}$"), prefix).otherwise(F.lit("other"))


def _content() -> F.Column:
    """The 16-byte MD5 of what makes a record a copy; JSON tells a missing value from an empty one."""
    return F.unhex(F.md5(F.to_json(F.struct(*RESENT_CONTENT)).cast("binary")))


def first_records(batch: DataFrame) -> DataFrame:
    """Of records with equal content, the one with the lowest ``src_ord``.

    Besides its content, a record has only two columns. Spark groups by hash as long as it
    keeps numbers and times for each group; for whole records it would have to sort.
    """
    return (batch.groupBy(*RESENT_CONTENT)
            .agg(F.min("src_ord").alias("src_ord"), F.min_by("received_at", "src_ord").alias("received_at"))
            .select(*RAW_ATTENDANCE.fieldNames()))


def stream_dedupe_records(spark: SparkSession, stream: DataFrame, checkpoint_dir: str,
                          output_dir: str) -> DataFrame:
    """Pass each record on once: drop any whose content an earlier record had.

    Within a micro-batch the lowest ``src_ord`` per content wins (an
    aggregation, partial per task). Across batches the state is a 16-byte hash of
    each content passed on, so a copy arriving days later is still dropped. Hashes
    are stored by work month, and a batch reads only those of the months it touches,
    never the records themselves.
    """
    root = output_dir.rstrip("/")
    records_dir, seen_dir = f"{root}/records", f"{root}/seen"

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        firsts = first_records(batch)
        if batch_id > 0 and warehouse.path_exists(spark, seen_dir):
            slices = [r[0] for r in batch.select(_month_slice()).distinct().collect()]
            seen = (read_stored(spark, seen_dir, SEEN, (SLICE_FIELD,))
                    .where((F.col(BATCH_COLUMN) < batch_id) & F.col(SLICE_COLUMN).isin(slices))
                    .select(SLICE_COLUMN, "content"))
            firsts = (firsts.select("*", _month_slice().alias(SLICE_COLUMN), _content().alias("content"))
                      .join(seen, [SLICE_COLUMN, "content"], "left_anti").drop(SLICE_COLUMN, "content"))
        write_batch_partition(firsts, records_dir, batch_id)
        new = read_batch(spark, records_dir, RAW_ATTENDANCE, batch_id)
        write_batch_partition(new.select(_content().alias("content"), _month_slice().alias(SLICE_COLUMN)),
                              seen_dir, batch_id, SLICE_COLUMN)

    query = (stream.writeStream.foreachBatch(keep_first)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_to_end(query)
    return read_all_batches(spark, records_dir, RAW_ATTENDANCE)


# ----------------------------------------------------------- incremental load
def attendance_incremental_append(spark: SparkSession, stream: DataFrame,
                                  dims: tuple[DataFrame, ...], checkpoint_dir: str,
                                  output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append the facts of arriving records; maintain the date table.

    New dates get ids after the stored ones, in order of their first record;
    new facts continue the attendance numbering. With the feed in record
    order the result equals a full build. Returns (facts, dates).
    """
    employees, shifts, departments = dims
    facts_dir = f"{output_dir.rstrip('/')}/fact_attendance"
    dates_dir = f"{output_dir.rstrip('/')}/dim_date"

    counters_dir = f"{output_dir.rstrip('/')}/_counters"

    def last_ids(batch_id: int) -> tuple[int, int]:
        # One row per earlier micro-batch: the highest date and fact ids so far.
        stored = read_batches_before(spark, counters_dir, COUNTERS, batch_id)
        row = stored.agg(F.coalesce(F.max("last_date_id"), F.lit(0)).alias("d"),
                         F.coalesce(F.max("last_attendance_id"), F.lit(0)).alias("a")).first()
        return row["d"], row["a"]

    def append(batch: DataFrame, batch_id: int) -> None:
        date_offset, fact_offset = last_ids(batch_id)
        stored_dates = read_batches_before(spark, dates_dir, DIM_DATE, batch_id)
        first_seen = (valid_records(batch).groupBy("work_date")
                      .agg(F.min("src_ord").alias("first_src_ord"))
                      .join(stored_dates.select("work_date"), "work_date", "left_anti"))
        new_dates = (keys.with_dense_key(first_seen, "date_id", ["first_src_ord"],
                                         bucket_of="first_src_ord")
                     .select((F.col("date_id") + date_offset).alias("date_id"), "work_date",
                             *calendar_attributes("work_date")))
        write_batch_partition(new_dates, dates_dir, batch_id)
        dates = stored_dates.unionByName(read_batch(spark, dates_dir, DIM_DATE, batch_id))
        resolved = resolve_facts(batch, employees, shifts, departments).join(
            dates.select("date_id", "work_date"), "work_date")
        numbered = keys.with_dense_key(resolved, "attendance_id",
                                       ["src_ord", "employee_id", "shift_id", "department_id"])
        write_batch_partition(
            numbered.select((F.col("attendance_id") + fact_offset).alias("attendance_id"),
                            *FACT_COLUMNS[1:]), facts_dir, batch_id)
        written = read_batch(spark, facts_dir, FACT_ATTENDANCE, batch_id)
        new_last = (written.agg(F.max("attendance_id")).first()[0] or fact_offset,
                    read_batch(spark, dates_dir, DIM_DATE, batch_id).count() + date_offset)
        write_batch_partition(
            spark.createDataFrame([(new_last[1], new_last[0])], COUNTERS), counters_dir, batch_id)

    query = (stream.writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_to_end(query)
    return (read_all_batches(spark, facts_dir, FACT_ATTENDANCE),
            read_all_batches(spark, dates_dir, DIM_DATE))
