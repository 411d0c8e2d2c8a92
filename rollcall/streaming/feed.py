"""Reading the attendance feed as a stream, and idempotent batch outputs.

Every job here checkpoints to a caller-given folder, so a restart resumes
where the last committed micro-batch ended. Outputs written from
``foreachBatch`` are keyed by the micro-batch id: a batch replayed after a
failure overwrites its own partition, so nothing is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall.schemas import RAW_ATTENDANCE
from rollcall.sources import warehouse
from rollcall.sources.raw import table_path

BATCH_COLUMN = "batch_id"


def read_attendance_stream(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The attendance feed as a stream.

    ``path`` is a folder of Parquet files (each new file is new records) or a
    single Parquet file, which is then watched in its folder by name. Files are
    taken oldest first, so a feed written in record order streams in order.
    """
    reader = spark.readStream.schema(RAW_ATTENDANCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if warehouse.path_exists(spark, path) and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def attendance_feed_path(source_dir: str) -> str:
    return table_path(source_dir, "attendance")


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = warehouse._fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_partition(df: DataFrame, folder: str, batch_id: int,
                          *sub_partitions: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``folder``
    (optionally split further), replacing only the partitions it writes, so a
    replayed batch rewrites its own rows."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN, *sub_partitions).parquet(folder))


def read_stored(spark: SparkSession, folder: str, schema: T.StructType,
                partitions: tuple[T.StructField, ...] = ()) -> DataFrame:
    """All rows of a batch-partitioned folder, with ``batch_id`` and any
    further partition columns. The explicit schema makes a folder without data
    files (a batch that produced no rows) read as empty instead of failing."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType()),
                         *partitions])
    if not warehouse.path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def read_batches_before(spark: SparkSession, folder: str, schema: T.StructType,
                        batch_id: int) -> DataFrame:
    """Rows written by micro-batches before ``batch_id`` (committed ones)."""
    return (read_stored(spark, folder, schema).where(F.col(BATCH_COLUMN) < batch_id)
            .select(*schema.fieldNames()))


def read_batch(spark: SparkSession, folder: str, schema: T.StructType,
               batch_id: int) -> DataFrame:
    """Rows written by micro-batch ``batch_id``."""
    return (read_stored(spark, folder, schema).where(F.col(BATCH_COLUMN) == batch_id)
            .select(*schema.fieldNames()))


def read_all_batches(spark: SparkSession, folder: str, schema: T.StructType,
                     partitions: tuple[T.StructField, ...] = ()) -> DataFrame:
    return read_stored(spark, folder, schema, partitions).select(*schema.fieldNames())
