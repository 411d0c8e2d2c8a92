"""Raw input tables, read with declared schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Declaring the schema skips inference and
makes a drifted input fail at read time instead of deep inside a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rollcall.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str,
             partitions: int | None = None) -> DataFrame:
    """One raw table with its declared schema.

    ``partitions`` spreads the rows over that many tasks by a hash of
    ``src_ord``, for a table stored as a single large row group. By default the
    scan is left as the files are split.
    """
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))
    return df if partitions is None else df.repartition(partitions, "src_ord")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give a table delivered with other physical types the declared schema.

    Columns are selected in declared order and cast to their declared type
    (a hire date delivered as DATE becomes ISO text, a 64-bit minute count an
    INT). A column the input lacks is an error, not a silent NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of the warehouse."""

    employees: DataFrame
    shifts: DataFrame
    departments: DataFrame
    attendance: DataFrame


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(*(read_raw(spark, source_dir, n)
                       for n in ("employees", "shifts", "departments", "attendance")))
