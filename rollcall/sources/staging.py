"""Cutting long plans: a table written once to shared storage and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new folder under ``spark.checkpoint.dir``.

    Later steps read the written rows, so nothing before them runs twice and a
    lost executor costs only the files it was reading.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
