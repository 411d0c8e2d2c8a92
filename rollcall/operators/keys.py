"""Dense surrogate keys (1 to N) without moving every row into one task.

A global ``row_number()`` window sorts the whole table in a single task, and
``monotonically_increasing_id`` is neither dense nor stable across recomputes.
Instead rows are cut into buckets that follow the ordering (``src_ord div B``).
Each bucket is numbered by its own window task, and running totals over the
bucket sizes give each bucket its offset. Because ``src_ord`` is unique, a
bucket holds at most ``B`` source records, which bounds every window task.
Where record numbers lie far apart, buckets can be as many as records. For the
largest tables their sizes are therefore summed in two steps: within groups of
neighbouring buckets, then over the groups. No task sees more than 2^24 of
either. The result is deterministic, so a recomputed partition after an
executor loss yields the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

#: Records per numbering bucket, which bounds the rows one window task sorts.
DEFAULT_BUCKET_WIDTH = 1 << 16

#: Neighbouring buckets whose sizes one task adds up. With the default width, all
#: 64-bit record numbers fall into 2^24 groups at most.
BUCKETS_PER_GROUP = 1 << 24


#: Rows that one task groups or sorts, about. In memory, records take up to 1 kB each.
ROWS_PER_TASK = 250_000


def in_tasks(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``columns`` over as many tasks as they need.

    Spark deals rows by their compressed size or over a fixed number of partitions, so the
    memory of a task that groups or sorts short rows would grow with the table.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *columns)


def _rows_before(order: WindowSpec) -> Column:
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_key_bucket_rows").over(earlier), F.lit(0))


def _offsets_in_groups(sizes: DataFrame) -> DataFrame:
    """How many rows come before each bucket: those before its group, and those before it in the group."""
    grouped = sizes.withColumn("_key_group", F.call_function("div", F.col("_key_bucket"), F.lit(BUCKETS_PER_GROUP)))
    groups = grouped.groupBy("_key_group").agg(F.sum("_key_bucket_rows").alias("_key_bucket_rows"))
    starts = groups.select("_key_group", _rows_before(Window.orderBy("_key_group")).alias("_key_start"))
    within = _rows_before(Window.partitionBy("_key_group").orderBy("_key_bucket"))
    return (grouped.withColumn("_key_offset", within).join(starts, "_key_group")
            .select("_key_bucket", (F.col("_key_start") + F.col("_key_offset")).alias("_key_offset")))


def key_bucket(column: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """The numbering bucket of a record number: exact integer division, so buckets follow the numbers."""
    return F.call_function("div", F.col(column), F.lit(bucket_width))


def with_dense_key(df: DataFrame, key: str, order_by: Sequence[str],
                   bucket_of: str = "src_ord",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH, in_groups: bool = False,
                   stage: Callable[[DataFrame], DataFrame] = lambda ranked: ranked) -> DataFrame:
    """Add ``key`` numbering rows 1 to N in ``order_by`` order.

    ``bucket_of`` must be the leading ordering column, a non-NULL integer.
    ``order_by`` must be unique per row for the keys to be deterministic.
    ``in_groups`` sums bucket sizes in two steps, for tables with so many records
    that their buckets are too many for one task. ``stage`` may store the rows once
    they are ranked within their buckets; otherwise they are computed twice, though
    the second time only the bucketing column is read.
    """
    if order_by[0] != bucket_of:
        raise ValueError("the bucketing column must lead the ordering")
    within = Window.partitionBy("_key_bucket").orderBy(*[F.col(c).asc_nulls_first()
                                                         for c in order_by])
    ranked = stage(df.withColumn("_key_bucket", key_bucket(bucket_of, bucket_width))
                   .withColumn("_key_rank", F.row_number().over(within)))
    # A partial count per task and a tiny shuffle of one row per bucket and task.
    sizes = ranked.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_key_bucket_rows"))
    offsets = (_offsets_in_groups(sizes) if in_groups else
               sizes.select("_key_bucket", _rows_before(Window.orderBy("_key_bucket")).alias("_key_offset")))
    return (ranked.join(offsets, "_key_bucket")
            .withColumn(key, (F.col("_key_offset") + F.col("_key_rank")).cast("long"))
            .drop("_key_bucket", "_key_offset", "_key_rank"))
