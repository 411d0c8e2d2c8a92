"""Approximate aggregates: sketches that merge across tasks, so per-group
memory stays fixed however many facts a group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def approx_distinct_employees_daily(facts: DataFrame, log_size: int = 14) -> DataFrame:
    """Exact fact count and a HyperLogLog estimate of distinct employee codes per
    date and department. With 2^14 registers the standard error is below 1%; a
    group of few codes is kept as a list of their hashes, so it is counted exactly."""
    return (facts.groupBy("work_date", "department")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("employee_code", log_size)), F.lit(0))
                 .cast("double").alias("estimated_employees"))
            .orderBy("work_date", "department"))


def approx_late_minutes_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of positive late minutes per department.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error
    is at most ``1 / accuracy`` of the group size (0.01% by default), and
    returns a value that occurs in the group.
    """
    late = facts.where(F.col("late_min") > 0)
    q = F.percentile_approx("late_min", [0.5, 0.9], accuracy)
    return (late.groupBy("department")
            .agg(F.count(F.lit(1)).alias("late_records"), q.alias("_q"))
            .select("department", "late_records",
                    F.col("_q")[0].cast("int").alias("p50_late_min"),
                    F.col("_q")[1].cast("int").alias("p90_late_min"))
            .orderBy("department"))
