"""When people were at work, placed on a time line from dates and clock times.

A clock time alone doesn't tell its day: on a night shift, 00:10 belongs to the day
after the work date. Each record is therefore placed by the occurrence of its clock-in
nearest to the shift's start. Times are counted in whole minutes since 1970 until they
are returned, which keeps sorting, comparing and adding up cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from rollcall.functions.measures import attended
from rollcall.functions.times import HALF_DAY, MINUTES_PER_DAY, combine_date_clock
from rollcall.operators.keys import in_tasks
from rollcall.operators.quality import first_copies
from rollcall.operators.star import parse_attendance_records
from rollcall.schemas import DEFAULT_STATUSES, StatusVocabulary
from rollcall.sources.staging import stored

#: Least time between two shifts, in minutes: 11 hours.
MIN_REST = 660

FIRST_DAY = dt.date(1970, 1, 1)


def worked_records(attendance: DataFrame, employees_dim: DataFrame,
                   vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Attended records of known employee codes, resent copies left out, with clocks as minutes of day.

    Of records with equal content the one with the lowest ``src_ord`` stays. A code on
    several employee records doesn't multiply them.
    """
    records = parse_attendance_records(first_copies(attendance), vocabulary).where(attended("status", vocabulary))
    return records.join(employees_dim.select("employee_code").distinct(), "employee_code", "left_semi")


def _timestamp(minutes: str) -> Column:
    return combine_date_clock(F.lit(FIRST_DAY), F.col(minutes))


def placed_records(attendance: DataFrame, employees_dim: DataFrame, shifts_dim: DataFrame,
                   vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Worked records with both clock times, as ``started`` and ``ended`` in minutes since 1970.

    A record starts at the clock-in nearest to its shift's start, within 12 hours, and
    ends at the first clock-out from then on. Without a known start of the shift, it
    starts on the work date. Of several shifts with the record's code the first counts.
    """
    starts = shifts_dim.groupBy("shift_code").agg(F.min_by("start_time", "shift_id").alias("start_time"))
    records = (worked_records(attendance, employees_dim, vocabulary).where("clock_in is not null and clock_out is not null")
               .join(starts, "shift_code", "left"))
    after_start = F.pmod(F.col("clock_in") - F.col("start_time") + HALF_DAY, F.lit(MINUTES_PER_DAY)) - HALF_DAY
    minute = F.coalesce(F.col("start_time") + after_start, "clock_in")
    midnight = F.datediff("work_date", F.lit(FIRST_DAY)).cast("long") * MINUTES_PER_DAY
    return (records.withColumn("started", midnight + minute)
            .withColumn("ended", F.col("started") + F.pmod(F.col("clock_out") - F.col("started"), F.lit(MINUTES_PER_DAY)))
            .select("src_ord", "employee_code", "work_date", "started", "ended"))


def short_rest_breaks(placed: DataFrame, min_rest: int = MIN_REST) -> DataFrame:
    """Records that start less than ``min_rest`` minutes after all earlier ones of the employee ended.

    ``rest_min`` is negative where records overlap. Earlier means an earlier start, or
    the same start and a lower ``src_ord``.

    A window over an employee's whole history would put a badge that many people share
    into one task. Records are compared within the day they start on; the latest end of
    all days before comes from a table with one row for each employee and day.
    """
    day = F.call_function("div", F.col("started"), F.lit(MINUTES_PER_DAY))
    placed = stored(placed, "placed-records")  # they are needed twice
    dated = in_tasks(placed.withColumn("day", day), placed.count(), "employee_code", "day")
    before = Window.partitionBy("employee_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dated.groupBy("employee_code", "day").agg(F.max("ended").alias("ended"))
               .select("employee_code", "day", F.max("ended").over(before).alias("carried")))
    earlier = (Window.partitionBy("employee_code", "day").orderBy("started", "src_ord")
               .rowsBetween(Window.unboundedPreceding, -1))
    compared = (dated.withColumn("same_day", F.max("ended").over(earlier)).join(carried, ["employee_code", "day"])
                .withColumn("previous", F.greatest("same_day", "carried"))  # skips nulls
                .withColumn("rest_min", (F.col("started") - F.col("previous")).cast("int")))
    return compared.where(F.col("rest_min") < min_rest).select(
        "src_ord", "employee_code", "work_date", _timestamp("previous").alias("previous_end"),
        _timestamp("started").alias("started_at"), "rest_min")


def site_occupancy(placed: DataFrame, employees_dim: DataFrame, departments_dim: DataFrame) -> DataFrame:
    """The most records present at one moment for each location and full hour in which anyone is.

    A record counts once at each location that its employee code leads to through a
    department; a missing location is one of its own. People are present from their start
    up to, but not at, their end.

    Arrivals and departures are added up by location and minute before they are sorted,
    so the running total sees at most one row for each minute, however many people there are.
    """
    sites = (employees_dim.select("employee_code", "department").join(departments_dim.select("department", "location"), "department")
             .select("employee_code", "location").distinct())
    moves = F.array(F.struct(F.col("started").alias("minute"), F.lit(1).alias("change")),
                    F.struct(F.col("ended").alias("minute"), F.lit(-1).alias("change")))
    changes = (placed.join(sites, "employee_code").select("location", F.inline(moves))
               .groupBy("location", "minute").agg(F.sum("change").alias("change")))
    in_order = Window.partitionBy("location").orderBy("minute")
    hour = lambda minute: F.call_function("div", minute, F.lit(60))
    levels = changes.select("location", "minute", F.sum("change").over(in_order).alias("people"),
                            F.lead("minute").over(in_order).alias("until")).where("people > 0")
    # Someone present leaves within a day, so a level spans 25 hours at most.
    return (levels.select("location", "people", F.explode(F.sequence(hour(F.col("minute")), hour(F.col("until") - 1))).alias("hour"))
            .groupBy("location", "hour").agg(F.max("people").alias("people"))
            .withColumn("minute", F.col("hour") * 60)
            .select("location", _timestamp("minute").alias("hour_start"), "people"))


def _meetings(dates: DataFrame, min_days: int) -> DataFrame:
    """Where two codes clock in alike on successive common dates as near as ``shared_clock_ins`` says.

    Each date is sent once, with short hashes of the 11 that follow, and all conditions
    are checked where it arrives, so chance meetings aren't sent on.
    """
    of_code = Window.partitionBy("employee_code")
    step = F.xxhash64("work_date", "clock_in")
    steps = F.collect_list(F.shiftright(step, 48).cast("short")).over(of_code.orderBy("work_date").rowsBetween(Window.currentRow, 11))
    filed = (dates.select("employee_code", F.count(F.lit(1)).over(of_code).cast("int").alias("days"),
                          F.shiftright(step, 32).cast("int").alias("step"), steps.alias("steps"))
             .where(F.col("days") >= min_days))
    filed = (in_tasks(filed, dates.count(), "step").withColumn("ahead", F.explode(F.array(*map(F.lit, (1, 2, 3)))))
             .where(F.col("ahead") < F.size("steps"))
             .select("employee_code", "days", "step", "ahead", F.get("steps", F.col("ahead")).alias("next"),
                     F.slice("steps", F.col("ahead") + 2, F.lit(11)).alias("later")))
    a, b = filed.alias("a"), filed.alias("b")
    on = ((F.col("a.step") == F.col("b.step")) & (F.col("a.next") == F.col("b.next")) & (F.col("a.ahead") + F.col("b.ahead") <= 4)
          & (F.col("a.employee_code") < F.col("b.employee_code"))
          & (F.col("a.days") <= 2 * F.col("b.days")) & (F.col("b.days") <= 2 * F.col("a.days")))
    if min_days > 9:  # with fewer common dates, two more need not be near
        common = F.filter("a.later", lambda x: F.array_contains("b.later", x))
        on = on & F.arrays_overlap("a.later", "b.later") & (F.size(common) > 1)
    return a.join(b, on).select(F.col("a.employee_code").alias("employee_code_1"), F.col("b.employee_code").alias("employee_code_2"),
                                F.greatest("a.days", "b.days").alias("days"))


def shared_clock_ins(worked: DataFrame, min_days: int = 10) -> DataFrame:
    """Pairs of employee codes that clock in within the same minute on half of each one's days or more.

    A code counts on a date if all its records of that date have the same clock-in, so
    shared badges drop out. Pairs need ``min_days`` common dates, 4 at least.

    On one date thousands may clock in within a minute, and in a large company many do so on
    the same two dates by chance, so pairs aren't formed from so few. Of two codes with s
    common dates, each has 2s dates at most, so it takes both together 4s - 2 steps or fewer
    from the first common date to the last. After at least (s - 3) / 3 common dates, the next
    k common ones therefore all come within 5k - 1 steps of both together: one within 4, and
    three within 14, so within 11 steps of each (but for the last two such dates). Only codes
    that meet so closely often enough are compared in full.
    """
    if min_days < 4:
        raise ValueError("min_days must be 4 or more")
    spark = worked.sparkSession
    dates = stored(worked.where("clock_in is not null").groupBy("employee_code", "work_date")
                   .agg(F.min("clock_in").alias("clock_in"), F.max("clock_in").alias("latest")).where("clock_in = latest")
                   .select("employee_code", "work_date", "clock_in"), "clock-ins")
    needed = F.greatest(F.lit(2 * min_days), F.max("days"))  # twice the common dates
    met = (_meetings(dates, min_days).groupBy("employee_code_1", "employee_code_2")
           .agg(F.count(F.lit(1)).alias("meetings"), needed.alias("needed"))
           .where(F.col("meetings") * 6 >= F.col("needed") - (18 if min_days > 9 else 6)).select("employee_code_1", "employee_code_2"))
    # Equal steps are in one task already, so the join by step and next step needn't send them again.
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        met = stored(met, "clock-in-pairs")
    finally:
        spark.conf.set(setting, before)

    side = lambda k: dates.withColumnRenamed("employee_code", f"employee_code_{k}")
    days = dates.groupBy("employee_code").agg(F.count(F.lit(1)).alias("days"))
    days_of = lambda k: days.withColumnsRenamed({"employee_code": f"employee_code_{k}", "days": f"days_{k}"})
    return (met.join(side(1), "employee_code_1").join(side(2), ["employee_code_2", "work_date", "clock_in"])
            .groupBy("employee_code_1", "employee_code_2").agg(F.count(F.lit(1)).alias("shared_days"))
            .where(F.col("shared_days") >= min_days).join(days_of(1), "employee_code_1").join(days_of(2), "employee_code_2")
            .where(2 * F.col("shared_days") >= F.greatest("days_1", "days_2"))
            .select("employee_code_1", "employee_code_2", "shared_days", "days_1", "days_2"))
