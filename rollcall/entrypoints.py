"""Every query as a function of ``(spark, source_dir)``.

``source_dir`` holds the raw tables (``employees``, ``shifts``,
``departments``, ``attendance``) as Parquet. Each function builds what it needs
lazily and returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import approx, calendar, clock, name_matching, phases, presence, quality
from rollcall.operators import star as star_ops
from rollcall.operators.star import Star, build_star
from rollcall.plans import charts, jobs, payroll, reports, validation, workforce
from rollcall.plans.quarantine import set_aside
from rollcall.session import scratch_dir
from rollcall.streaming import day_close, feed
from rollcall.streaming import jobs as stream_jobs
from rollcall.sources.raw import read_raw, read_raw_tables
from rollcall.sources.staging import stored
from rollcall.sources.warehouse import run_concurrently


def _stored_dims(dims: list[DataFrame]) -> list[DataFrame]:
    return list(run_concurrently({k: (lambda dim=dim: stored(dim, "dimension")) for k, dim in enumerate(dims)}).values())


def load_star(spark: SparkSession, source_dir: str) -> Star:
    """The warehouse built from the raw tables in ``source_dir`` (lazy)."""
    return build_star(read_raw_tables(spark, source_dir))


def numbered_star(spark: SparkSession, source_dir: str, normalize_keys: bool = False) -> Star:
    """The warehouse with its dimensions stored, and its facts while they are numbered."""
    return build_star(read_raw_tables(spark, source_dir), normalize_keys=normalize_keys,
                      stage=lambda facts: stored(facts, "resolved-facts"), stage_dims=_stored_dims)


def written_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five warehouse tables, written to a new folder and read back."""
    return jobs.write_star(spark, read_raw_tables(spark, source_dir), scratch_dir(spark, "star"))


# ------------------------------------------------------------ warehouse tables
def parse_attendance_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clock records with a real work date, clocks as minutes, masked unless attended."""
    return star_ops.parse_attendance_records(read_raw(spark, source_dir, "attendance"))


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension: every employee record, normalized, keyed 1..N."""
    return star_ops.dim_employee(read_raw(spark, source_dir, "employees"))


def dim_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shift dimension: every shift record with times as minutes, keyed 1..N."""
    return star_ops.dim_shift(read_raw(spark, source_dir, "shifts"))


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department dimension: every department record, normalized, keyed 1..N."""
    return star_ops.dim_department(read_raw(spark, source_dir, "departments"))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: each valid work date once, numbered by first appearance."""
    return star_ops.dim_date(read_raw(spark, source_dir, "attendance"))


def fact_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance facts resolved to the four dimension keys."""
    return numbered_star(spark, source_dir).fact_attendance


def fact_attendance_normalized_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance facts with the clock's own codes normalized before matching."""
    return numbered_star(spark, source_dir, normalize_keys=True).fact_attendance


# -------------------------------------------------------------------- reports
def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counts, mean minutes and attendance rate per month and department."""
    return reports.monthly_summary(load_star(spark, source_dir).facts)


def daily_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time and late counts, mean lateness and rate per day and department."""
    return reports.daily_attendance(load_star(spark, source_dir).facts)


def employee_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 employees with the most late minutes."""
    return reports.employee_stats(load_star(spark, source_dir).facts)


def employee_stats_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day counts, lateness and overtime hours for every employee."""
    return reports.employee_stats_all(load_star(spark, source_dir).facts)


def shift_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, mean minutes and attendance rate per shift."""
    return reports.shift_stats(load_star(spark, source_dir).facts)


def quarterly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly summary's measures per quarter and department."""
    return reports.quarterly_summary(load_star(spark, source_dir).facts)


def employee_monthly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counts, late minutes and overtime hours per employee and month."""
    return reports.employee_monthly_stats(load_star(spark, source_dir).facts)


def monthly_overtime_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overtime volume per department and month."""
    return reports.monthly_overtime_by_department(load_star(spark, source_dir).facts)


def attendance_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, mean lateness and attendance rate per site and month."""
    return reports.attendance_by_location(load_star(spark, source_dir).facts)


def attendance_by_employment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counts, minutes and rate per employment type and job title."""
    return reports.attendance_by_employment_type(load_star(spark, source_dir).facts)


def weekend_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance on Saturdays and Sundays per department."""
    return reports.weekend_attendance(load_star(spark, source_dir).facts)


def department_shift_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance, lateness and overtime per department and shift."""
    return reports.department_shift_mix(load_star(spark, source_dir).facts)


# --------------------------------------------------------------------- charts
def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: monthly attendance rate per department."""
    return charts.monthly_trend(monthly_summary(spark, source_dir))


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: status counts per department, one row per status."""
    return charts.status_distribution(monthly_summary(spark, source_dir))


def shift_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: mean lateness per shift."""
    return charts.shift_lateness(shift_stats(spark, source_dir))


def weekday_heatmap_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: mean daily attendance rate per weekday and department, long form."""
    return charts.weekday_heatmap_long(daily_attendance(spark, source_dir))


def weekday_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: weekday by department matrix of mean daily attendance rates."""
    star = load_star(spark, source_dir)
    return charts.weekday_heatmap(reports.daily_attendance(star.facts),
                                  department_names(star))


def department_names(star: Star) -> list[str]:
    """Distinct department names of the department dimension: the heatmap's
    columns. A dimension of sites is small; this is its whole content."""
    return [r[0] for r in star.dim_department.select("department").distinct()
            .where("department IS NOT NULL").collect()]


def lateness_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: the top-20 lateness list, repaired and labelled."""
    star = load_star(spark, source_dir)
    return validation.lateness_leaderboard(star, reports.employee_stats(star.facts))


# ----------------------------------------------------------- top-20 validation
def verify_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual employees behind names that show several departments on the top list."""
    star = load_star(spark, source_dir)
    return validation.verify_employees(star, reports.employee_stats(star.facts))


def reconcile_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top list with one department per shared name."""
    star = load_star(spark, source_dir)
    top = reports.employee_stats(star.facts)
    return validation.reconcile_departments(top, validation.verify_employees(star, top))


def display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unambiguous display labels for the top list."""
    top = employee_stats(spark, source_dir)
    return validation.display_names(top).select("employee_code", "employee_name",
                                                "display_name")


def employees_with_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct code, name and department of employees with attendance facts."""
    return validation.employees_with_facts(load_star(spark, source_dir))


def employees_without_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee records no attendance fact refers to."""
    return validation.employees_without_facts(load_star(spark, source_dir))


# ----------------------------------------------------------------- clock rules
def lateness_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes late per fact under the same-day and nearest-time rules."""
    return clock.lateness_minutes(numbered_star(spark, source_dir))


def overtime_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes of overtime per fact under both rules."""
    return clock.overtime_minutes(numbered_star(spark, source_dir))


def clock_rule_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts where the two minute rules disagree."""
    return clock.clock_rule_disagreements(numbered_star(spark, source_dir))


def audit_minutes_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose delivered minutes differ from the clocks."""
    return clock.audit_minutes_mismatch(numbered_star(spark, source_dir))


def audit_checkout_before_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts that clock out before clocking in, flagged when overnight."""
    return clock.audit_checkout_before_checkin(numbered_star(spark, source_dir))


# ---------------------------------------------------------------------- audits
def audit_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse surrogate keys that are NULL or repeated."""
    return quality.audit_primary_key(written_tables(spark, source_dir))


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required warehouse columns holding NULLs."""
    return quality.audit_not_null(written_tables(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys with no matching dimension row."""
    return quality.audit_foreign_keys(numbered_star(spark, source_dir).tables())


def audit_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse text longer than its declared length."""
    return quality.audit_lengths(written_tables(spark, source_dir))


def audit_dimension_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by more than one dimension row."""
    return quality.audit_dimension_key_repeats(load_star(spark, source_dir))


def audit_duplicate_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee codes held by more than one employee record."""
    return quality.audit_duplicate_codes(dim_employee(spark, source_dir))


def audit_department_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee names carried under several departments."""
    return quality.audit_department_conflicts(dim_employee(spark, source_dir))


def audit_unknown_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered statuses outside the known four, with counts."""
    return quality.audit_unknown_status(read_raw(spark, source_dir, "attendance"))


def audit_invalid_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attended records with missing, malformed or reversed clocks."""
    return quality.audit_invalid_times(read_raw(spark, source_dir, "attendance"),
                                       dim_shift(spark, source_dir))


def audit_repeated_employee_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee-days with more than one fact."""
    return quality.audit_repeated_employee_days(load_star(spark, source_dir))


def dropped_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clock records that became no fact, with the reason."""
    raw = read_raw_tables(spark, source_dir)
    return quality.dropped_records(raw.attendance, build_star(raw))


def flag_resent_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records repeating an earlier record's content."""
    return quality.flag_resent_records(read_raw(spark, source_dir, "attendance"))


# -------------------------------------------------------------------- calendar
def _bounds(spark: SparkSession, source_dir: str):
    return calendar.valid_date_bounds(read_raw(spark, source_dir, "attendance"))


def calendar_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day between the first and last valid work date."""
    return calendar.calendar_range(spark, *_bounds(spark, source_dir))


def workday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monday-to-Friday days between the first and last valid work date."""
    return calendar.workday_calendar(spark, *_bounds(spark, source_dir))


def expected_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee code paired with every workday of the period."""
    return calendar.expected_roster(load_star(spark, source_dir), *_bounds(spark, source_dir))


def missing_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected employee workdays with no attendance fact."""
    return calendar.missing_attendance(load_star(spark, source_dir),
                                       *_bounds(spark, source_dir))


# ------------------------------------------------- rosters, payroll and absence
def shift_roster_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees planned and employees present per day and shift."""
    return workforce.shift_roster_coverage(read_raw(spark, source_dir, "shift_roster"),
                                           load_star(spark, source_dir), *_bounds(spark, source_dir),
                                           records=read_raw(spark, source_dir, "attendance").count())


def monthly_timesheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and minutes worked per employee and month, for payroll."""
    return workforce.monthly_timesheets(read_raw(spark, source_dir, "attendance"),
                                        dim_employee(spark, source_dir))


def absence_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken runs of workdays on which an employee was absent."""
    return workforce.absence_streaks(load_star(spark, source_dir).facts)


def unplanned_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of people who worked on a day or shift that the roster didn't give them."""
    return workforce.unplanned_shifts(read_raw(spark, source_dir, "attendance"), read_raw(spark, source_dir, "shift_roster"),
                                      load_star(spark, source_dir), *_bounds(spark, source_dir))


def lateness_phases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's months cut into phases of steady lateness."""
    return phases.lateness_phases(employee_monthly_stats(spark, source_dir))


def likely_same_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee records under different codes with nearly equal names."""
    return name_matching.likely_same_person(dim_employee(spark, source_dir))


# ------------------------------------------------- presence from the clock times
def _placed(spark: SparkSession, source_dir: str) -> DataFrame:
    return presence.placed_records(read_raw(spark, source_dir, "attendance"), dim_employee(spark, source_dir),
                                   dim_shift(spark, source_dir))


def short_rest_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaks of less than 11 hours between an employee's shifts."""
    return presence.short_rest_breaks(_placed(spark, source_dir))


def site_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most people present at one moment on each site in each hour."""
    return presence.site_occupancy(_placed(spark, source_dir), dim_employee(spark, source_dir), dim_department(spark, source_dir))


def shared_clock_ins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of employees who clock in within the same minute on most of their days."""
    return presence.shared_clock_ins(presence.worked_records(read_raw(spark, source_dir, "attendance"),
                                                             dim_employee(spark, source_dir)))


# ------------------------------------------------------------- approximations
def approx_distinct_employees_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct employees with facts per day and department."""
    return approx.approx_distinct_employees_daily(load_star(spark, source_dir).facts)


def approx_late_minutes_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive lateness per department."""
    return approx.approx_late_minutes_quantiles(load_star(spark, source_dir).facts)


# ------------------------------------------------------------------------ jobs
# The jobs write output; as queries they write under a fresh folder of the
# session's checkpoint root (``spark.checkpoint.dir``) and return their summary.
def attendance_etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and publish the warehouse; returns the load summary.

    As a query it reports a load that failed its audits (``published`` false,
    nothing published) instead of raising; the job itself raises by default.
    """
    return jobs.attendance_etl_run(spark, source_dir, scratch_dir(spark, "warehouse"),
                                   strict=False)


def dashboard_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reporting job on the star built from the raw tables."""
    return jobs.dashboard_report_run(spark, load_star(spark, source_dir),
                                     scratch_dir(spark, "dashboard"))


def export_chart_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five chart datasets written as Parquet."""
    return jobs.export_chart_datasets(spark, load_star(spark, source_dir),
                                      scratch_dir(spark, "charts"), "parquet")


def etl_and_dashboard_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load, then the reports on the published run; a load that does not
    publish ends it with the load's error."""
    return jobs.etl_and_dashboard_run(spark, source_dir, scratch_dir(spark, "warehouse"),
                                      scratch_dir(spark, "dashboard"))


def attendance_etl_run_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load with faulty records set aside, so that it publishes; returns its summary."""
    return jobs.attendance_etl_run(spark, source_dir, scratch_dir(spark, "warehouse"), quarantine=True)


def load_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw record that the load with quarantine leaves out, and why."""
    return set_aside(read_raw_tables(spark, source_dir))[1]


def etl_and_dashboard_run_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load with quarantine, then the reporting job on the run it published."""
    return jobs.etl_and_dashboard_run(spark, source_dir, scratch_dir(spark, "warehouse"),
                                      scratch_dir(spark, "dashboard"), quarantine=True)


def payroll_release_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hand-over to payroll; returns every timesheet and whether it was released."""
    return payroll.payroll_release_run(spark, read_raw(spark, source_dir, "attendance"), dim_employee(spark, source_dir),
                                       dim_shift(spark, source_dir), scratch_dir(spark, "payroll"))


# ------------------------------------------------------------------- streaming
# Each streaming query reads the attendance table as a stream to its end, with
# its checkpoint and output in a fresh folder under the checkpoint root, and
# returns what the stream produced.
def _static_dims(spark: SparkSession, source_dir: str) -> tuple[DataFrame, ...]:
    # Written once, so that micro-batches only read them.
    dims = (dim_employee, dim_shift, dim_department)
    return tuple(stored(dim(spark, source_dir), dim.__name__) for dim in dims)


def _stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.read_attendance_stream(spark, feed.attendance_feed_path(source_dir))


def _live(spark: SparkSession, source_dir: str, report, order) -> DataFrame:
    work = scratch_dir(spark, "stream")
    return stream_jobs.stream_report(spark, _stream(spark, source_dir),
                                     _static_dims(spark, source_dir), report,
                                     f"{work}/checkpoint", f"{work}/output", order)


def stream_daily_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report kept current by a stream of clock records."""
    return _live(spark, source_dir, reports.daily_attendance, ["work_date", "department"])


def stream_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly summary kept current by a stream of clock records."""
    return _live(spark, source_dir, reports.monthly_summary,
                 ["year", "month_name", "department"])


def stream_employee_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running record, late and late-minute counts per employee code."""
    return _live(spark, source_dir, stream_jobs.employee_lateness, ["employee_code"])


def late_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clock records arriving a week or more after their work date."""
    work = scratch_dir(spark, "quarantine")
    return stream_jobs.late_record_quarantine(spark, _stream(spark, source_dir),
                                              f"{work}/checkpoint", f"{work}/output")


def stream_closed_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each date's figures, issued once the date is complete."""
    work = scratch_dir(spark, "closed-days")
    return day_close.stream_closed_days(spark, _stream(spark, source_dir), _static_dims(spark, source_dir),
                                        f"{work}/checkpoint", f"{work}/output")


def stream_dedupe_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clock record once, resent copies dropped, as records stream in."""
    work = scratch_dir(spark, "dedupe")
    return stream_jobs.stream_dedupe_records(spark, _stream(spark, source_dir),
                                             f"{work}/checkpoint", f"{work}/output")


def attendance_incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts appended as clock records stream in; the final fact table."""
    work = scratch_dir(spark, "append")
    facts, _ = stream_jobs.attendance_incremental_append(
        spark, _stream(spark, source_dir), _static_dims(spark, source_dir),
        f"{work}/checkpoint", f"{work}/output")
    return facts
