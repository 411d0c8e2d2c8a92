"""Reference SQL (DuckDB dialect) stating what each query returns.

These are an independent statement of the semantics, written as plain SQL over
the four raw tables registered as views named ``employees``, ``shifts``,
``departments`` and ``attendance``. Tests run them in DuckDB and compare with
the Spark results. They are not used by the Spark jobs.
"""

# Unicode whitespace (plus the ASCII separators 0x1C-0x1F) stripped from both
# ends of dimension text.
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _norm(col: str) -> str:
    # DuckDB upper-cases 'ß' to 'ẞ'; full Unicode case mapping gives 'SS'.
    return f"upper(replace(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), 'ß', 'ss'))"


def _clock(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '([01][0-9]|2[0-3]):[0-5][0-9]') "
            f"THEN CAST(substr({col}, 1, 2) AS INTEGER) * 60 + CAST(substr({col}, 4, 2) AS INTEGER) END")


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_cast({col} AS DATE) END")


def _round(num: str, den: str, digits: int, scale: int = 1) -> str:
    f = 10 ** digits * scale
    return (f"CAST(CASE WHEN ({den}) <> 0 THEN (CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({num}) * {f} + ({den})) // (2 * ({den}))) / {float(10 ** digits)} END AS DOUBLE)")


def _count(status_value: str) -> str:
    return f"CAST(count(CASE WHEN lower(status) = '{status_value}' THEN 1 END) AS BIGINT)"


ATTENDED = "lower(status) IN ('hadir', 'terlambat')"

# The star schema as CTEs: dimensions, valid records, resolved facts (``rf``)
# and the numbered fact table, plus ``facts``: fact rows with the attributes
# reports group by.
STAR_CTES = f"""
WITH dim_employee AS (
  SELECT row_number() OVER (ORDER BY src_ord) AS employee_id,
         {_norm('employee_code')} AS employee_code, {_norm('employee_name')} AS employee_name,
         {_norm('department')} AS department, {_norm('job_title')} AS job_title,
         {_norm('employment_type')} AS employment_type, {_date('hire_date')} AS hire_date
  FROM employees),
dim_shift AS (
  SELECT row_number() OVER (ORDER BY src_ord) AS shift_id, {_norm('shift_code')} AS shift_code,
         {_clock('start_time')} AS start_time, {_clock('end_time')} AS end_time,
         {_norm('description')} AS description
  FROM shifts),
dim_department AS (
  SELECT row_number() OVER (ORDER BY src_ord) AS department_id,
         {_norm('department')} AS department, {_norm('location')} AS location
  FROM departments),
valid AS (
  SELECT * REPLACE ({_date('work_date')} AS work_date) FROM attendance
  WHERE {_date('work_date')} IS NOT NULL),
dim_date AS (
  SELECT row_number() OVER (ORDER BY first_src_ord) AS date_id, work_date,
         dayname(work_date) AS day_name, monthname(work_date) AS month_name,
         CAST(year(work_date) AS INTEGER) AS year, isodow(work_date) < 6 AS is_workday,
         CAST(quarter(work_date) AS INTEGER) AS quarter
  FROM (SELECT work_date, min(src_ord) AS first_src_ord FROM valid GROUP BY work_date)),
rf AS (
  SELECT v.src_ord, v.work_date, v.status, {_clock('v.clock_in')} AS clock_in,
         {_clock('v.clock_out')} AS clock_out, v.late_min, v.overtime_min,
         e.employee_id, s.shift_id, d.department_id
  FROM valid v
  JOIN dim_employee e ON v.employee_code = e.employee_code
  JOIN dim_shift s ON v.shift_code = s.shift_code
  JOIN dim_department d ON e.department = d.department),
fact_attendance AS (
  SELECT row_number() OVER (ORDER BY rf.src_ord, rf.employee_id, rf.shift_id, rf.department_id)
           AS attendance_id,
         rf.employee_id, dd.date_id, rf.shift_id, rf.department_id, rf.status,
         rf.clock_in, rf.clock_out, rf.late_min, rf.overtime_min
  FROM rf JOIN dim_date dd ON rf.work_date = dd.work_date),
facts AS (
  SELECT f.*, dd.work_date, dd.day_name, dd.month_name, dd.year, dd.quarter, dd.is_workday,
         CAST(month(dd.work_date) AS INTEGER) AS month,
         e.employee_code, e.employee_name, e.department AS employee_department, e.job_title,
         e.employment_type, e.hire_date, s.shift_code, s.description, s.start_time, s.end_time,
         d.department, d.location
  FROM fact_attendance f
  JOIN dim_date dd USING (date_id)
  JOIN dim_employee e USING (employee_id)
  JOIN dim_shift s USING (shift_id)
  JOIN dim_department d USING (department_id))
"""

_ALL_STATUS = f"""
  CAST(count(*) AS BIGINT) AS records, {_count('hadir')} AS on_time, {_count('terlambat')} AS late,
  {_count('absen')} AS absent, {_count('izin')} AS on_leave,
  {_round('sum(late_min)', 'count(late_min)', 1)} AS avg_late_min,
  {_round('sum(overtime_min)', 'count(overtime_min)', 1)} AS avg_overtime_min,
  {_round(f'count(CASE WHEN {ATTENDED} THEN 1 END)', 'count(*)', 2, 100)} AS attendance_pct"""

_EMPLOYEE_MEASURES = f"""
  CAST(count(*) AS BIGINT) AS scheduled_days, {_count('hadir')} AS on_time,
  {_count('terlambat')} AS late, {_count('absen')} AS absent,
  CAST(sum(late_min) AS BIGINT) AS total_late_min,
  {_round('sum(late_min)', 'count(late_min)', 1)} AS avg_late_min,
  {_round('sum(overtime_min)', '60', 1)} AS overtime_hours"""

DIM_EMPLOYEE = STAR_CTES + "SELECT * FROM dim_employee"
DIM_SHIFT = STAR_CTES + "SELECT * FROM dim_shift"
DIM_DEPARTMENT = STAR_CTES + "SELECT * FROM dim_department"
DIM_DATE = STAR_CTES + "SELECT * FROM dim_date"
FACT_ATTENDANCE = STAR_CTES + "SELECT * FROM fact_attendance"

PARSE_ATTENDANCE_RECORDS = STAR_CTES + f"""
SELECT src_ord, employee_code, work_date, shift_code, status,
       CASE WHEN {ATTENDED} THEN {_clock('clock_in')} END AS clock_in,
       CASE WHEN {ATTENDED} THEN {_clock('clock_out')} END AS clock_out,
       CASE WHEN {ATTENDED} THEN late_min END AS late_min,
       CASE WHEN {ATTENDED} THEN overtime_min END AS overtime_min
FROM valid"""

MONTHLY_SUMMARY = STAR_CTES + f"""
SELECT month_name || ' ' || CAST(year AS VARCHAR) AS month_label, month_name, year, department,
{_ALL_STATUS}
FROM facts GROUP BY year, month_name, department
ORDER BY year, month_name, department"""

DAILY_ATTENDANCE = STAR_CTES + f"""
SELECT work_date, day_name, department, CAST(count(*) AS BIGINT) AS records,
  {_count('hadir')} AS on_time, {_count('terlambat')} AS late,
  {_round('sum(late_min)', 'count(late_min)', 1)} AS avg_late_min,
  {_round(f'count(CASE WHEN {ATTENDED} THEN 1 END)', 'count(*)', 2, 100)} AS attendance_pct
FROM facts GROUP BY work_date, day_name, department ORDER BY work_date, department"""

EMPLOYEE_STATS_ALL = STAR_CTES + f"""
SELECT employee_code, employee_name, employee_department AS department, job_title,
{_EMPLOYEE_MEASURES}
FROM facts GROUP BY employee_code, employee_name, employee_department, job_title"""

EMPLOYEE_STATS = STAR_CTES + f"""
SELECT * FROM (
SELECT employee_code, employee_name, employee_department AS department, job_title,
{_EMPLOYEE_MEASURES}
FROM facts GROUP BY employee_code, employee_name, employee_department, job_title)
ORDER BY total_late_min DESC NULLS LAST, employee_code NULLS LAST, employee_name NULLS LAST,
         department NULLS LAST, job_title NULLS LAST
LIMIT 20"""

SHIFT_STATS = STAR_CTES + f"""
SELECT shift_code, description, CAST(count(*) AS BIGINT) AS records,
  {_count('hadir')} AS on_time, {_count('terlambat')} AS late,
  {_round('sum(late_min)', 'count(late_min)', 1)} AS avg_late_min,
  {_round('sum(overtime_min)', 'count(overtime_min)', 1)} AS avg_overtime_min,
  {_round(f'count(CASE WHEN {ATTENDED} THEN 1 END)', 'count(*)', 2, 100)} AS attendance_pct
FROM facts GROUP BY shift_code, description
ORDER BY records DESC, shift_code, description"""

QUARTERLY_SUMMARY = STAR_CTES + f"""
SELECT year, quarter, department, {_ALL_STATUS}
FROM facts GROUP BY year, quarter, department ORDER BY year, quarter, department"""

EMPLOYEE_MONTHLY_STATS = STAR_CTES + f"""
SELECT employee_code, year, month, CAST(count(*) AS BIGINT) AS records,
  {_count('hadir')} AS on_time, {_count('terlambat')} AS late, {_count('absen')} AS absent,
  {_count('izin')} AS on_leave, CAST(sum(late_min) AS BIGINT) AS total_late_min,
  {_round('sum(overtime_min)', '60', 1)} AS overtime_hours
FROM facts GROUP BY employee_code, year, month ORDER BY employee_code, year, month"""

MONTHLY_OVERTIME_BY_DEPARTMENT = STAR_CTES + f"""
SELECT year, month, department, CAST(count(*) AS BIGINT) AS records,
  CAST(count(CASE WHEN overtime_min > 0 THEN 1 END) AS BIGINT) AS overtime_records,
  CAST(sum(overtime_min) AS BIGINT) AS total_overtime_min,
  {_round('sum(overtime_min)', '60', 1)} AS overtime_hours
FROM facts GROUP BY year, month, department ORDER BY year, month, department"""

ATTENDANCE_BY_LOCATION = STAR_CTES + f"""
SELECT year, month, location, CAST(count(*) AS BIGINT) AS records,
  {_count('hadir')} AS on_time, {_count('terlambat')} AS late,
  {_round('sum(late_min)', 'count(late_min)', 1)} AS avg_late_min,
  {_round(f'count(CASE WHEN {ATTENDED} THEN 1 END)', 'count(*)', 2, 100)} AS attendance_pct
FROM facts GROUP BY year, month, location ORDER BY year, month, location NULLS LAST"""

ATTENDANCE_BY_EMPLOYMENT_TYPE = STAR_CTES + f"""
SELECT employment_type, job_title, {_ALL_STATUS}
FROM facts GROUP BY employment_type, job_title
ORDER BY employment_type NULLS LAST, job_title NULLS LAST"""

WEEKEND_ATTENDANCE = STAR_CTES + f"""
SELECT department, day_name, CAST(count(*) AS BIGINT) AS records,
  {_count('hadir')} AS on_time, {_count('terlambat')} AS late,
  {_round(f'count(CASE WHEN {ATTENDED} THEN 1 END)', 'count(*)', 2, 100)} AS attendance_pct
FROM facts WHERE NOT is_workday GROUP BY department, day_name"""

DEPARTMENT_SHIFT_MIX = STAR_CTES + f"""
SELECT department, shift_code, CAST(count(*) AS BIGINT) AS records,
  {_count('hadir')} AS on_time, {_count('terlambat')} AS late,
  {_round('sum(late_min)', 'count(late_min)', 1)} AS avg_late_min,
  {_round('sum(overtime_min)', 'count(overtime_min)', 1)} AS avg_overtime_min,
  {_round(f'count(CASE WHEN {ATTENDED} THEN 1 END)', 'count(*)', 2, 100)} AS attendance_pct
FROM facts GROUP BY department, shift_code ORDER BY department, shift_code"""

_ATT_CODE_NORM = STAR_CTES.replace(
    "JOIN dim_employee e ON v.employee_code = e.employee_code",
    f"JOIN dim_employee e ON {_norm('v.employee_code')} = e.employee_code").replace(
    "JOIN dim_shift s ON v.shift_code = s.shift_code",
    f"JOIN dim_shift s ON {_norm('v.shift_code')} = s.shift_code")

FACT_ATTENDANCE_NORMALIZED_KEYS = _ATT_CODE_NORM + "SELECT * FROM fact_attendance"

_RULES = """, ruled AS (
  SELECT attendance_id, shift_code, clock_in, clock_out, late_min, overtime_min,
    CASE WHEN clock_in - start_time < 0 THEN 0 ELSE clock_in - start_time END AS late_same_day,
    CASE WHEN ((clock_in - start_time + 720) % 1440 + 1440) % 1440 - 720 < 0 THEN 0
         ELSE ((clock_in - start_time + 720) % 1440 + 1440) % 1440 - 720 END AS late_nearest,
    CASE WHEN clock_out - end_time < 0 THEN 0 ELSE clock_out - end_time END AS overtime_same_day,
    CASE WHEN ((clock_out - end_time + 720) % 1440 + 1440) % 1440 - 720 < 0 THEN 0
         ELSE ((clock_out - end_time + 720) % 1440 + 1440) % 1440 - 720 END AS overtime_nearest
  FROM facts)
"""

LATENESS_MINUTES = STAR_CTES + _RULES + "SELECT attendance_id, late_same_day, late_nearest FROM ruled"
OVERTIME_MINUTES = STAR_CTES + _RULES + \
    "SELECT attendance_id, overtime_same_day, overtime_nearest FROM ruled"
CLOCK_RULE_DISAGREEMENTS = STAR_CTES + _RULES + """
SELECT attendance_id, shift_code, clock_in, clock_out, late_same_day, late_nearest,
       overtime_same_day, overtime_nearest
FROM ruled WHERE coalesce(late_same_day <> late_nearest, false)
              OR coalesce(overtime_same_day <> overtime_nearest, false)"""
AUDIT_MINUTES_MISMATCH = STAR_CTES + _RULES + """
SELECT attendance_id, late_min, late_same_day, overtime_min, overtime_same_day
FROM ruled WHERE late_min IS DISTINCT FROM late_same_day
              OR overtime_min IS DISTINCT FROM overtime_same_day"""
AUDIT_CHECKOUT_BEFORE_CHECKIN = STAR_CTES + """
SELECT attendance_id, shift_code, clock_in, clock_out, end_time < start_time AS is_overnight
FROM facts WHERE clock_out < clock_in"""

AUDIT_UNKNOWN_STATUS = """
SELECT status, CAST(count(*) AS BIGINT) AS records FROM attendance
WHERE status IS NULL OR lower(status) NOT IN ('hadir', 'terlambat', 'absen', 'izin')
GROUP BY status"""

AUDIT_DUPLICATE_CODES = STAR_CTES + """
SELECT employee_code, CAST(count(*) AS BIGINT) AS rows FROM dim_employee
WHERE employee_code IS NOT NULL GROUP BY employee_code HAVING count(*) >= 2"""

AUDIT_DEPARTMENT_CONFLICTS = STAR_CTES + """
SELECT employee_name, department, CAST(count(*) AS BIGINT) AS rows FROM dim_employee
WHERE employee_name IS NOT NULL AND department IS NOT NULL
  AND employee_name IN (SELECT employee_name FROM dim_employee
                        WHERE employee_name IS NOT NULL AND department IS NOT NULL
                        GROUP BY employee_name HAVING count(DISTINCT department) >= 2)
GROUP BY employee_name, department"""

AUDIT_DIMENSION_KEY_REPEATS = STAR_CTES + """
SELECT 'dim_employee' AS table_name, employee_code AS natural_key, CAST(count(*) AS BIGINT) AS rows
FROM dim_employee WHERE employee_code IS NOT NULL GROUP BY employee_code HAVING count(*) >= 2
UNION ALL
SELECT 'dim_shift', shift_code, CAST(count(*) AS BIGINT) FROM dim_shift
WHERE shift_code IS NOT NULL GROUP BY shift_code HAVING count(*) >= 2
UNION ALL
SELECT 'dim_department', department, CAST(count(*) AS BIGINT) FROM dim_department
WHERE department IS NOT NULL GROUP BY department HAVING count(*) >= 2"""

AUDIT_REPEATED_EMPLOYEE_DAYS = STAR_CTES + """
SELECT employee_code, work_date, CAST(count(*) AS BIGINT) AS records FROM facts
GROUP BY employee_code, work_date HAVING count(*) >= 2"""

AUDIT_INVALID_TIMES = STAR_CTES + f"""
SELECT src_ord, employee_code, work_date, shift_code, clock_in, clock_out,
  CASE WHEN clock_in IS NULL OR clock_out IS NULL THEN 'missing'
       WHEN {_clock('clock_in')} IS NULL OR {_clock('clock_out')} IS NULL THEN 'malformed'
       ELSE 'reversed' END AS reason
FROM valid
WHERE {ATTENDED} AND (clock_in IS NULL OR clock_out IS NULL
   OR {_clock('clock_in')} IS NULL OR {_clock('clock_out')} IS NULL
   OR ({_clock('clock_out')} < {_clock('clock_in')}
       AND shift_code IN (SELECT shift_code FROM dim_shift WHERE end_time > start_time)))"""

DROPPED_RECORDS = STAR_CTES + f"""
, codes AS (
  SELECT e.employee_code, bool_or(d.department IS NOT NULL) AS dept_ok
  FROM dim_employee e LEFT JOIN (SELECT DISTINCT department FROM dim_department) d
    ON e.department = d.department
  WHERE e.employee_code IS NOT NULL GROUP BY e.employee_code)
SELECT a.src_ord, a.employee_code, a.work_date, a.shift_code,
  CASE WHEN {_date('a.work_date')} IS NULL THEN 'invalid_date'
       WHEN c.employee_code IS NULL THEN 'unknown_employee'
       WHEN a.shift_code NOT IN (SELECT shift_code FROM dim_shift WHERE shift_code IS NOT NULL)
         THEN 'unknown_shift'
       WHEN NOT c.dept_ok THEN 'unknown_department' END AS reason
FROM attendance a LEFT JOIN codes c ON a.employee_code = c.employee_code
WHERE {_date('a.work_date')} IS NULL OR c.employee_code IS NULL
   OR a.shift_code NOT IN (SELECT shift_code FROM dim_shift WHERE shift_code IS NOT NULL)
   OR NOT c.dept_ok"""

FLAG_RESENT_RECORDS = """
SELECT src_ord, first_src_ord FROM (
  SELECT src_ord, min(src_ord) OVER (PARTITION BY employee_code, work_date, shift_code, status,
    clock_in, clock_out, late_min, overtime_min) AS first_src_ord FROM attendance)
WHERE src_ord > first_src_ord"""

EMPLOYEES_WITH_FACTS = STAR_CTES + """
SELECT DISTINCT employee_code, employee_name, department FROM dim_employee
WHERE employee_id IN (SELECT employee_id FROM fact_attendance)"""

EMPLOYEES_WITHOUT_FACTS = STAR_CTES + """
SELECT employee_id, employee_code, employee_name, department FROM dim_employee
WHERE employee_id NOT IN (SELECT employee_id FROM fact_attendance)"""

CALENDAR_RANGE = STAR_CTES + """
SELECT CAST(d AS DATE) AS work_date, dayname(d) AS day_name, isodow(d) < 6 AS is_workday
FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d
      FROM valid)"""

WORKDAY_CALENDAR = STAR_CTES + """
SELECT CAST(d AS DATE) AS work_date, dayname(d) AS day_name
FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d
      FROM valid) WHERE isodow(d) < 6"""

EXPECTED_ROSTER = STAR_CTES + """
, days AS (SELECT CAST(d AS DATE) AS work_date
           FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d
                 FROM valid) WHERE isodow(d) < 6)
SELECT c.employee_code, days.work_date
FROM (SELECT DISTINCT employee_code FROM dim_employee WHERE employee_code IS NOT NULL) c, days"""

MISSING_ATTENDANCE = STAR_CTES + """
, days AS (SELECT CAST(d AS DATE) AS work_date
           FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d
                 FROM valid) WHERE isodow(d) < 6),
codes AS (SELECT employee_code, min(hire_date) AS hired FROM dim_employee
          WHERE employee_code IS NOT NULL GROUP BY employee_code)
SELECT c.employee_code, days.work_date FROM codes c, days
WHERE (c.hired IS NULL OR days.work_date >= c.hired)
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.employee_code = c.employee_code
                  AND f.work_date = days.work_date)"""

# Every planned day is listed for every employee, then counted.
SHIFT_ROSTER_COVERAGE = STAR_CTES + f"""
, days AS (SELECT CAST(d AS DATE) AS work_date
           FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d
                 FROM valid) WHERE isodow(d) < 6),
entries AS (
  SELECT {_norm('employee_code')} AS employee_code, {_norm('shift_code')} AS shift_code,
         {_date('first_day')} AS first_day,
         CASE WHEN last_day IS NULL THEN DATE '9999-12-31' ELSE {_date('last_day')} END AS last_day
  FROM shift_roster),
planned AS (
  SELECT days.work_date, e.shift_code, count(DISTINCT e.employee_code) AS expected
  FROM entries e JOIN days ON days.work_date BETWEEN e.first_day AND e.last_day
  WHERE e.employee_code IN (SELECT employee_code FROM dim_employee)
    AND e.shift_code IN (SELECT shift_code FROM dim_shift)
  GROUP BY ALL),
present AS (
  SELECT work_date, shift_code, count(DISTINCT employee_code) AS actual
  FROM facts WHERE {ATTENDED} GROUP BY ALL)
SELECT work_date, shift_code, coalesce(expected, 0) AS expected, coalesce(actual, 0) AS actual
FROM planned FULL JOIN present USING (work_date, shift_code)"""

MONTHLY_TIMESHEETS = STAR_CTES + f"""
, worked AS (
  SELECT employee_code, work_date, {_clock('clock_in')} AS i, {_clock('clock_out')} AS o
  FROM valid WHERE {ATTENDED} AND employee_code IN (SELECT employee_code FROM dim_employee)
    AND src_ord NOT IN (SELECT src_ord FROM ({FLAG_RESENT_RECORDS})))
SELECT employee_code, CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month,
  count(DISTINCT work_date) AS days_worked,
  CAST(sum(o - i + CASE WHEN o < i THEN 1440 ELSE 0 END) AS BIGINT) AS worked_min,
  count(*) FILTER (WHERE i IS NULL OR o IS NULL) AS incomplete_records
FROM worked GROUP BY ALL"""

# Workdays are ranked over a calendar; a run of absences keeps its distance to that rank.
ABSENCE_STREAKS = STAR_CTES + f"""
, ranked AS (
  SELECT CAST(d AS DATE) AS work_date, row_number() OVER (ORDER BY d) AS n
  FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d FROM valid)
  WHERE isodow(d) < 6),
absent AS (
  SELECT employee_code, work_date FROM facts GROUP BY ALL
  HAVING count(*) FILTER (WHERE lower(status) = 'absen') > 0 AND count(*) FILTER (WHERE {ATTENDED}) = 0)
SELECT employee_code, min(work_date) AS first_day, max(work_date) AS last_day, count(*) AS workdays
FROM (SELECT *, n - row_number() OVER (PARTITION BY employee_code ORDER BY n) AS streak
      FROM absent JOIN ranked USING (work_date))
GROUP BY employee_code, streak"""

# Every pair of a record and its employee's roster entries is compared.
UNPLANNED_SHIFTS = STAR_CTES + f"""
, days AS (SELECT CAST(d AS DATE) AS day
           FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d
                 FROM valid) WHERE isodow(d) < 6),
entries AS (
  SELECT {_norm('employee_code')} AS employee_code, {_norm('shift_code')} AS shift_code,
         {_date('first_day')} AS first_day,
         CASE WHEN last_day IS NULL THEN DATE '9999-12-31' ELSE {_date('last_day')} END AS last_day
  FROM shift_roster),
planned AS (
  SELECT DISTINCT e.employee_code, e.shift_code, days.day
  FROM entries e JOIN days ON days.day BETWEEN e.first_day AND e.last_day
  WHERE e.shift_code IN (SELECT shift_code FROM dim_shift)),
worked AS (
  SELECT src_ord, employee_code, work_date, shift_code FROM valid WHERE {ATTENDED}
    AND src_ord NOT IN (SELECT src_ord FROM ({FLAG_RESENT_RECORDS}))
    AND employee_code IN (SELECT employee_code FROM dim_employee WHERE department IN (SELECT department FROM dim_department))
    AND shift_code IN (SELECT shift_code FROM dim_shift))
SELECT src_ord, employee_code, work_date, shift_code,
  CASE WHEN employee_code NOT IN (SELECT employee_code FROM planned) THEN 'no_roster'
       WHEN (employee_code, work_date) NOT IN (SELECT (employee_code, day) FROM planned) THEN 'not_planned'
       ELSE 'other_shift' END AS reason
FROM worked WHERE (employee_code, work_date, shift_code) NOT IN (SELECT (employee_code, day, shift_code) FROM planned)"""

# Attended records with both clock times, from their start to their end.
_PLACED = STAR_CTES + f"""
, clocked AS (
  SELECT src_ord, employee_code, work_date, shift_code, {_clock('clock_in')} AS i, {_clock('clock_out')} AS o
  FROM valid WHERE {ATTENDED} AND employee_code IN (SELECT employee_code FROM dim_employee)
    AND src_ord NOT IN (SELECT src_ord FROM ({FLAG_RESENT_RECORDS}))),
first_shift AS (SELECT shift_code, start_time FROM dim_shift QUALIFY row_number() OVER (PARTITION BY shift_code ORDER BY shift_id) = 1),
started AS (
  SELECT src_ord, employee_code, work_date, o,
    coalesce(start_time + (i - start_time + 2160) % 1440 - 720, i) AS minute
  FROM clocked LEFT JOIN first_shift USING (shift_code) WHERE i IS NOT NULL AND o IS NOT NULL),
placed AS (
  SELECT src_ord, employee_code, work_date,
    CAST(work_date AS TIMESTAMP) + to_minutes(CAST(minute AS BIGINT)) AS started_at,
    CAST(work_date AS TIMESTAMP) + to_minutes(CAST(minute + (o - minute + 2880) % 1440 AS BIGINT)) AS ended_at
  FROM started)"""

SHORT_REST_BREAKS = _PLACED + """
, compared AS (
  SELECT *, max(ended_at) OVER (PARTITION BY employee_code ORDER BY started_at, src_ord
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_end
  FROM placed)
SELECT src_ord, employee_code, work_date, previous_end, started_at,
  CAST(date_diff('minute', previous_end, started_at) AS INTEGER) AS rest_min
FROM compared WHERE date_diff('minute', previous_end, started_at) < 660"""

# People are counted at each arrival and at each full hour: a count only rises there.
SITE_OCCUPANCY = _PLACED + """
, present AS (
  SELECT DISTINCT src_ord, location, started_at, ended_at
  FROM placed JOIN dim_employee USING (employee_code) JOIN dim_department USING (department)
  WHERE started_at < ended_at),
hours AS (SELECT DISTINCT location, unnest(generate_series(date_trunc('hour', started_at), ended_at - INTERVAL 1 MINUTE, INTERVAL 1 HOUR)) AS moment
          FROM present),
moments AS (SELECT location, moment FROM hours UNION SELECT location, started_at FROM present),
moves AS (
  SELECT location, moment, 0 AS change FROM moments
  UNION ALL SELECT location, started_at, 1 FROM present UNION ALL SELECT location, ended_at, -1 FROM present),
levels AS (
  SELECT location, moment, sum(sum(change)) OVER (PARTITION BY location ORDER BY moment) AS people
  FROM moves GROUP BY location, moment)
SELECT location, date_trunc('hour', moment) AS hour_start, CAST(max(people) AS BIGINT) AS people
FROM levels GROUP BY ALL HAVING max(people) > 0"""

SHARED_CLOCK_INS = STAR_CTES + f"""
, dates AS (
  SELECT employee_code, work_date, min({_clock('clock_in')}) AS clock_in
  FROM valid WHERE {ATTENDED} AND {_clock('clock_in')} IS NOT NULL AND employee_code IN (SELECT employee_code FROM dim_employee)
  GROUP BY ALL HAVING count(DISTINCT {_clock('clock_in')}) = 1),
days AS (SELECT employee_code, count(*) AS days FROM dates GROUP BY ALL),
shared AS (
  SELECT a.employee_code AS employee_code_1, b.employee_code AS employee_code_2, count(*) AS shared_days
  FROM dates a JOIN dates b ON a.work_date = b.work_date AND a.clock_in = b.clock_in AND a.employee_code < b.employee_code
  GROUP BY ALL)
SELECT employee_code_1, employee_code_2, shared_days, a.days AS days_1, b.days AS days_2
FROM shared JOIN days a ON a.employee_code = employee_code_1 JOIN days b ON b.employee_code = employee_code_2
WHERE shared_days >= 10 AND 2 * shared_days >= greatest(a.days, b.days)"""

# All pairs of employee records are compared.
LIKELY_SAME_PERSON = STAR_CTES + """
, people AS (
  SELECT *, list_distinct(list_transform(range(1, greatest(length(employee_name) - 2, 1) + 1), lambda i: substr(employee_name, i, 3))) AS pieces
  FROM dim_employee WHERE employee_name <> ''),
pairs AS (
  SELECT a.employee_id AS employee_id_1, b.employee_id AS employee_id_2,
    len(list_intersect(a.pieces, b.pieces)) AS common, len(a.pieces) + len(b.pieces) AS total,
    coalesce(a.department = b.department, false) AS same_department, coalesce(a.hire_date = b.hire_date, false) AS same_hire_date
  FROM people a JOIN people b ON a.employee_id < b.employee_id AND a.employee_code <> b.employee_code)
SELECT employee_id_1, employee_id_2, common / (total - common) AS similarity, same_department, same_hire_date
FROM pairs WHERE common / (total - common) >= 0.6"""

PAYROLL_RELEASE_RUN = f"""
WITH sheets AS ({MONTHLY_TIMESHEETS}),
doubled AS (
  SELECT employee_code, CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month, count(*) AS n
  FROM ({SHORT_REST_BREAKS}) WHERE rest_min < 0 GROUP BY ALL)
SELECT sheets.*, coalesce(n, 0) AS overlapping_records, incomplete_records = 0 AND n IS NULL AS released
FROM sheets LEFT JOIN doubled USING (employee_code, year, month)"""

STREAM_CLOSED_DAYS = STAR_CTES + f"""
, counted AS (
  SELECT rf.work_date, rf.status, rf.late_min, department, CAST(rf.work_date + 8 AS TIMESTAMP) AS closed_at
  FROM rf JOIN dim_department USING (department_id) JOIN attendance USING (src_ord)
  WHERE received_at < CAST(rf.work_date + 8 AS TIMESTAMP))
SELECT work_date, department, closed_at, count(*) AS records, {_count('hadir')} AS on_time, {_count('terlambat')} AS late,
  {_round('sum(late_min)', 'count(late_min)', 1)} AS avg_late_min,
  {_round(f"({_count('hadir')} + {_count('terlambat')})", 'count(*)', 2, 100)} AS attendance_pct
FROM counted WHERE closed_at <= (SELECT max(received_at) FROM attendance) GROUP BY ALL"""

MONTHLY_TREND = "SELECT month_label, department, attendance_pct FROM (" + MONTHLY_SUMMARY + ")"
SHIFT_LATENESS = "SELECT shift_code, avg_late_min FROM (" + SHIFT_STATS + ")"
STATUS_DISTRIBUTION = f"""
SELECT department, status, CAST(count AS BIGINT) AS count FROM (
  UNPIVOT (SELECT department, sum(on_time) AS on_time, sum(late) AS late, sum(absent) AS absent,
                  sum(on_leave) AS on_leave
           FROM ({MONTHLY_SUMMARY}) GROUP BY department)
  ON on_time, late, absent, on_leave INTO NAME status VALUE count)"""
WEEKDAY_HEATMAP_LONG = f"""
SELECT day_name, department,
  CAST(sum(CAST(round(attendance_pct * 100) AS BIGINT)) AS DOUBLE) / (count(*) * 100.0)
    AS avg_attendance_pct
FROM ({DAILY_ATTENDANCE}) GROUP BY day_name, department"""

# ------------------------------------------------------ warehouse constraints
def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _primary_key_body() -> str:
    from rollcall.schemas import PRIMARY_KEYS
    return _union([f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, "
                   f"CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY {k} "
                   f"HAVING {k} IS NULL OR count(*) > 1" for t, k in PRIMARY_KEYS.items()])


def _not_null_body() -> str:
    from rollcall.schemas import NULLABLE_COLUMNS, WAREHOUSE_SCHEMAS
    parts = []
    for t, schema in WAREHOUSE_SCHEMAS.items():
        for c in schema.fieldNames():
            if c not in NULLABLE_COLUMNS.get(t, ()):
                parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                             f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows "
                             f"FROM {t}")
    return f"SELECT * FROM ({_union(parts)}) WHERE null_rows > 0"


def _foreign_key_body() -> str:
    from rollcall.schemas import FOREIGN_KEYS
    return _union([f"SELECT attendance_id, '{k}' AS column_name, CAST({k} AS BIGINT) AS key_value "
                   f"FROM fact_attendance WHERE {k} IS NULL OR {k} NOT IN (SELECT {k} FROM {d})"
                   for k, d in FOREIGN_KEYS.items()])


def _lengths_body() -> str:
    from rollcall.schemas import PRIMARY_KEYS, TEXT_LENGTHS
    return _union([f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                   f"CAST({PRIMARY_KEYS[t]} AS BIGINT) AS row_id, CAST(length({c}) AS INTEGER) "
                   f"AS length FROM {t} WHERE length({c}) > {n}"
                   for t, cols in TEXT_LENGTHS.items() for c, n in cols.items()])


AUDIT_PRIMARY_KEY = STAR_CTES + _primary_key_body()
AUDIT_NOT_NULL = STAR_CTES + _not_null_body()
AUDIT_FOREIGN_KEYS = STAR_CTES + _foreign_key_body()
AUDIT_LENGTHS = STAR_CTES + _lengths_body()

ATTENDANCE_ETL_RUN = STAR_CTES + f"""
, findings AS (
  SELECT (SELECT count(*) FROM ({_primary_key_body()}))
       + (SELECT count(*) FROM ({_not_null_body()}))
       + (SELECT count(*) FROM ({_foreign_key_body()}))
       + (SELECT count(*) FROM ({_lengths_body()})) AS n)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, (SELECT n = 0 FROM findings) AS published
FROM (SELECT 'dim_employee' AS table_name, count(*) AS row_count FROM dim_employee
      UNION ALL SELECT 'dim_date', count(*) FROM dim_date
      UNION ALL SELECT 'dim_shift', count(*) FROM dim_shift
      UNION ALL SELECT 'dim_department', count(*) FROM dim_department
      UNION ALL SELECT 'fact_attendance', count(*) FROM fact_attendance)"""

# ------------------------------------------------------- top-20 validation
_TOP = f"""
, top AS (
  SELECT *, row_number() OVER (ORDER BY total_late_min DESC NULLS LAST, employee_code NULLS LAST,
           employee_name NULLS LAST, department NULLS LAST, job_title NULLS LAST) AS pos
  FROM (SELECT employee_code, employee_name, employee_department AS department, job_title,
        {_EMPLOYEE_MEASURES}
        FROM facts GROUP BY employee_code, employee_name, employee_department, job_title)
  QUALIFY pos <= 20),
names AS (
  SELECT employee_name FROM top WHERE employee_name IS NOT NULL AND department IS NOT NULL
  GROUP BY employee_name HAVING count(DISTINCT department) >= 2),
verified AS (
  SELECT DISTINCT employee_code, employee_name, department FROM dim_employee
  WHERE employee_id IN (SELECT employee_id FROM fact_attendance)
    AND employee_name IN (SELECT employee_name FROM names)),
fix AS (
  SELECT employee_name, department AS fixed FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_name
                                 ORDER BY employee_code, department IS NULL, department) AS rn
    FROM verified) WHERE rn = 1),
repaired AS (
  SELECT t.employee_code, t.employee_name,
         CASE WHEN f.employee_name IS NOT NULL THEN f.fixed ELSE t.department END AS department,
         t.job_title, t.scheduled_days, t.on_time, t.late, t.absent, t.total_late_min,
         t.avg_late_min, t.overtime_hours, t.pos
  FROM top t LEFT JOIN fix f ON t.employee_name = f.employee_name),
labelled AS (
  SELECT *, CASE WHEN (SELECT count(*) > count(DISTINCT employee_name) FROM top
                       WHERE employee_name IS NOT NULL)
                 THEN employee_name || ' (' || employee_code || ')'
                 ELSE employee_name END AS display_name
  FROM repaired)
"""

VERIFY_EMPLOYEES = STAR_CTES + _TOP + "SELECT * FROM verified"
RECONCILE_DEPARTMENTS = STAR_CTES + _TOP + """
SELECT employee_code, employee_name, department, job_title, scheduled_days, on_time, late, absent,
       total_late_min, avg_late_min, overtime_hours FROM repaired ORDER BY pos"""
DISPLAY_NAMES = STAR_CTES + _TOP + """
SELECT employee_code, employee_name,
       CASE WHEN (SELECT count(*) > count(DISTINCT employee_name) FROM top
                  WHERE employee_name IS NOT NULL)
            THEN employee_name || ' (' || employee_code || ')' ELSE employee_name END
         AS display_name
FROM top ORDER BY pos"""
LATENESS_LEADERBOARD = STAR_CTES + _TOP + """
SELECT display_name, total_late_min, department, employee_code, job_title, scheduled_days,
       avg_late_min, overtime_hours
FROM labelled ORDER BY total_late_min DESC NULLS LAST, employee_code"""

# ------------------------------------------------------------ streaming results
STREAM_EMPLOYEE_LATENESS = STAR_CTES + f"""
SELECT employee_code, CAST(count(*) AS BIGINT) AS records, {_count('terlambat')} AS late,
       CAST(sum(late_min) AS BIGINT) AS total_late_min
FROM facts GROUP BY employee_code"""

LATE_RECORD_QUARANTINE = STAR_CTES + """
SELECT src_ord, employee_code, work_date, received_at,
       CAST(date_diff('day', work_date, CAST(received_at AS DATE)) AS INTEGER) AS days_late
FROM valid WHERE date_diff('day', work_date, CAST(received_at AS DATE)) >= 8"""

STREAM_DEDUPE_RECORDS = f"""
SELECT * FROM attendance WHERE src_ord NOT IN (SELECT src_ord FROM ({FLAG_RESENT_RECORDS}))"""

# ------------------------------------------------------------------ job summaries
_CHART_COUNTS = f"""
SELECT 'monthly_trend' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM ({MONTHLY_SUMMARY})
UNION ALL SELECT 'status_distribution', CAST(4 * count(DISTINCT department) AS BIGINT)
  FROM ({MONTHLY_SUMMARY})
UNION ALL SELECT 'shift_lateness', CAST(count(*) AS BIGINT) FROM ({SHIFT_STATS})
UNION ALL SELECT 'lateness_leaderboard', CAST(count(*) AS BIGINT) FROM ({EMPLOYEE_STATS})
UNION ALL SELECT 'weekday_heatmap', CAST(count(DISTINCT day_name) AS BIGINT) FROM ({DAILY_ATTENDANCE})"""

DASHBOARD_REPORT_RUN = _CHART_COUNTS
EXPORT_CHART_DATASETS = f"""
SELECT dataset, 'parquet' AS format, row_count FROM ({_CHART_COUNTS})"""
