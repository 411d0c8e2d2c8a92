"""rollcall: a Spark-native workforce-attendance warehouse and reporting library.

Raw HR and time-clock tables go in; a five-table star schema (employees, dates,
shifts, departments and attendance facts), data-quality audits, periodic
reports and chart-ready datasets come out. Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
