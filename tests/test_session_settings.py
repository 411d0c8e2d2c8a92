"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from rollcall import entrypoints as q
from rollcall.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, duck_rows, rows_of

OTHER_SESSION = {"spark.sql.session.timeZone": "America/New_York",
                 "spark.sql.ansi.enabled": "false"}


@pytest.fixture()
def other_session(spark):
    saved = {k: spark.conf.get(k) for k in OTHER_SESSION}
    for k, v in OTHER_SESSION.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["parse_attendance_records", "dim_date", "fact_attendance",
                                  "late_record_quarantine", "dropped_records",
                                  "calendar_range"])
def test_same_rows_in_another_session(spark, data_root, other_session, name):
    folder = f"{data_root}/sf0.001"
    assert_same_rows(rows_of(getattr(q, name)(spark, folder)),
                     duck_rows(duck(folder), getattr(ref, name.upper())))
