"""The daily report: late files amend it, and it equals one over all files at once."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same

from rivulet.plans import daily_report

LINES = "dir string, file_name string, line_no int, line string"
R, M = daily_report.FEEDS.values()


def file(label, name, *lines):
    return [(label, name, i, line) for i, line in enumerate(["column_1,n,event_time", *lines], 1)]


# readings and matches made up for the test; "late" and "empty" come in the last run
FIRST = file(R, "a.csv", "k1,3,2024-03-04 10:00:00", "k1,3,2024-03-04 10:00:00", ",7,2024-03-05 00:00:00", "k2,1,never") + file(M, "a.csv", "k1,n/a,2024-03-04 23:59:59")
LATE = file(R, "late.csv", "k1,5,2024-03-04 01:00:00", "k3,2147483647,2024-03-06 01:00:00", "k3,2147483647,2024-03-06 01:00:00") + file(M, "empty.csv")
EXPECTED = {
    ("k1", dt.date(2024, 3, 4), 3, 11, 1, None), (None, dt.date(2024, 3, 5), 1, 7, 0, None), ("k3", dt.date(2024, 3, 6), 2, 4294967294, 0, None),
}


def rows(report):
    return {tuple(r) for r in report.report().select("column_1", "day", "readings", "readings_total", "matches", "matches_total").collect()}


@pytest.mark.parametrize("runs", [[FIRST + LATE], [LATE, FIRST], [FIRST, FIRST + LATE, LATE]])
def test_report_is_the_same_however_files_arrive(spark, tmp_path, runs):
    report = daily_report.daily_totals(spark, str(tmp_path / "report"))
    for lines in runs:
        daily_report.amend_with_files(report, spark.createDataFrame(lines, LINES))
    assert rows(report) == EXPECTED and report.report().count() == len(EXPECTED)
    assert report.applied_files().count() == 4


def test_a_run_that_died_is_taken_again_and_other_days_stay(spark, tmp_path):
    report = daily_report.daily_totals(spark, str(tmp_path / "report"))
    daily_report.amend_with_files(report, spark.createDataFrame(FIRST, LINES))
    daily_report.amend_with_files(report, spark.createDataFrame(LATE, LINES))
    (tmp_path / "report/run=2/_SUCCESS").rename(tmp_path / "mark")  # as if the second run had died while it wrote
    assert {r[0] for r in rows(report)} == {"k1", None}
    daily_report.amend_with_files(report, spark.createDataFrame(LATE, LINES))
    assert rows(report) == EXPECTED
    assert {p.name for p in (tmp_path / "report/run=3/kind=totals").iterdir() if p.is_dir()} == {"day=2024-03-04", "day=2024-03-06"}


def test_report_of_the_tables_equals_sql(spark, tables):
    assert_same(daily_report.daily_feed_report(spark, tables), tables, daily_report.DAILY_FEED_REPORT_SQL)
