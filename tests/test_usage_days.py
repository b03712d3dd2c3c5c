"""Daily usage kept beside a report table: the same exact figures as from the rows, and only changed
days are read. Rows are made up for the tests."""

import datetime as dt
import os

from compare import assert_same_rows
from creditlens.operators import daily_usage, usage
from creditlens.operators.clean import clean_usage_reports
from creditlens.sources import report_table, usage_days
from fixtures import raw_rows

LATER = ["2024-04-30,gus,IDE,2,1.5,3,Pro,false,0.5,1000,p1", "2024-04-30,new,IDE,1,1,4,,false,0,1000,p1",
         "2024-05-02,'bob',CLI,1,1,4,Pro,false,0,1000,p1", "not a day,hal,CLI,1,1,4,Pro,false,0,1000,p1"]


def _check_reports(spark, table):
    days = usage_days.refresh_usage_days(spark, table)
    rows = report_table.read_table(spark, table)
    for name, report in daily_usage.usage_reports(days).items():
        expected = usage.client_message_share(usage.usage_by_client(rows)) if name == "client_message_share" else getattr(usage, name)(rows)
        assert report.columns == expected.columns, name
        assert_same_rows(report.collect(), expected.collect())
    assert_same_rows(daily_usage.usage_summary(days).collect(), usage.usage_summary(rows).collect())
    return days


def test_same_figures_as_from_the_rows_after_each_change(spark, work_dir):
    table = os.path.join(work_dir, "table")
    report_table.write_table(clean_usage_reports(raw_rows(spark)), table)
    _check_reports(spark, table)
    report_table.append_rows(clean_usage_reports(raw_rows(spark, LATER)), table)
    assert set(usage_days.changed_days(spark, table)[0]) == {dt.date(2024, 4, 30), dt.date(2024, 5, 2), None}
    _check_reports(spark, table)
    assert usage_days.changed_days(spark, table) == ({}, [])
    # A day loses its rows: its users and sums go as well.
    nothing = report_table.read_table(spark, table).where("false")
    report_table.replace_days(spark, table, nothing, os.path.join(work_dir, "stage"), days=[dt.date(2024, 4, 30), None])
    left = _check_reports(spark, table)
    assert left.where("date = DATE'2024-04-30' OR date IS NULL").isEmpty()


def test_users_keep_their_numbers(spark, work_dir):
    path = os.path.join(work_dir, "users")
    ids = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "userid string")
    first = {r.userid: r.user_no for r in usage_days._number_users(spark, ids, path).collect()}
    assert sorted(first.values()) == [1, 2]
    more = spark.createDataFrame([("a",), ("c",)], "userid string")
    assert {r.userid: r.user_no for r in usage_days._number_users(spark, more, path).collect()} == first | {"c": 3}


def test_users_beyond_one_bitmap(spark):
    rows = clean_usage_reports(raw_rows(spark, [f"2024-04-{d},u{n},IDE,1,1,1,Pro,false,0,1000,p" for d, n in ((10, 1), (11, 1), (11, 2), (12, 3))]))
    numbers = spark.createDataFrame([("u1", 1), ("u2", 32768), ("u3", 32769)], "userid string, user_no long")
    days = daily_usage.summarise_days(rows, numbers)
    assert {r.bucket for r in days.collect()} == {1, 2}
    assert daily_usage.usage_reports(days)["overall_metrics"].first().total_users == 3


def test_no_rows(spark):
    rows = clean_usage_reports(raw_rows(spark)).where("false")
    days = daily_usage.summarise_days(rows, spark.createDataFrame([], usage_days.USERS_SCHEMA))
    assert [tuple(r) for r in daily_usage.usage_summary(days).collect()] == [("overall_metrics", None, 0, 0, 0.0)]
