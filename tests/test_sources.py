"""Catalog choice and the CSV export round trip. Catalog entries are made up for the tests."""

import csv
import datetime as dt
import os

import pytest

from creditlens.operators import usage
from creditlens.plans import snapshot
from creditlens.plans.base import clean_reports
from creditlens.sources import catalog, tables
from creditlens.sources.export import export_and_verify
from creditlens.sources.tables import REPORT_COLUMNS
from conftest import data_dir
from fixtures import raw_rows

T = dt.datetime(2025, 1, 1)


def _catalog(spark):
    rows = [("db", "user_report", "logs/", "EXTERNAL_TABLE", T),
            ("db", "User_Report_Tmp", "tmp/", "EXTERNAL_TABLE", T),
            ("db", "user_report", "logs/", "EXTERNAL_TABLE", T),
            ("solo", "only_table", "x/", "EXTERNAL_TABLE", T),
            ("views", "a_view", None, "VIRTUAL_VIEW", T)]
    return spark.createDataFrame(rows, "database_name string, table_name string, location string, "
                                       "table_type string, updated_at timestamp")


def test_catalog_choice(spark):
    cat = _catalog(spark)
    assert tuple(catalog.resolve_catalog_table(cat, "db").first()) == ("db", "User_Report_Tmp", "tmp/")
    assert tuple(catalog.resolve_catalog_table(cat, "db", "user_report").first()) == ("db", "user_report", "logs/")
    assert tuple(catalog.resolve_catalog_table(cat, "db", "not_yet").first()) == ("db", "not_yet", None)
    assert tuple(catalog.resolve_catalog_table(cat, "solo").first()) == ("solo", "only_table", "x/")
    assert tuple(catalog.resolve_catalog_table(cat, "views").first()) == ("views", "a_view", None)
    with pytest.raises(catalog.NoReportTable, match="empty_db"):
        catalog.resolve_catalog_table(cat, "empty_db")


def test_export_round_trip_and_overwrite(spark, work_dir):
    report = usage.usage_by_client(clean_reports(spark, data_dir("odd")))
    path = os.path.join(work_dir, "by_client")
    first = export_and_verify(report, path).collect()
    second = export_and_verify(report, path).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, report.collect()), key=str)
    assert len(second) == len(first)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == ",".join(report.columns)


def test_scan_fails_on_an_empty_database(spark):
    store = spark.createDataFrame([], "date string, userid string, source_file string")
    with pytest.raises(catalog.NoReportTable):
        catalog.scan_catalogued_reports(_catalog(spark), store, "empty_db", "user_report")


def test_session_catalog_choice(spark, work_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS creditlens_choice_test")
    # The session catalog keeps table names in lower case.
    for name in ("zeta_reports", "alpha_reports"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS creditlens_choice_test.{name} (date STRING) USING parquet "
                  f"LOCATION '{work_dir}/{name}'")
    assert catalog.resolve_session_table(spark, "creditlens_choice_test") == "creditlens_choice_test.alpha_reports"
    assert catalog.resolve_session_table(spark, "creditlens_choice_test", "zeta_reports") == \
        "creditlens_choice_test.zeta_reports"
    spark.sql("CREATE DATABASE IF NOT EXISTS creditlens_empty_test")
    with pytest.raises(catalog.NoReportTable):
        catalog.resolve_session_table(spark, "creditlens_empty_test")


def _land_csv(root, path, rows):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", newline="") as fh:
        csv.writer(fh).writerows([REPORT_COLUMNS, *rows])


def test_csv_folder_keeps_text_and_selects_accounts_and_regions(spark, work_dir):
    """Values made up for the test: quotes, outer spaces, commas, empty text."""
    row = ["2024-04-01", '"u1"', " IDE ", "1", "1.5", "2", "a,b", "TRUE", "", "None", "it's"]
    _land_csv(work_dir, "logs/111/user_report/us-east-1/2024/04/01/a b+c%20.csv", [row])
    _land_csv(work_dir, "logs/222/user_report/eu-west-1/2024/04/01/a.csv", [row, row])
    read = tables.read_usage_csv
    want = tuple(v or None for v in row)
    assert sorted(tuple(r)[:13] for r in read(spark, f"{work_dir}/").collect()) == \
        [want + ("111", "us-east-1")] + [want + ("222", "eu-west-1")] * 2
    assert read(spark, work_dir, account="222").count() == 2 == read(spark, f"file://{work_dir}", region="eu-west-1").count()
    assert read(spark, work_dir, "111", "eu-west-1").count() == 0
    assert len(read(spark, work_dir, "111").inputFiles()) >= 1
    names = spark.createDataFrame([], tables.USER_DIRECTORY_SCHEMA)
    report = snapshot.csv_folder_reports(spark, work_dir, names, f"{work_dir}-out", account="222")
    assert {(r.report, r.item): (r.users, r.messages, r.credits) for r in report.collect()} == {
        ("overall_metrics", None): (1, 4, 3.0), ("usage_by_client", " IDE "): (1, 4, 3.0),
        ("usage_by_tier", "a,b"): (1, 4, 3.0), ("daily_activity", "2024-04-01"): (1, 4, 3.0)}
    nothing = snapshot.csv_folder_reports(spark, work_dir, names, f"{work_dir}-none", account="333")
    assert [tuple(r) for r in nothing.collect()] == [("overall_metrics", None, 0, 0, 0.0)]


def test_reports_parse_the_csv_files_once(spark, work_dir):
    _land_csv(work_dir, "logs/1/user_report/r/a.csv", [["2024-04-01", "u", "IDE", "1", "1", "1", "Pro", "false", "0", "1", "p"]])
    names = spark.createDataFrame([], tables.USER_DIRECTORY_SCHEMA)
    report = snapshot.csv_folder_reports(spark, work_dir, names, f"{work_dir}-out")
    assert report.count() == 4 and report.inputFiles() and not [f for f in report.inputFiles() if f.endswith(".csv")]


def test_csv_with_other_header_fails_instead_of_shifting(spark, work_dir):
    _land_csv(work_dir, "logs/1/user_report/r/a.csv", [])
    with open(f"{work_dir}/logs/1/user_report/r/a.csv", "w") as fh:
        fh.write(",".join([REPORT_COLUMNS[1], REPORT_COLUMNS[0], *REPORT_COLUMNS[2:]]) + "\nu,2024-04-01,IDE,1,1,1,Pro,false,0,1,p\n")
    with pytest.raises(Exception, match="header"):
        tables.read_usage_csv(spark, work_dir).collect()


def test_session_catalog_table_is_chosen_or_named_in_the_error(spark, work_dir):
    names = spark.createDataFrame([], tables.USER_DIRECTORY_SCHEMA)
    spark.sql("CREATE DATABASE IF NOT EXISTS made_up_usage")
    with pytest.raises(catalog.NoReportTable, match="made_up_usage"):
        snapshot.session_table_reports(spark, "made_up_usage", names, f"{work_dir}/r")
    for i, name in enumerate(["b_reports", "a_reports"]):
        raw_rows(spark).limit(i + 1).write.parquet(f"{work_dir}/{name}")
        spark.catalog.createTable(f"made_up_usage.{name}", f"{work_dir}/{name}", "parquet")
    first = snapshot.session_table_reports(spark, "made_up_usage", names, f"{work_dir}/r").where("report = 'overall_metrics'").first()
    assert (first.users, first.messages) == (1, 100)
    named = snapshot.session_table_reports(spark, "made_up_usage", names, f"{work_dir}/s", "b_reports").where("report = 'overall_metrics'").first()
    assert named.messages == 60
    with pytest.raises(Exception, match="not_there"):
        snapshot.session_table_reports(spark, "made_up_usage", names, f"{work_dir}/t", "not_there")
