"""Parsing delivered files: header binding across drift, quarantine reasons, manifest, drift
report, and reading raw CSV files from disk. All lines are made up for the tests."""

import datetime as dt
import os

from creditlens.sources import report_files as rf
from creditlens.sources.tables import REPORT_COLUMNS, REPORT_LINES_SCHEMA

CANON = ",".join(REPORT_COLUMNS)
T0 = dt.datetime(2026, 2, 10, 3, 0)


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((path, i, line, T0))
    return spark.createDataFrame(rows, REPORT_LINES_SCHEMA)


FILES = {
    "logs/111/user_report/us-east-1/2026/02/09/a.csv": [
        CANON + "\r",
        '2026-02-09,"d-1.u1",IDE,1,2.5,10,Pro,false,0,1000,p\r',
        "",
        "2026-02-30,u2,IDE,1,2.5,10,Pro,false,0,1000,p",
        "2026-02-09,u3,IDE,1,2.5",
    ],
    "logs/222/user_report/eu-west-1/2026/02/09/b.csv": [
        "Date,UserId,Client_Type,Chat_Conversations,Total_Messages,Credits_Used,Subscription_Tier,"
        "agent_sessions,Overage_Enabled,Overage_Credits_Used,ProfileId",
        "2026-2-9,'u4',CLI,3,7,1.25,Power,9,true,0.5,p",
        "# junk line that is far too long to be a report row,,,,,,,,,,,,,,,,",
    ],
}


def test_binding_by_name_and_reasons(spark):
    lines = _lines(spark, FILES)
    rows = {r.userid: r for r in rf.ingest_report_files(lines).collect()}
    assert set(rows) == {"d-1.u1", "u4"}
    u4 = rows["u4"]
    assert (u4.date, u4.total_messages, u4.credits_used, u4.overage_cap, u4.chat_conversations) == \
        (dt.date(2026, 2, 9), 7, 1.25, None, 3)
    assert rows["d-1.u1"].profileid == "p"
    reasons = {(r.line_no, r.file_path[-5:]): r.reason for r in rf.quarantine_report_lines(lines).collect()}
    assert reasons == {(3, "a.csv"): "blank", (4, "a.csv"): "bad_date", (5, "a.csv"): "field_count",
                       (3, "b.csv"): "field_count"}


def test_valid_plus_rejected_equals_data_lines(spark):
    lines = _lines(spark, FILES)
    data_lines = lines.where("line_no > 1").count()
    assert rf.ingest_report_files(lines).count() + rf.quarantine_report_lines(lines).count() == data_lines


def test_manifest_and_drift(spark):
    lines = _lines(spark, FILES)
    manifest = {r.account: r for r in rf.file_manifest(lines).collect()}
    assert manifest["111"].report_day == dt.date(2026, 2, 9)
    assert (manifest["111"].data_lines, manifest["111"].valid_lines, manifest["111"].rejected_lines) == (4, 1, 3)
    assert manifest["111"].header_canonical and not manifest["222"].header_canonical
    drift = {r.files: r for r in rf.schema_drift_report(lines).collect()}
    mixed = [r for r in drift.values() if "agent_sessions" in r.extra][0]
    assert mixed.missing == ["overage_cap"] and mixed.reordered is True


def test_read_raw_csv_files(spark, work_dir):
    for path, lines in FILES.items():
        full = os.path.join(work_dir, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    read = rf.read_report_lines(spark, work_dir)
    assert read.count() == sum(len(v) for v in FILES.values())
    assert sorted(r.userid for r in rf.ingest_report_files(read).collect()) == ["d-1.u1", "u4"]
