"""Incremental ingest and running aggregates: exactly once across runs, restarts and an
interrupted micro-batch. Files and rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from creditlens.operators import usage
from creditlens.operators.clean import clean_usage_reports
from creditlens.sources import report_table
from creditlens.sources.report_files import ingest_report_files
from creditlens.sources.tables import REPORT_COLUMNS, REPORT_LINES_SCHEMA
from creditlens.streaming import aggregates, ingest
from creditlens.streaming.source import CSV
from fixtures import raw_rows

HEADER = ",".join(REPORT_COLUMNS)


def _file(day, users, delivered, tag):
    path = f"logs/111/user_report/us-east-1/{day.replace('-', '/')}/111_user_report_{tag}.csv"
    lines = [HEADER] + [f"{day},{u},IDE,1,1.5,{n},Pro,false,0,1000,p" for u, n in users] + ["bad line"]
    return [(path, i + 1, line, delivered) for i, line in enumerate(lines)]


WAVE1 = _file("2024-04-01", [("a", 3), ("b", 4)], dt.datetime(2024, 4, 2), "w1a") + \
    _file("2024-04-02", [("a", 5)], dt.datetime(2024, 4, 3), "w1b")
# A late file for an old day, and the first file delivered again under the same path.
WAVE2 = _file("2024-03-01", [("c", 7)], dt.datetime(2024, 4, 5), "w2a") + \
    _file("2024-04-01", [("a", 3), ("b", 4)], dt.datetime(2024, 4, 6), "w1a")


def _land(spark, landing, rows):
    spark.createDataFrame(rows, REPORT_LINES_SCHEMA).repartition(1).write.mode("append").parquet(landing)


@pytest.fixture
def seeded(spark, work_dir):
    target = os.path.join(work_dir, "table")
    seed = clean_usage_reports(raw_rows(spark))
    ingest.seed_report_table(seed, target)
    return target, seed


def _expected(spark, seed, *waves):
    delivered = []
    seen = set()
    for wave in waves:
        for row in wave:
            if row[0] not in seen or any(r[0] == row[0] for r in delivered):
                delivered.append(row)
        seen |= {r[0] for r in wave}
    first_copy = {}
    for r in delivered:
        first_copy.setdefault(r[0], r[3])
    delivered = [r for r in delivered if r[3] == first_copy[r[0]]]
    rows = ingest_report_files(spark.createDataFrame(delivered, REPORT_LINES_SCHEMA))
    return seed.unionByName(rows).collect()


def test_runs_restarts_redelivery_and_late_files(spark, work_dir, seeded):
    target, seed = seeded
    landing, ckpt = os.path.join(work_dir, "landing"), os.path.join(work_dir, "ckpt")
    _land(spark, landing, WAVE1)
    ingest.incremental_ingest(spark, landing, target, ckpt, max_files_per_trigger=1)
    _land(spark, landing, WAVE2)
    ingest.incremental_ingest(spark, landing, target, ckpt, max_files_per_trigger=1)
    table = ingest.incremental_ingest(spark, landing, target, ckpt)
    assert_same_rows(table.collect(), _expected(spark, seed, WAVE1, WAVE2))
    assert table.where(F.col("date") == dt.date(2024, 3, 1)).where(F.col("userid") == "c").count() == 1
    assert ingest.quarantined_lines(spark, target).count() == 3


def test_interrupted_batch_is_replaced_not_duplicated(spark, work_dir, seeded):
    target, seed = seeded
    lines = spark.createDataFrame(WAVE1, REPORT_LINES_SCHEMA)
    files = lines.select("file_path").distinct()
    # An earlier attempt of batch 0 recorded its start and appended part of its rows, then died.
    ingest._record(files, target, "s", 0, ingest.STARTED)
    report_table.append_rows(ingest_report_files(lines).limit(2), target)
    ingest.ingest_batch(lines, 0, target, "s")
    ingest.ingest_batch(lines, 0, target, "s")  # replay after commit changes nothing
    assert_same_rows(report_table.read_table(spark, target).collect(), _expected(spark, seed, WAVE1))


def test_fresh_checkpoint_adds_nothing_twice(spark, work_dir, seeded):
    target, seed = seeded
    landing = os.path.join(work_dir, "landing")
    _land(spark, landing, WAVE1)
    ingest.incremental_ingest(spark, landing, target, os.path.join(work_dir, "ckpt-a"))
    # An operator starts over with a new checkpoint: batch numbers restart, files do not.
    _land(spark, landing, WAVE2)
    table = ingest.incremental_ingest(spark, landing, target, os.path.join(work_dir, "ckpt-b"))
    assert_same_rows(table.collect(), _expected(spark, seed, WAVE1, WAVE2))


def test_csv_landing(spark, work_dir, seeded):
    target, seed = seeded
    landing, ckpt = os.path.join(work_dir, "csv_landing"), os.path.join(work_dir, "ckpt")
    by_file = {}
    for path, _, line, _ in WAVE1:
        by_file.setdefault(path, []).append(line)
    for path, lines in by_file.items():
        full = os.path.join(landing, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as fh:
            fh.write("\n".join(lines) + "\n")
    table = ingest.incremental_ingest(spark, landing, target, ckpt, fmt=CSV)
    assert table.count() == seed.count() + 3


def test_running_aggregates_equal_batch_results(spark, work_dir):
    seed = clean_usage_reports(raw_rows(spark))
    landing = os.path.join(work_dir, "landing")
    _land(spark, landing, WAVE1)
    _land(spark, landing, WAVE2)
    # Every landed copy counts here (each wave is a separate delivery of its files).
    union = seed.unionByName(ingest_report_files(spark.createDataFrame(WAVE1, REPORT_LINES_SCHEMA))) \
        .unionByName(ingest_report_files(spark.createDataFrame(WAVE2, REPORT_LINES_SCHEMA)))
    for kind in ("daily_activity", "user_totals", "daily_active_users"):
        state, ckpt = os.path.join(work_dir, kind), os.path.join(work_dir, f"ckpt-{kind}")
        aggregates.seed_aggregate(kind, seed, state)
        aggregates.run_aggregate(spark, kind, landing, state, ckpt, max_files_per_trigger=1)
        result = aggregates.run_aggregate(spark, kind, landing, state, ckpt)
        if kind == "daily_activity":
            expected = usage.daily_activity(union).drop("active_users")
            assert_same_rows(result.collect(), expected.collect())
        elif kind == "user_totals":
            expected = union.groupBy("userid").agg(
                F.coalesce(F.sum("total_messages"), F.lit(0)).cast("long"),
                F.coalesce(F.sum("chat_conversations"), F.lit(0)).cast("long"),
                F.coalesce(F.sum("credits_used"), F.lit(0.0)), F.max("date"))
            assert_same_rows(result.collect(), expected.collect())
        else:
            exact = {r.date: r.active_users for r in usage.daily_activity(union).collect()}
            for r in result.collect():
                assert abs(r.active_users_est - exact[r.date]) <= max(5, 0.05 * exact[r.date])


def _user_rows(spark, state):
    return {r.userid: tuple(r)[1:] for r in aggregates.read_aggregate(spark, "user_totals", state).collect()}


def test_user_table_after_each_batch_and_a_replay(spark, work_dir):
    state = os.path.join(work_dir, "state")
    first, second = (ingest_report_files(spark.createDataFrame(w, REPORT_LINES_SCHEMA)) for w in (WAVE1, WAVE2))
    day = dt.date
    aggregates.merge_batch("user_totals", first, state, "s", 0)
    after_first = {"a": (8, 2, 3.0, day(2024, 4, 2)), "b": (4, 1, 1.5, day(2024, 4, 1))}
    assert _user_rows(spark, state) == after_first
    aggregates.merge_batch("user_totals", first, state, "s", 0)  # the stream delivers the batch again
    assert _user_rows(spark, state) == after_first
    aggregates.merge_batch("user_totals", second, state, "s", 1)
    assert _user_rows(spark, state) == {"a": (11, 3, 4.5, day(2024, 4, 2)), "b": (8, 2, 3.0, day(2024, 4, 1)),
                                        "c": (7, 1, 1.5, day(2024, 3, 1))}


def test_user_table_after_a_batch_that_stopped_before_its_commit(spark, work_dir, monkeypatch):
    state = os.path.join(work_dir, "state")
    first, second = (ingest_report_files(spark.createDataFrame(w, REPORT_LINES_SCHEMA)) for w in (WAVE1, WAVE2))
    aggregates.merge_batch("user_totals", first, state, "s", 0)
    before = _user_rows(spark, state)
    with monkeypatch.context() as patched:
        patched.setattr(aggregates, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            aggregates.merge_batch("user_totals", second, state, "s", 1)
    assert _user_rows(spark, state) == before
    aggregates.merge_batch("user_totals", second, state, "s", 1)
    assert _user_rows(spark, state)["a"] == (11, 3, 4.5, dt.date(2024, 4, 2))


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark, work_dir):
    state = os.path.join(work_dir, "state")
    aggregates.seed_aggregate("daily_activity", clean_usage_reports(raw_rows(spark)), state)
    old = clean_usage_reports(raw_rows(spark, ["2019-05-01,zed,IDE,1,1,2,Pro,false,0,1000,p1"]))
    aggregates.merge_batch("daily_activity", old, state, "s", 0)
    written = spark.read.parquet(f"{state}/table").select("part", "batch_id").distinct().collect()
    assert {tuple(r) for r in written} == {(2024, -1), (2019, 0)}


def test_an_aggregate_without_rows_is_empty(spark, work_dir):
    nothing = clean_usage_reports(raw_rows(spark)).where("false")
    for kind in aggregates.AGGREGATES:
        state = os.path.join(work_dir, kind)
        aggregates.seed_aggregate(kind, nothing, state)
        assert aggregates.read_aggregate(spark, kind, state).collect() == []


def test_aggregate_state_refuses_a_second_checkpoint(spark, work_dir):
    landing, state = os.path.join(work_dir, "landing"), os.path.join(work_dir, "state")
    _land(spark, landing, WAVE1)
    aggregates.seed_aggregate("daily_activity", clean_usage_reports(raw_rows(spark)), state)
    aggregates.run_aggregate(spark, "daily_activity", landing, state, os.path.join(work_dir, "ckpt-a"))
    with pytest.raises(ValueError, match="another checkpoint"):
        aggregates.run_aggregate(spark, "daily_activity", landing, state, os.path.join(work_dir, "ckpt-b"))


def test_lines_of_a_landed_file_are_dealt_out_for_parsing(spark, work_dir, monkeypatch):
    plans, classify = [], ingest.classify_lines
    monkeypatch.setattr(ingest, "classify_lines", lambda lines, headers: plans.append(
        lines._jdf.queryExecution().executedPlan().toString()) or classify(lines, headers))
    ingest.ingest_batch(spark.createDataFrame(WAVE1, REPORT_LINES_SCHEMA).coalesce(1), 0, os.path.join(work_dir, "table"))
    assert len(plans) == 1 and "REPARTITION_BY_COL" in plans[0]


def test_compacting_days_keeps_rows(spark, work_dir, seeded):
    target, seed = seeded
    landing = os.path.join(work_dir, "landing")
    _land(spark, landing, WAVE1)
    before = ingest.incremental_ingest(spark, landing, target, os.path.join(work_dir, "ckpt"),
                                       max_files_per_trigger=1).collect()
    days = report_table.days_of(report_table.read_table(spark, target))
    report_table.compact_days(spark, target, days, os.path.join(work_dir, "stage"))
    assert_same_rows(report_table.read_table(spark, target).collect(), before)
