"""Cases in which rows of the report table could get lost. All rows are made up for the tests."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from creditlens.operators.clean import clean_usage_reports
from creditlens.plans.maintenance import backfill_days
from creditlens.session import checkpoint_root
from creditlens.sources import report_table
from creditlens.sources.export import export_and_verify
from creditlens.sources.report_files import ingest_report_files
from creditlens.sources.tables import REPORT_COLUMNS, REPORT_LINES_SCHEMA
from creditlens.streaming import ingest
from fixtures import raw_rows


def delivered(spark, path, first, values):
    stamp = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(path, first + i, v, stamp) for i, v in enumerate(values)], REPORT_LINES_SCHEMA).coalesce(1)


HEADER = ",".join(REPORT_COLUMNS)
ROW = "2024-04-0{},u,IDE,1,1,1,Pro,false,0,1000,p1"


def test_a_file_with_a_very_old_time_stamp_is_ingested(spark, work_dir):
    landing, args = f"{work_dir}/landing", (f"{work_dir}/landing", f"{work_dir}/table", f"{work_dir}/checkpoint")
    delivered(spark, "new.csv", 1, [HEADER, ROW.format(1)]).write.parquet(landing)
    assert ingest.incremental_ingest(spark, *args).count() == 1
    delivered(spark, "old.csv", 1, [HEADER, ROW.format(2)]).write.mode("append").parquet(landing)
    for name in os.listdir(landing):
        if name.startswith("part") and os.path.getmtime(f"{landing}/{name}") == max(
                os.path.getmtime(f"{landing}/{n}") for n in os.listdir(landing) if n.startswith("part")):
            os.utime(f"{landing}/{name}", (0, 10**8))
    assert ingest.incremental_ingest(spark, *args).count() == 2


def test_a_file_delivered_again_adds_only_its_further_lines(spark, work_dir):
    table = f"{work_dir}/t"
    first = delivered(spark, "a.csv", 1, [HEADER, ROW.format(1)])
    ingest.ingest_batch(first, 0, table)
    ingest.ingest_batch(first, 1, table)
    assert report_table.read_table(spark, table).count() == 1
    longer = delivered(spark, "a.csv", 1, [HEADER, ROW.format(1), ROW.format(2)])
    ingest.ingest_batch(longer.union(delivered(spark, "b.csv", 1, [HEADER, ROW.format(3)])), 2, table)
    ingest.ingest_batch(delivered(spark, "a.csv", 5, [ROW.format(5)]), 3, table)  # lines without their header, after a gap
    ingest.ingest_batch(delivered(spark, "a.csv", 4, [ROW.format(4), ROW.format(5)]), 4, table)
    assert sorted(r.date.day for r in report_table.read_table(spark, table).collect()) == [1, 2, 3, 4, 5]


class Stopped(Exception):
    """Stands for a run that ends at this point."""


@pytest.mark.parametrize("removed", [False, True])
def test_a_run_stopped_while_days_are_replaced_loses_nothing(spark, work_dir, monkeypatch, removed):
    table, clean = f"{work_dir}/t", clean_usage_reports(raw_rows(spark))
    ingest.seed_report_table(clean, table)
    lines = delivered(spark, "a.csv", 1, [HEADER, ROW.format(1), "2024-04-30,new,IDE,1,1,1,Pro,false,0,1000,p1"])
    ingest._record(lines.select("file_path").distinct(), table, "s", 0, ingest.STARTED)  # so that its days are replaced

    def stop(spark, path, staging, emptied):
        if removed:  # the old files are gone and the new ones not yet in place
            shutil.rmtree(f"{path}/date=2024-04-30")
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(report_table, "_put_days", stop)
        with pytest.raises(Stopped):
            ingest.ingest_batch(lines, 0, table, "s")
    ingest.ingest_batch(lines, 0, table, "s")
    ingest.ingest_batch(lines, 0, table, "s")
    want = clean.unionByName(ingest_report_files(lines))
    assert_same_rows(report_table.read_table(spark, table).collect(), want.collect())


def test_a_stopped_load_keeps_rows_that_earlier_loads_took_from_the_same_file(spark, work_dir):
    table = f"{work_dir}/t"
    ingest.ingest_batch(delivered(spark, "a.csv", 1, [HEADER, ROW.format(1)]), 0, table)
    further = delivered(spark, "a.csv", 3, [ROW.format(1), ROW.format(1)])
    ingest._record(further.select("file_path").distinct(), table, "default", 1, ingest.STARTED)
    half = report_table.read_table(spark, table).withColumn("_load", F.lit("default/1"))
    report_table.append_rows(spark.createDataFrame(half.collect(), half.schema), table)
    ingest.ingest_batch(further, 1, table)
    assert report_table.read_table(spark, table).count() == 3


def test_compaction_merges_small_files_and_splits_large_ones(spark, work_dir, monkeypatch):
    table = f"{work_dir}/t"
    for i in range(4):
        ingest.ingest_batch(delivered(spark, f"{i}.csv", 1, [HEADER, ROW.format(1), ROW.format(1), ROW.format(2 + i)]), i, table)
    day = spark.range(40_000).selectExpr("'2024-04-09' as date", "sha(cast(id as string)) as userid")
    rows = clean_usage_reports(raw_rows(spark).drop("date", "userid").limit(1).crossJoin(day)).withColumn("_load", F.lit(None).cast("string"))
    report_table.append_rows(rows, table)
    before = report_table.read_table(spark, table)
    want, target = sorted(map(str, before.collect())), 400_000
    with monkeypatch.context() as patch:
        patch.setattr(report_table, "_put_days", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            report_table.compact_table(spark, table, target)
    first = {r.date.day: r for r in report_table.compact_table(spark, table, target).collect()}
    assert sorted(map(str, report_table.read_table(spark, table).collect())) == want
    sizes = [os.path.getsize(f.removeprefix("file://")) for f in report_table.read_table(spark, table).where("date = '2024-04-09'").inputFiles()]
    assert len(sizes) > 2 and max(sizes) <= 2 * target
    assert (first[1].rows, first[1].files_after, first[2].files_after) == (8, 1, 1)
    again = report_table.compact_table(spark, table, target).collect()
    assert all(r.files_before == r.files_after for r in again) and sum(r.rows for r in again) == len(want)


def test_seeding_leaves_an_existing_table_alone(spark, work_dir):
    clean = clean_usage_reports(raw_rows(spark))
    ingest.seed_report_table(clean, f"{work_dir}/t")
    with pytest.raises(FileExistsError):
        ingest.seed_report_table(clean, f"{work_dir}/t")


def test_backfill_empties_days_that_no_source_covers(spark, work_dir):
    clean = clean_usage_reports(raw_rows(spark))
    report_table.write_table(clean, f"{work_dir}/t")
    day = dt.date(2024, 4, 30)
    left = backfill_days(spark, f"{work_dir}/t", [day], clean.where("false"), delivered(spark, "a.csv", 1, [HEADER]))
    assert left.count() == 0
    assert report_table.read_table(spark, f"{work_dir}/t").count() == clean.where(f"date <> '{day}'").count()


def test_a_large_day_is_written_by_several_tasks(spark, work_dir):
    clean = clean_usage_reports(raw_rows(spark)).where("date = '2024-04-30'").limit(1)
    rows = clean.drop("userid").crossJoin(spark.range(60_000).selectExpr("sha(cast(id as string)) as userid")) \
        .select(*clean.columns).repartition(6)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "400k")
    try:
        report_table.write_table(rows, f"{work_dir}/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = report_table.read_table(spark, f"{work_dir}/t")
    assert len(written.inputFiles()) > 2 and written.count() == 60_000


def test_exported_text_stays_as_it_is(spark, work_dir):
    texts = [" padded ", 'a "quoted" one', "back\\slash\\", "two\nlines", "comma, and '", None]
    export_and_verify(spark.createDataFrame(list(enumerate(texts)), "id int, name string"), f"{work_dir}/csv")


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Cluster:
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)
    with pytest.raises(RuntimeError):
        checkpoint_root(Cluster)
