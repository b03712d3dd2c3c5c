"""The command line runs one job and writes its result to a folder."""

import os

from conftest import data_dir
from creditlens.__main__ import main
from creditlens.streaming.aggregates import read_aggregate


def test_cli_writes_report(spark, work_dir):
    out = os.path.join(work_dir, "top")
    main(["engagement.top_users_by_messages", "--data", data_dir("sf0.001"), "--out", out,
          "--format", "csv", "--param", "n=3"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 3
    assert back.columns == ["userid", "username", "total_messages", "total_conversations", "total_credits"]


def test_cli_incremental_runs(spark, work_dir):
    from creditlens.sources.tables import REPORT_LINES_SCHEMA
    from test_streaming import WAVE1

    landing = os.path.join(work_dir, "landing")
    spark.createDataFrame(WAVE1, REPORT_LINES_SCHEMA).repartition(1).write.parquet(landing)
    target, state = os.path.join(work_dir, "table"), os.path.join(work_dir, "state")
    main(["ingest", "--landing", landing, "--target", target, "--checkpoint", os.path.join(work_dir, "c1")])
    main(["aggregate:daily_activity", "--landing", landing, "--state", state,
          "--checkpoint", os.path.join(work_dir, "c2")])
    assert spark.read.parquet(target).count() == 3
    assert read_aggregate(spark, "daily_activity", state).count() == 2
