"""Relations between reports that must hold on any data, checked on the odd-rows folder, plus
the CSV scan of report files on disk."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from creditlens.operators import activity, engagement, identity, usage
from creditlens.plans.base import clean_reports
from creditlens.sources import tables


@pytest.fixture(scope="module")
def clean(spark):
    return clean_reports(spark, data_dir("odd")).cache()


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_breakdowns_add_up_to_headline(clean):
    overall = usage.overall_metrics(clean).first()
    assert _sum(usage.usage_by_client(clean), "total_messages") == overall.total_messages
    assert _sum(usage.usage_by_tier(clean), "total_messages") == overall.total_messages
    assert _sum(usage.daily_activity(clean), "conversations") == overall.total_conversations
    assert _sum(engagement.per_user_totals(clean), "total_messages") == overall.total_messages
    daily = {r.date: r.messages for r in usage.daily_activity(clean).collect()}
    by_client = {}
    for r in usage.daily_by_client(clean).collect():
        by_client[r.date] = by_client.get(r.date, 0) + r.messages
    assert by_client == daily


def test_segments_add_up_to_funnel(clean):
    totals = engagement.per_user_totals(clean)
    segments = _sum(engagement.segment_distribution(engagement.user_segments(totals)), "users")
    assert segments == engagement.engagement_funnel(totals).first().users


def test_name_lookup_keeps_rows(spark, clean):
    totals = engagement.per_user_totals(clean)
    named = identity.with_usernames(totals, tables.user_directory(spark, data_dir("odd")))
    assert named.count() == totals.count()


def test_results_do_not_depend_on_partitioning(spark, clean):
    directory = tables.user_directory(spark, data_dir("odd"))
    one = activity.user_activity_profile(clean.coalesce(1), directory).collect()
    many = activity.user_activity_profile(clean.repartition(13), directory).collect()
    # Credit sums may differ in the last bits with the summation order.
    assert_same_rows(one, many)


def test_csv_scan_binds_by_position_and_rejects_reordered_headers(spark, work_dir):
    header = ",".join(tables.REPORT_COLUMNS)
    good = os.path.join(work_dir, "111", "user_report", "us-east-1", "2024", "01", "02")
    os.makedirs(good)
    with open(os.path.join(good, "a.csv"), "w") as fh:
        fh.write(header + "\n2024-01-02,u1,IDE,1,2.5,3,Pro,false,0,1000,p\n")
    rows = tables.read_usage_csv(spark, work_dir, "111", "us-east-1").collect()
    assert [(r.userid, r.total_messages) for r in rows] == [("u1", "3")]
    swapped = header.replace("credits_used,total_messages", "total_messages,credits_used")
    with open(os.path.join(good, "b.csv"), "w") as fh:
        fh.write(swapped + "\n2024-01-02,u2,IDE,1,3,2.5,Pro,false,0,1000,p\n")
    with pytest.raises(Exception):
        tables.read_usage_csv(spark, work_dir).collect()
