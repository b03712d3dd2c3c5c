"""Hand-made rows on every threshold, with the expected results worked out by hand."""

import pytest

from creditlens.operators import activity, credits, engagement, usage
from creditlens.operators.clean import clean_usage_reports
from fixtures import AS_OF, directory, raw_rows


@pytest.fixture(scope="module")
def clean(spark):
    return clean_usage_reports(raw_rows(spark)).cache()


@pytest.fixture(scope="module")
def names(spark):
    return directory(spark)


def test_overall_metrics(clean):
    row = usage.overall_metrics(clean).first()
    assert tuple(row) == (7, 141, 37, 67.0, 5.5)


def test_profile_pins_thresholds_names_and_recency(clean, names):
    profile = activity.user_activity_profile(clean, names, AS_OF)
    got = {r.userid: (r.username, r.total_messages, r.total_credits, r.category, r.days_since_last_active,
                      r.active_days) for r in profile.collect()}
    assert got == {
        "d-1.ann": ("ann.login", 100, 30.25, "Power Users", 7, 2),
        "bob": ("Bob B", 1, 30.5, "Power Users", 8, 1),
        "cy": ("cy@example.com", 20, 0.75, "Active Users", 30, 1),
        "d-1.dee": ("d-1.dee", 0, 1.0, "Active Users", 31, 1),
        "eve": ("shared", 19, 2.0, "Light Users", 90, 1),
        "fay": ("fay", 0, 0.0, "Idle Users", 91, 1),
        "gus": ("shared", 1, 2.0, "Light Users", 0, 1),
        None: (None, 0, 0.5, "Idle Users", -1, 1),
    }


def test_funnel_and_rates(clean):
    totals = engagement.per_user_totals(clean)
    funnel = [(r.stage_order, r.users, r.percentage) for r in engagement.engagement_funnel(totals).collect()]
    assert funnel == [(1, 8, 100.0), (2, 5, 62.5), (3, 7, 87.5), (4, 2, 25.0), (5, 1, 12.5)]
    rates = {r.metric: r.rate_pct for r in engagement.funnel_conversion_rates(totals).collect()}
    assert rates == {"Message Activation": 62.5, "Conversation Rate": 140.0,
                     "Active Retention": 40.0, "Power User Growth": 50.0}


@pytest.mark.parametrize("preset,expected", [("all", 8), ("active", 3), ("recent", 5),
                                             ("inactive", 3), ("dormant", 1)])
def test_recency_presets(clean, names, preset, expected):
    detail = activity.activity_detail(activity.user_activity_profile(clean, names, AS_OF))
    assert activity.filter_by_recency(detail, preset).count() == expected


def test_segment_filter(clean, names):
    detail = activity.activity_detail(activity.user_activity_profile(clean, names, AS_OF))
    assert activity.filter_by_segment(detail, ["Power Users", "All"]).count() == 8
    assert activity.filter_by_segment(detail, []).count() == 0
    assert activity.filter_by_segment(detail, ["Light Users"]).count() == 2


def test_top_users_by_credits_ranks_base_reports_combined(clean, names):
    rows = credits.top_users_by_credits(clean, names, n=2).collect()
    assert [(r.userid, r.combined_credits) for r in rows] == [("bob", 30.5), ("d-1.ann", 35.75)]


def test_monthly_pivot_merges_shared_names_and_rounds_half_even(clean, names):
    pivot = credits.monthly_credits_pivot(credits.monthly_credits_by_user(clean, names))
    rows = {r.username: r.asDict() for r in pivot.collect()}
    assert len(rows) == 7
    assert rows["shared"]["total"] == 4.0
    assert rows["ann.login"]["2024-03"] == 10.2 and rows["ann.login"]["total"] == 30.2
    assert rows["cy@example.com"]["total"] == 0.8


def test_empty_input(spark):
    empty = clean_usage_reports(raw_rows(spark, []))
    assert tuple(usage.overall_metrics(empty).first()) == (0, 0, 0, 0.0, 0.0)
    totals = engagement.per_user_totals(empty)
    assert [r.users for r in engagement.engagement_funnel(totals).collect()] == [0] * 5
    assert engagement.funnel_conversion_rates(totals).count() == 0
    detail = activity.activity_detail(activity.user_activity_profile(empty, None, AS_OF))
    assert tuple(activity.activity_summary(detail).first()) == (0, None, None, 0)


def test_required_report_days(spark):
    from creditlens.operators.clean import UnparsableReportDay, require_report_days

    good = raw_rows(spark)
    assert require_report_days(good) is good
    # A made-up delivery with an impossible day.
    with pytest.raises(UnparsableReportDay, match="2024-02-30"):
        require_report_days(raw_rows(spark, ["2024-02-30,u,IDE,1,1,1,Pro,false,0,1000,p"]))
