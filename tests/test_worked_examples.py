"""Reports over the small hand-made rows, worked out by hand, in the order that they promise."""

import pytest

from creditlens.operators import activity, credits, engagement, usage
from creditlens.operators.clean import clean_usage_reports
from fixtures import AS_OF, directory, raw_rows


@pytest.fixture(scope="module")
def clean(spark):
    return clean_usage_reports(raw_rows(spark)).cache()


@pytest.fixture(scope="module")
def profile(spark, clean):
    return activity.user_activity_profile(clean, directory(spark), AS_OF).cache()


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_base_and_overage_credits(clean):
    found = {r.category: (r.amount, r.pct) for r in credits.credits_base_vs_overage(clean).collect()}
    # 10.25 + 20 + 30.5 + 0.75 + 1 + 2 + 1 + 1 + 0.5 and one overage of 5.5
    assert found == {"Base Credits": (67.0, pytest.approx(6700 / 72.5)), "Overage Credits": (5.5, pytest.approx(550 / 72.5))}


def test_client_shares_of_messages(clean):
    found = {r.client_type: (r.total_messages, r.pct) for r in usage.client_message_share(usage.usage_by_client(clean)).collect()}
    assert found == {"IDE": (82, pytest.approx(8200 / 141)), "CLI": (59, pytest.approx(5900 / 141)), "PLUGIN": (0, 0.0)}


def test_top_users_and_leaderboard(spark, clean):
    top = engagement.top_users_by_messages(clean, directory(spark))
    assert rows(top, "userid", "total_messages", "total_conversations", "total_credits") == [
        ("d-1.ann", 100, 2, 30.25), ("cy", 20, 0, 0.75), ("eve", 19, 4, 2.0), ("bob", 1, 20, 30.5), ("gus", 1, 1, 2.0),
        ("d-1.dee", 0, 5, 1.0), ("fay", 0, 4, 0.0), (None, 0, 1, 0.5)]
    assert rows(engagement.leaderboard(top)) == [
        (1, "gold", "ann.login", 100), (2, "silver", "cy@example.com", 20), (3, "bronze", "shared", 19), (4, None, "Bob B", 1),
        (5, None, "shared", 1), (6, None, "d-1.dee", 0), (7, None, "fay", 0), (8, None, None, 0)]


def test_most_recent_and_most_active_users(profile):
    assert rows(activity.most_recent_users(profile, 4), "userid", "days_since_last_active") == [(None, -1), ("gus", 0), ("d-1.ann", 7), ("bob", 8)]
    assert rows(activity.most_active_users(profile, 4), "userid", "active_days") == [("d-1.ann", 2), ("bob", 1), ("cy", 1), ("d-1.dee", 1)]


def test_summary_options_and_order_of_activity(profile):
    detail = activity.activity_detail(profile)
    # Days since active: 7, 8, 30, 31, 90, 91, 0 and -1; one user has two active days.
    assert rows(activity.activity_summary(detail)) == [(8, 32.0, 1.125, 3)]
    assert rows(activity.segment_options(detail)) == [("Active Users",), ("Idle Users",), ("Light Users",), ("Power Users",)]
    assert rows(activity.sort_activity(detail), "position", "username", "days_ago") == [
        (1, None, -1), (2, "shared", 0), (3, "ann.login", 7), (4, "Bob B", 8), (5, "cy@example.com", 30), (6, "d-1.dee", 31),
        (7, "shared", 90), (8, "fay", 91)]
    assert rows(activity.sort_activity(detail, "credits").limit(3), "username", "credits") == [("Bob B", 30.5), ("ann.login", 30.25), ("shared", 2.0)]
