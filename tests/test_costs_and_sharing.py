"""Plans, seats, subtotals, missing files and shared copies, on rows worked out by hand."""

import datetime as dt
import hashlib
import hmac

import pytest

from creditlens.operators import costs, deliveries, sharing, usage
from creditlens.operators.clean import clean_usage_reports
from fixtures import raw_rows

PLANS = [("Pro", 10.0, 20.0), ("ProPlus", 30.0, 40.0), ("Power", 100.0, 200.0)]


@pytest.fixture(scope="module")
def clean(spark):
    return clean_usage_reports(raw_rows(spark)).cache()


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(PLANS, "subscription_tier string, included_credits double, monthly_fee_usd double")


def test_best_plan_covers_the_busiest_month(clean, plans):
    got = {r.userid: tuple(r)[1:] for r in costs.plan_fit(clean, plans).collect()}
    assert got["d-1.ann"] == ("Power", 25.5, "ProPlus", 160.0)
    assert got["bob"] == ("Pro", 30.5, "Power", -180.0)
    assert got["cy"] == ("ProPlus", 0.75, "Pro", 20.0)
    assert None not in got


def test_a_peak_beyond_all_plans_takes_the_largest(clean, plans):
    got = {r.userid: r.best_tier for r in costs.plan_fit(clean, plans.where("included_credits < 20")).collect()}
    assert got["bob"] == "Pro"


def test_seats_are_counted_once_and_idle_ones_apart(clean, plans):
    got = {(r.month, r.tier): (r.seats, r.idle_seats, r.cost_usd, r.idle_cost_usd) for r in costs.seat_costs(clean, plans).collect()}
    assert got == {("2024-01", "Pro"): (2, 1, 40.0, 20.0), ("2024-03", "Pro"): (2, 1, 40.0, 20.0),
                   ("2024-03", "ProPlus"): (1, 0, 40.0, 0.0), ("2024-04", "Power"): (1, 0, 200.0, 0.0),
                   ("2024-04", "Pro"): (2, 0, 40.0, 0.0)}


def test_missing_days_reach_to_the_latest_file_of_any_account(spark):
    path = "logs/{}/user_report/r/2024/02/{}/f.csv"
    paths = [(path.format("a", "27"),), (path.format("a", "28"),), (path.format("b", "25"),), (path.format("b", "27"),),
             (path.format("c", "29"),), (path.format("c", "31"),), ("elsewhere/f.csv",)]
    got = deliveries.report_delivery_gaps(spark.createDataFrame(paths, "path string")).collect()
    day = lambda d: dt.date(2024, 2, d)
    assert sorted(map(tuple, got)) == [("a", "r", day(29), day(29), 1), ("b", "r", day(26), day(26), 1), ("b", "r", day(28), day(29), 2)]


def test_totals_are_there_without_any_report(clean):
    none = clean.where("date > '2100-01-01'")
    assert [tuple(r) for r in usage.usage_cube(none).collect()] == [([], None, None, None, None, 0, 0, 0.0, 0.0)]
    assert [tuple(r) for r in usage.usage_summary(none).collect()] == [("overall_metrics", None, 0, 0, 0.0)]


def test_pseudonyms_depend_on_the_key_alone(clean):
    key = b"made up for the test"
    rows = sharing.pseudonymized_reports(clean, key)
    want = {hmac.new(key, r.userid.encode(), hashlib.sha256).hexdigest() if r.userid else None for r in clean.collect()}
    assert {r.pseudonym for r in rows.collect()} == want and rows.count() == clean.count()
    assert key.decode() not in rows._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        sharing.pseudonymized_reports(clean, b"")
