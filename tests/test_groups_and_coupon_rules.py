"""Group accounts and coupon rules on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from subledger.operators.coupon_rules import coupon_rule_breaches
from subledger.operators.groups import group_account_usage, group_accounts

DAY = dt.datetime(2025, 1, 31, 12)


def stats(spark, parents):
    """Subscriptions by id with their parent; the user is id % 4, active if the id is even."""
    return spark.createDataFrame(
        [(i, up, i % 4 or None, 10 * i, i % 2 == 0 and 3 or None) for i, up in parents.items()],
        "subscription_id long, group_parent_subscription_id long, user_id long, "
        "stripe_plan_quantity long, days_active_last_30d long")


def walked(parents):
    """Each subscription's account, one step at a time."""
    out = {}
    for start in (i for i, up in parents.items() if up is not None):
        path = [start]
        while (up := parents.get(path[-1])) is not None and up not in path:
            path.append(up)
        out[start] = path[-1] if up is None else min(path[path.index(up):])
    return out


@pytest.mark.parametrize("parents", [
    {1: None, 2: 1, 3: 2, 4: 99, 5: 5, 6: 5},
    # A deep nesting, a loop of eleven with a long tail, and a loop of two.
    {i: i + 1 for i in range(1, 40)} | {50 + i: 50 + (i + 1) % 11 for i in range(11)}
    | {100 + i: 101 + i for i in range(9)} | {109: 57, 200: 201, 201: 200},
    {1: None}])
def test_accounts_equal_a_walk(spark, parents):
    got = {r[0]: r[1] for r in group_accounts(stats(spark, parents)).collect()}
    assert got == walked(parents)


def test_usage_counts_nested_members_once(spark):
    rows = group_account_usage(stats(spark, {1: None, 2: 1, 6: 2, 3: 2, 4: 99, 5: 5})).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 10, 3, 2, 2), (99, None, None, 1, 0, 1)]


def test_each_rule_is_applied_to_the_terms_it_binds(spark):
    coupons = spark.createDataFrame(
        [("once", None, None, DAY, 2, "once", None), ("Once", True, None, None, None, "forever", None),
         ("three", None, True, None, 0, "repeating", 3), ("free", None, None, None, None, "repeating", None)],
        "id string, yearly_only boolean, monthly_only boolean, redeem_by timestamp_ntz, "
        "max_redemptions long, duration string, duration_in_months long")
    # invoice, user, days after the first day, annual, coupon
    terms = [(1, 1, 0, False, " once "), (2, 1, 31, False, "once"), (4, 2, 0, False, "once"),
             (3, None, 0, False, "once"), (5, None, 1, False, "once"), (6, 1, 0, None, "Once"),
             (7, 1, 0, True, "three"), (8, 1, 88, False, "three"), (9, 1, 89, False, "three"),
             (10, 1, 0, False, "free"), (11, 1, 900, False, "free"), (12, 1, 0, False, "gone"), (13, 1, 0, False, " ")]
    valid = spark.createDataFrame(
        [(i, u, DAY + dt.timedelta(n), (DAY + dt.timedelta(n)).date(), 31536000 if annual else None, 5)
         for i, u, n, annual, _ in terms],
        "user_invoice_id long, user_id long, invoice_ts timestamp_ntz, invoice_dt date, period long, amount_usd int")
    plans = spark.createDataFrame([(t[0], t[4]) for t in terms], "user_invoice_id long, coupon_id string")
    got = {(r.user_invoice_id, r.breach) for r in coupon_rule_breaches(valid, plans, coupons).collect()}
    # The third and fourth redemptions of "once" are invoices 4 and 5; three months from January 31 is April 30.
    assert got == {(2, "repeat"), (4, "limit"), (5, "limit"), (5, "late"), (6, "period"),
                   (7, "period"), (7, "limit"), (9, "repeat")}
