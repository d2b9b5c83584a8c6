"""Dated snapshots on small made-up rows, and the history table as dates arrive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subledger.operators import snapshots as snap
from subledger.plans import history
from subledger.plans.tables import complete_runs
from subledger.sources import Sources, conform

D = [dt.date(2025, m, 28) for m in range(1, 7)]


def frame(spark, rows):
    """Rows of (subscription, date, state, amount), delivered in this order."""
    return conform(spark.createDataFrame(
        [(i, s, None if s is None else s + 100, d, state, "year", a) for i, (s, d, state, a) in enumerate(rows)],
        "snapshot_id long, subscription_id long, user_id long, snapshot_date date, membership_state string, "
        "stripe_plan_interval string, stripe_plan_amount long"), "subscription_snapshots", complete=False)


ROWS = [
    (1, D[0], "on", 5), (1, D[1], "on", 5), (1, D[3], "on", 5), (1, D[4], "on", 5), (1, D[5], "on", 5),
    (2, D[0], "on", 5), (2, D[1], "off", 5), (2, D[2], None, None), (2, D[3], None, None),
    (3, D[2], "wrong", 1), (3, D[3], "on", 5), (3, D[2], "on", 5), (3, D[5], "on", 6),
    (None, D[2], "on", 5), (4, None, "on", 5),
]


def periods(df):
    return sorted((r.subscription_id, D.index(r.valid_from), r.valid_to and D.index(r.valid_to),
                   r.membership_state, r.snapshots) for r in df.collect())


def test_periods_of_equal_state(spark):
    assert periods(snap.state_history(frame(spark, ROWS))) == [
        (1, 0, None, "on", 5),      # missing on one date in between
        (2, 0, 1, "on", 1), (2, 1, 2, "off", 1),
        (2, 2, 4, None, 2),         # gone since the fifth date; unknown states are equal
        (3, 2, 5, "on", 2),         # the corrected row counts; absent on the fifth date
        (3, 5, None, "on", 1)]      # another amount


@pytest.mark.parametrize("cut", range(1, 6))
def test_later_dates_extend_a_history(spark, cut):
    rows = frame(spark, ROWS)
    old = snap.state_history(rows.filter(F.col("snapshot_date") < F.lit(D[cut])))
    new = snap.state_history(rows.filter(F.col("snapshot_date") >= F.lit(D[cut])), earlier=old)
    assert periods(new) == periods(snap.state_history(rows))


def test_dates_applied_one_by_one_equal_a_rebuild(spark, sf0001, tmp_path):
    source = Sources(spark, sf0001)
    everything = source.subscription_snapshots
    dates = sorted(r[0] for r in everything.select("snapshot_date").distinct().collect())[-4:]
    whole = snap.state_history(everything).collect()
    target = str(tmp_path)

    history.build_state_history(spark, source, through=dates[0], target=target)
    for date in dates[1:]:
        # What has arrived by then.
        source._frames["subscription_snapshots"] = everything.filter(F.col("snapshot_date") <= F.lit(date))
        out = history.apply_snapshot_date(spark, source, date, target)
    assert sorted(map(str, out.collect())) == sorted(map(str, whole))
    assert len(complete_runs(spark, target, *history.STATE_HISTORY)) == 4
    # Again, and again from an earlier date: nothing changes.
    for date in (dates[-1], dates[-1], dates[2]):
        again = history.apply_snapshot_date(spark, source, date, target)
        assert sorted(map(str, again.collect())) == sorted(map(str, whole))


def test_applied_date_reads_only_later_snapshots(spark, sf0001, tmp_path):
    source = Sources(spark, sf0001)
    dates = sorted(r[0] for r in source.subscription_snapshots.select("snapshot_date").distinct().collect())
    history.build_state_history(spark, source, through=dates[-2], target=str(tmp_path))
    expected = snap.state_history(source.subscription_snapshots).count()
    source._frames["subscription_snapshots"] = source.subscription_snapshots.filter(
        F.col("snapshot_date") >= F.lit(dates[-1]))
    assert history.apply_snapshot_date(spark, source, dates[-1], str(tmp_path)).count() == expected


def test_corrected_scores_replace_earlier_ones(spark):
    rows = spark.createDataFrame(
        [(1, 1, D[0], 30, 10, 10), (2, 1, D[2], 0, 10, 0), (3, 1, D[2], 15, 10, 5), (4, 1, D[3], 30, 0, 0)],
        "snapshot_id long, subscription_id long, snapshot_date date, days_active_last_30d long, "
        "num_emails_received_last_30d long, num_email_opens_last_30d long")
    out = snap.engagement_score_history(conform(rows, "subscription_snapshots", complete=False))
    assert [(r.engagement_score, r.previous_score, r.score_change) for r in out.orderBy("snapshot_date").collect()] == [
        (50.0, None, None), (25.0, 50.0, -25.0), (0.0, 25.0, -25.0)]


def test_one_row_per_term_whatever_the_snapshots(spark):
    t = dt.date(2025, 6, 30)
    valid = spark.createDataFrame(
        [(1, 1, dt.date(2025, 6, 30), None), (2, 1, dt.date(2025, 9, 29), None), (3, 1, dt.date(2025, 9, 30), None),
         (4, 1, dt.date(2025, 6, 29), None), (5, 1, dt.date(2025, 7, 1), 0), (6, None, dt.date(2025, 7, 1), None),
         (7, 2, dt.date(2025, 7, 1), None)],
        "user_invoice_id long, user_id long, end_dt date, refund_amount long").selectExpr(
        "*", "31536000L AS period", "CAST(75 AS DECIMAL(18,2)) AS amount_usd")
    rows = [(i, i % 2, 1, d, active) for i, (d, active) in enumerate(
        [(dt.date(2025, 2, 28), 30), (dt.date(2025, 3, 30), 15), (dt.date(2025, 3, 30), 0), (dt.date(2025, 3, 31), 3),
         (dt.date(2025, 6, 30), 6), (dt.date(2025, 7, 1), 30)])]
    snapshots = conform(spark.createDataFrame(
        rows, "snapshot_id long, subscription_id long, user_id long, snapshot_date date, days_active_last_30d long")
        .withColumn("num_emails_received_last_30d", F.lit(1)), "subscription_snapshots", complete=False)
    out = {r.expiring_user_invoice_id: (r.score_now, r.score_before, r.score_change)
           for r in snap.upcoming_renewal_engagement(valid, snapshots, t).collect()}
    # Of two subscriptions on 30 March the more engaged one counts.
    assert out == {1: (6.0, 15.0, -9.0), 2: (6.0, 15.0, -9.0), 6: (None,) * 3, 7: (None,) * 3}
