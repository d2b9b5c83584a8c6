"""Dated snapshots: state history and engagement over time.

A snapshot says how a subscription stood on one day. These operators turn the
row per day into periods of equal state, follow the engagement score from one
snapshot to the next, and tell for terms due soon whether their reader fades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import add_months, as_date, first_per_group
from subledger.operators.renewals import upcoming_terms
from subledger.operators.subscribers import SCORE_PARTS_SQL, engagement_score

STATE = ("membership_state", "stripe_plan_interval", "stripe_plan_amount")


def _dated(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("subscription_id").isNotNull() & F.col("snapshot_date").isNotNull())


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per subscription and date: the one delivered last.

    A correction has a higher ``snapshot_id`` than the row it replaces. Rows
    without a subscription or a date are left out.
    """
    return first_per_group(_dated(snapshots), ["subscription_id", "snapshot_date"], [-F.col("snapshot_id")])


def _following(dates: DataFrame) -> DataFrame:
    """Each snapshot date with the one after it (a row per date ever taken)."""
    return dates.select(F.col("snapshot_date").alias("valid_from"),
                        F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("until"))


def state_history(snapshots: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Each subscription's periods of equal state: membership, plan interval and plan amount.

    A period holds successive snapshots with equal state; a date on which the
    subscription is missing doesn't end it. It is valid from its first snapshot
    up to the subscription's next period. The last one ends on the first
    snapshot date without the subscription, or is open (NULL) if there is none.

    With ``earlier``, the history up to some date, ``snapshots`` need only hold
    the later dates. The result is the same as from all snapshots.
    """
    rows = current_snapshots(snapshots)
    dates = _dated(snapshots).select("snapshot_date").distinct()
    runs = rows.select("subscription_id", F.col("snapshot_date").alias("valid_from"), "user_id", *STATE,
                       F.lit(1).cast("bigint").alias("snapshots")).join(_following(dates), "valid_from")
    if earlier is not None:
        # An open period lasts until the first of the new dates, unless that continues it.
        first = dates.agg(F.min("snapshot_date").alias("next_date"))
        runs = runs.unionByName(
            earlier.join(first).withColumn("until", F.coalesce("valid_to", "next_date"))
            .drop("valid_to", "next_date"))

    # At most one row per snapshot date.
    by_date = Window.partitionBy("subscription_id").orderBy("valid_from")
    state = F.struct(*STATE)
    before = F.lag(state).over(by_date)
    begins = F.when(before.isNotNull() & before.eqNullSafe(state), 0).otherwise(1)
    periods = (runs.withColumn("begins", begins)
               .withColumn("period", F.sum("begins").over(by_date))
               .groupBy("subscription_id", "period").agg(
                   F.min(F.struct("valid_from", "user_id", *STATE)).alias("first"),
                   F.max("until").alias("latest"), F.count(F.when(F.col("until").isNull(), 1)).alias("open"),
                   F.sum("snapshots").alias("snapshots"))
               .select("subscription_id", "first.*", "snapshots",
                       F.when(F.col("open") == 0, F.col("latest")).alias("until")))
    following = F.lead("valid_from").over(by_date)
    return periods.select("subscription_id", "valid_from", F.coalesce(following, "until").alias("valid_to"),
                          "user_id", *STATE, "snapshots")


def engagement_score_history(snapshots: DataFrame) -> DataFrame:
    """Each subscription's engagement score per snapshot and its change since the one before.

    The score is that of :func:`~subledger.operators.subscribers.engagement_score`
    as of the snapshot's own date. The first snapshot has nothing before it.
    """
    scores = current_snapshots(snapshots).select(
        "subscription_id", "snapshot_date", "user_id",
        engagement_score(F.col("snapshot_date")).alias("engagement_score"))
    by_date = Window.partitionBy("subscription_id").orderBy("snapshot_date")
    return (scores.withColumn("previous_date", F.lag("snapshot_date").over(by_date))
            .withColumn("previous_score", F.lag("engagement_score").over(by_date))
            .withColumn("score_change", F.col("engagement_score") - F.col("previous_score")))


def upcoming_renewal_engagement(valid: DataFrame, snapshots: DataFrame, as_of,
                                horizon_months: int = 3, lookback_months: int = 3) -> DataFrame:
    """For each unrefunded term that ends within ``horizon_months``, how its reader's score moved.

    A user's score on a date is the highest of their subscriptions.
    ``score_now`` is from the latest snapshot up to ``as_of``, ``score_before``
    from the latest up to ``lookback_months`` earlier; both are NULL without
    such a snapshot. Users are reduced to one row before the join, so a term
    keeps one row however many snapshots its reader has.
    """
    t = as_date(as_of)
    terms = upcoming_terms(valid, t, horizon_months)
    scores = current_snapshots(snapshots.filter(F.col("snapshot_date") <= F.lit(t))).filter(
        F.col("user_id").isNotNull()).select(
        "user_id", F.struct("snapshot_date", engagement_score(F.col("snapshot_date")).alias("score")).alias("at"))
    earlier = F.col("at.snapshot_date") <= F.lit(add_months(t, -lookback_months))
    per_user = scores.groupBy("user_id").agg(
        F.max("at").alias("now"), F.max(F.when(earlier, F.col("at"))).alias("before"))
    return terms.join(per_user, "user_id", "left").select(
        "expiring_user_invoice_id", "user_id", "period_type", "end_dt", "expiring_value",
        F.col("now.score").alias("score_now"), F.col("before.score").alias("score_before"),
        (F.col("now.score") - F.col("before.score")).alias("score_change"))


# Reference SQL (DuckDB dialect).

_CURRENT_SQL = """
SELECT * FROM subscription_snapshots
WHERE subscription_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id, snapshot_date ORDER BY snapshot_id DESC) = 1
"""

SUBSCRIPTION_STATE_HISTORY_SQL = """
WITH s AS (""" + _CURRENT_SQL + """),
marked AS (
  SELECT *, row_number() OVER w = 1
    OR membership_state IS DISTINCT FROM lag(membership_state) OVER w
    OR stripe_plan_interval IS DISTINCT FROM lag(stripe_plan_interval) OVER w
    OR stripe_plan_amount IS DISTINCT FROM lag(stripe_plan_amount) OVER w AS begins
  FROM s WINDOW w AS (PARTITION BY subscription_id ORDER BY snapshot_date)),
numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY subscription_id ORDER BY snapshot_date) AS run
  FROM marked),
runs AS (
  SELECT subscription_id, run, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_date,
         arg_min(struct_pack(u := user_id, m := membership_state, i := stripe_plan_interval,
                             a := stripe_plan_amount), snapshot_date) AS r, count(*) AS snapshots
  FROM numbered GROUP BY ALL)
SELECT subscription_id, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from),
                (SELECT min(snapshot_date) FROM s WHERE snapshot_date > last_date)) AS valid_to,
       r.u AS user_id, r.m AS membership_state, r.i AS stripe_plan_interval,
       r.a AS stripe_plan_amount, snapshots
FROM runs
"""

_SCORES_SQL = ("SELECT subscription_id, snapshot_date, user_id, score FROM ("
               + SCORE_PARTS_SQL.replace("{as_of}", "snapshot_date").replace(
                   "FROM subscription_stats", "FROM (" + _CURRENT_SQL + ")") + ")")

ENGAGEMENT_SCORE_HISTORY_SQL = """
SELECT subscription_id, snapshot_date, user_id, score AS engagement_score,
       lag(snapshot_date) OVER w AS previous_date, lag(score) OVER w AS previous_score,
       score - lag(score) OVER w AS score_change
FROM (""" + _SCORES_SQL + """) WINDOW w AS (PARTITION BY subscription_id ORDER BY snapshot_date)
"""

UPCOMING_RENEWAL_ENGAGEMENT_SQL = """
WITH s AS (SELECT user_id, snapshot_date, max(score) AS score FROM (""" + _SCORES_SQL + """) GROUP BY ALL),
f AS ({renewal_facts_sql}),
scored AS (
  SELECT expiring_user_invoice_id, user_id, period_type, end_dt, expiring_value,
    (SELECT arg_max(score, snapshot_date) FROM s
     WHERE s.user_id = f.user_id AND snapshot_date <= {as_of}) AS score_now,
    (SELECT arg_max(score, snapshot_date) FROM s
     WHERE s.user_id = f.user_id AND snapshot_date <= {as_of} - INTERVAL 3 MONTH) AS score_before
  FROM f WHERE end_dt >= {as_of} AND end_dt < {as_of} + INTERVAL 3 MONTH AND refund_amount IS NULL)
SELECT *, score_now - score_before AS score_change FROM scored
"""
