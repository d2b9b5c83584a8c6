"""Churn history and churn summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import calendar_date, month_start, next_on_later_day
from subledger.sources.staging import STAGED_CHURN_COLUMNS, stage_churned_subscriptions


def churn_history(stats_raw: DataFrame, churned_raw: DataFrame,
                  repeat_returning: bool = True) -> DataFrame:
    """Churn records that carry a churn time, repeated for returning users.

    Each staged churn row with a ``churn_at`` appears once, plus (with
    ``repeat_returning``) once more for every current subscription row of the
    same user. Instead of joining churn rows to subscription rows (a
    many-to-many join), the snapshot is first reduced to one count per user;
    each churn row then looks up that count and is repeated in place.
    """
    churn = stage_churned_subscriptions(churned_raw).filter(F.col("churn_at").isNotNull())
    if not repeat_returning:
        return churn
    per_user = (stats_raw.filter(F.col("user_id").isNotNull())
                .groupBy(F.col("user_id").alias("stats_user_id"))
                .agg(F.count(F.lit(1)).alias("stats_rows")))
    joined = churn.join(per_user, F.col("user_id") == F.col("stats_user_id"), "left")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("stats_rows"), F.lit(0)).cast("int"))
    return (joined.withColumn("__copy", F.explode(copies))
            .select(*churn.columns))


def monthly_churned_users(churned_raw: DataFrame, stats_raw: DataFrame) -> DataFrame:
    """Per churn month: distinct churned users and how many are subscribed again.

    Churn rows are reduced to distinct (month, user) pairs and the snapshot
    to distinct users before the join, so repeats add nothing and the join
    is one-to-one per user.
    """
    churn = (churned_raw.filter(F.col("user_id").isNotNull() & F.col("last_seen_at").isNotNull())
             .select(month_start(calendar_date("last_seen_at")).alias("churn_month"), "user_id")
             .distinct())
    current = (stats_raw.filter(F.col("user_id").isNotNull())
               .select(F.col("user_id").alias("current_user_id")).distinct())
    j = churn.join(current, F.col("user_id") == F.col("current_user_id"), "left")
    return j.groupBy("churn_month").agg(
        F.count(F.lit(1)).alias("churned_users"),
        F.count("current_user_id").alias("returned_users"))


def churn_winbacks(churned_raw: DataFrame, valid: DataFrame) -> DataFrame:
    """For each churn event, the user's first invoice afterwards and the gap.

    One row per distinct (user, churn time), both present. The win-back is
    the earliest valid invoice starting strictly after the churn time (ties
    to the lowest id; refunded invoices count). Invoices later on the churn
    day are found within the (user, day) group; later days come from
    :func:`next_on_later_day`. Neither step pairs events with invoices.
    """
    events = (churned_raw
              .filter(F.col("user_id").isNotNull() & F.col("last_seen_at").isNotNull())
              .select("user_id", F.col("last_seen_at").alias("churn_at")).distinct()
              .withColumn("day", calendar_date("churn_at")))
    inv = (valid.filter(F.col("user_id").isNotNull())
           .select("user_id", F.col("invoice_dt").alias("day"),
                   F.struct(F.col("invoice_ts").alias("ts"),
                            F.col("user_invoice_id").alias("id")).alias("inv")))
    # Same day: churn events and that day's invoices, latest first; a churn
    # event sorts ahead of an invoice at the same instant, which therefore
    # does not count as after it.
    churn_days = events.select("user_id", "day").distinct()
    same_day_rows = (events.select("user_id", "day", F.col("churn_at").alias("ts"),
                                   F.lit(0).alias("__kind"),
                                   F.lit(None).cast(inv.schema["inv"].dataType).alias("inv"))
                     .unionByName(inv.join(churn_days, ["user_id", "day"], "leftsemi")
                                  .select("user_id", "day", F.col("inv.ts").alias("ts"),
                                          F.lit(1).alias("__kind"), "inv")))
    ahead = (Window.partitionBy("user_id", "day")
             .orderBy(F.col("ts").desc(), F.col("__kind").asc())
             .rowsBetween(Window.unboundedPreceding, -1))
    same_day = (same_day_rows
                .withColumn("same_day", F.min(F.when(F.col("__kind") == 1, F.col("inv")))
                            .over(ahead))
                .filter(F.col("__kind") == 0)
                .select("user_id", "day", F.col("ts").alias("churn_at"), "same_day"))
    later = next_on_later_day(events, inv, "user_id", "day", "inv", "later_day")
    j = same_day.join(later, ["user_id", "day"], "left")
    win = F.coalesce(F.col("same_day"), F.col("later_day"))
    return j.select(
        "user_id", "churn_at",
        win["id"].alias("winback_invoice_id"),
        win["ts"].alias("winback_at"),
        F.datediff(calendar_date(win["ts"]), F.col("day")).alias("days_to_winback"),
    )


# Reference SQL (DuckDB dialect) for the churn queries.
MONTHLY_CHURNED_USERS_SQL = """
WITH c AS (
  SELECT DISTINCT CAST(date_trunc('month', last_seen_at) AS DATE) AS churn_month, user_id
  FROM churned_subscriptions WHERE user_id IS NOT NULL AND last_seen_at IS NOT NULL
)
SELECT churn_month, CAST(count(*) AS BIGINT) AS churned_users,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM subscription_stats))
            AS BIGINT) AS returned_users
FROM c GROUP BY churn_month
"""

CHURN_WINBACKS_SQL = """
WITH v AS ({valid_invoices_sql}),
c AS (
  SELECT DISTINCT user_id, last_seen_at AS churn_at FROM churned_subscriptions
  WHERE user_id IS NOT NULL AND last_seen_at IS NOT NULL
),
w AS (
  SELECT c.user_id, c.churn_at, v.user_invoice_id, v.invoice_ts,
         row_number() OVER (PARTITION BY c.user_id, c.churn_at
                            ORDER BY v.invoice_ts, v.user_invoice_id) AS rk
  FROM c JOIN v ON v.user_id = c.user_id AND v.invoice_ts > c.churn_at
)
SELECT c.user_id, c.churn_at, w.user_invoice_id AS winback_invoice_id,
       w.invoice_ts AS winback_at,
       CAST(CAST(w.invoice_ts AS DATE) - CAST(c.churn_at AS DATE) AS INTEGER)
         AS days_to_winback
FROM c LEFT JOIN w ON w.user_id = c.user_id AND w.churn_at = c.churn_at AND w.rk = 1
"""

_STAGED_CHURN_SELECT = ", ".join(
    {"churn_dt": "last_seen_dt AS churn_dt", "churn_at": "last_seen_at AS churn_at",
     "_data_updated_at": "data_updated_at AS _data_updated_at"}.get(c, c)
    for c in STAGED_CHURN_COLUMNS)

CHURN_HISTORY_SQL = """
WITH c AS (
  SELECT """ + _STAGED_CHURN_SELECT + """
  FROM churned_subscriptions WHERE last_seen_at IS NOT NULL
)
SELECT c.* FROM c
UNION ALL
SELECT c.* FROM c JOIN subscription_stats s ON s.user_id = c.user_id
"""
