"""Group accounts: who belongs to one, through nested groups, and who still reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.session import checkpoint_root


def group_accounts(stats: DataFrame) -> DataFrame:
    """The account at the top of each subscription that has a parent.

    Returns subscription_id and account_subscription_id. Each round doubles how
    far a subscription looks up, so the number of rounds follows the logarithm
    of the deepest nesting. Parents that lead into a loop have no top: the
    loop's lowest id is the account. Any path with an end has a member that
    reaches it in the next round, so once the number of unfinished
    subscriptions stays the same, only those above or on loops are left.
    """
    checkpoint_root(stats.sparkSession)
    links = stats.filter(F.col("group_parent_subscription_id").isNotNull()).select(
        F.col("subscription_id").alias("id"), F.col("group_parent_subscription_id").alias("up"))
    has_parent = links.select(F.col("id").alias("up"), F.lit(True).alias("more"))
    paths = (links.join(has_parent, "up", "left")
             .select("id", "up", F.col("id").alias("low"), F.coalesce("more", F.lit(False)).alias("more"))
             .checkpoint())
    reach, before = 1, -1
    # On loops, go on until a path is sure to have gone round.
    while (unfinished := paths.filter("more").count()) and (unfinished != before or reach < unfinished):
        ahead = paths.select(F.col("id").alias("up"), F.col("up").alias("next_up"),
                             F.col("low").alias("next_low"), F.col("more").alias("next_more"))
        longer = paths.filter("more").join(ahead, "up").select(
            "id", F.col("next_up").alias("up"), F.least("low", "next_low").alias("low"),
            F.col("next_more").alias("more"))
        paths = paths.filter("NOT more").unionByName(longer).checkpoint()
        reach, before = reach * 2, unfinished
    # Now every unfinished path leads to a place on its loop, and that place has seen the whole loop.
    loops = paths.filter("more").select(F.col("id").alias("up"), F.col("low").alias("lowest"))
    return paths.join(loops, "up", "left").select(
        F.col("id").alias("subscription_id"), F.coalesce("lowest", "up").alias("account_subscription_id"))


def group_account_usage(stats: DataFrame) -> DataFrame:
    """Per group account: its owner and seats, its members, and those active in the last 30 days.

    Members are all subscriptions below the account, at any depth. An account
    without a row of its own has no known owner or seats.
    """
    account = F.col("account_subscription_id")
    members = (group_accounts(stats).filter(account != F.col("subscription_id"))
               .join(stats.select("subscription_id", "user_id", "days_active_last_30d"), "subscription_id"))
    # One row per account and user first: a very large account is counted in many tasks.
    usage = (members.groupBy(account, "user_id")
             .agg(F.count(F.lit(1)).alias("members"),
                  F.count(F.when(F.col("days_active_last_30d") > 0, 1)).alias("active_members"))
             .groupBy(account).agg(F.sum("members").alias("members"), F.count("user_id").alias("member_users"),
                                   F.sum("active_members").alias("active_members")))
    owners = stats.select(F.col("subscription_id").alias("account_subscription_id"),
                          F.col("user_id").alias("owner_user_id"), F.col("stripe_plan_quantity").alias("seats"))
    return usage.join(owners, "account_subscription_id", "left").select(
        "account_subscription_id", "owner_user_id", "seats", "members", "member_users", "active_members")


# Reference SQL (DuckDB dialect).

GROUP_ACCOUNT_USAGE_SQL = """
WITH RECURSIVE s AS (SELECT subscription_id AS id, group_parent_subscription_id AS up FROM subscription_stats),
w AS (
  SELECT id, id AS place, [id] AS path, false AS looped FROM s WHERE up IS NOT NULL
  UNION ALL
  SELECT w.id, s.up, list_append(path, s.up), list_contains(path, s.up)
  FROM w JOIN s ON s.id = w.place WHERE s.up IS NOT NULL AND NOT looped),
top AS (
  SELECT id, CASE WHEN looped THEN list_min(list_slice(path, list_position(path, place), len(path))) ELSE place END AS account
  FROM w QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(path) DESC) = 1)
SELECT account AS account_subscription_id, any_value(o.user_id) AS owner_user_id,
       any_value(o.stripe_plan_quantity) AS seats, count(*) AS members,
       count(DISTINCT m.user_id) AS member_users, count(*) FILTER (m.days_active_last_30d > 0) AS active_members
FROM top JOIN subscription_stats m ON m.subscription_id = id
LEFT JOIN subscription_stats o ON o.subscription_id = account
WHERE account <> id GROUP BY account
"""
