"""What subscribers are worth and when: conversion, recurring, lifetime and earned revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import (
    ANNUAL_PERIOD_THRESHOLD,
    MONEY_TOTAL,
    as_date,
    date_lit,
    first_of_month,
    month_start,
    period_type,
    ratio,
)


def _paid(valid: DataFrame) -> DataFrame:
    """Unrefunded invoices of known users with an amount."""
    return valid.filter(F.col("user_id").isNotNull() & F.col("refund_amount").isNull()
                        & (F.col("amount_usd") > 0))


def _next_first_of_month(day: str) -> Column:
    """The first day of a month that comes on or after ``day``."""
    return F.add_months(month_start(F.date_sub(day, 1)), 1)


def recurring_revenue_movements(valid: DataFrame, as_of) -> DataFrame:
    """Why yearly recurring revenue changed, month by month, up to ``as_of``'s month.

    A term counts with its dollars a year (twelve times those of a term that
    isn't annual) on every month's first day that it covers. A user's rise from
    nothing is new or, after an earlier value, returning; other rises are
    expansion, falls to nothing lost and other falls contraction. Falls are
    negative, so the opening value and the five movements add up to the closing.

    Terms are not spread over their months: each adds its value in the first
    month that it covers and takes it away after the last. Users keep a row
    only for months in which something changes, at most one each.
    """
    last = first_of_month(as_date(as_of))
    yearly = F.when(F.col("period") > ANNUAL_PERIOD_THRESHOLD, F.col("amount_usd")).otherwise(
        F.col("amount_usd") * 12).cast(MONEY_TOTAL)
    terms = _paid(valid).select(
        "user_id", yearly.alias("value"), _next_first_of_month("invoice_dt").alias("begin"),
        _next_first_of_month("end_dt").alias("end")).filter("begin < end")
    change = (terms.select("user_id", F.explode(F.array(
        F.struct(F.col("begin").alias("month"), F.col("value").alias("change")),
        F.struct(F.col("end").alias("month"), (-F.col("value")).alias("change")))).alias("c"))
        .select("user_id", "c.*").filter(F.col("month") <= F.lit(last))
        .groupBy("user_id", "month").agg(F.sum("change").cast(MONEY_TOTAL).alias("change")))

    by_month = Window.partitionBy("user_id").orderBy("month")
    users = (change.withColumn("after", F.sum("change").over(by_month))
             .withColumn("first", F.row_number().over(by_month) == 1)
             .withColumn("before", F.col("after") - F.col("change")))
    new = F.col("first")
    returning = ~new & (F.col("before") == 0)
    lost = (F.col("before") > 0) & (F.col("after") == 0)
    other = (F.col("before") > 0) & (F.col("after") > 0)

    def total(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("change"))), F.lit(0)).cast(MONEY_TOTAL).alias(name)

    months = users.groupBy("month").agg(
        total(new, "new_usd"), total(returning, "returning_usd"),
        total(other & (F.col("change") > 0), "expansion_usd"),
        total(other & (F.col("change") < 0), "contraction_usd"), total(lost, "lost_usd"),
        F.count(F.when(new, 1)).alias("new_users"), F.count(F.when(lost, 1)).alias("lost_users"))

    # From here on there is one row per month. Quiet months are filled in after each.
    calendar = Window.orderBy("month")
    movements = ("new_usd", "returning_usd", "expansion_usd", "contraction_usd", "lost_usd")
    closing = F.sum(sum((F.col(m) for m in movements[1:]), F.col(movements[0]))).over(calendar)
    next_month = F.coalesce(F.lead("month").over(calendar), F.add_months(F.lit(last), 1))
    filled = (months.withColumn("closing_usd", closing.cast(MONEY_TOTAL)).withColumn("next_month", next_month)
              .withColumn("day", F.explode(F.sequence(
                  F.col("month"), F.add_months("next_month", -1), F.expr("INTERVAL 1 MONTH")))))
    active = F.col("day") == F.col("month")
    moved = {m: F.when(active, F.col(m)).otherwise(F.lit(0)).cast(MONEY_TOTAL) for m in movements}
    opening = F.col("closing_usd") - sum((moved[m] for m in movements[1:]), moved[movements[0]])
    return filled.select(
        F.col("day").alias("month"), opening.cast(MONEY_TOTAL).alias("opening_usd"),
        *[moved[m].alias(m) for m in movements], "closing_usd",
        *[F.when(active, F.col(n)).otherwise(F.lit(0)).cast("bigint").alias(n)
          for n in ("new_users", "lost_users")])


def _months_until(start: Column, day: Column) -> Column:
    """The smallest k for which ``day`` comes before ``start`` plus k months (clamped to month end)."""
    k = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    return F.when(day < F.add_months(start, k), k).otherwise(k + 1)


def lifetime_value_by_source(valid: DataFrame, profiles: DataFrame, as_of,
                             max_months: int = 24) -> DataFrame:
    """Dollars that a paying subscriber of each source brings in within 1 to ``max_months`` months.

    Months count from the user's first payment. For each number of months only
    users count who have been watched that long by ``as_of``, so the number of
    users never grows with the months. ``profiles`` has one row per user, with
    an ``attribution_source``; users without one are of source 'unknown'.

    Payments become one row per user and day, then per user and month of
    membership. Sources are summed before the months accumulate.
    """
    t = date_lit(as_of)
    days = _paid(valid).groupBy("user_id", "invoice_dt").agg(F.sum("amount_usd").alias("usd"))
    first = F.min("invoice_dt").over(Window.partitionBy("user_id"))
    paid = (days.withColumn("first", first).select(
        "user_id", "usd", _months_until(F.col("first"), F.col("invoice_dt")).alias("within"),
        F.least(_months_until(F.col("first"), t) - 1, F.lit(max_months)).alias("watched"))
        .filter("watched >= 1")
        .groupBy("user_id", "watched", "within").agg(F.sum("usd").alias("usd")))
    sources = profiles.filter(F.col("user_id").isNotNull()).select("user_id", "attribution_source")
    # Each user has a payment within the first month, which counts the user.
    cells = (paid.join(sources, "user_id", "left")
             .groupBy(F.coalesce("attribution_source", F.lit("unknown")).alias("attribution_source"),
                      "watched", "within")
             .agg(F.sum("usd").alias("usd"), F.count(F.when(F.col("within") == 1, 1)).alias("users")))
    months = F.sequence(F.col("within"), F.col("watched"))
    return (cells.filter("within <= watched").withColumn("months", F.explode(months))
            .groupBy("attribution_source", "months")
            .agg(F.sum("users").alias("users"), F.sum("usd").cast(MONEY_TOTAL).alias("revenue_usd"))
            .withColumn("value_per_user", ratio("revenue_usd", "users")))


def revenue_recognition_schedule(valid: DataFrame, as_of) -> DataFrame:
    """Dollars billed, earned and still owed as future issues, per period type and month.

    A term billed by ``as_of`` earns its amount day by day until it ends, rounded
    down to whole cents at each month's end. Months after ``as_of`` show when
    money already billed will be earned; months without terms are included.

    Terms with the same dates and amount are counted first, so only distinct
    ones are spread over their months.
    """
    terms = valid.filter(F.col("refund_amount").isNull() & (F.col("amount_usd") > 0)
                         & (F.col("invoice_dt") <= date_lit(as_of)) & (F.col("invoice_dt") < F.col("end_dt")))
    kinds = terms.groupBy(period_type("period").alias("period_type"), "invoice_dt", "end_dt",
                          (F.col("amount_usd") * 100).cast("bigint").alias("cents")).agg(F.count("*").alias("terms"))
    days = F.datediff("end_dt", "invoice_dt")

    def earned_by(day: Column) -> Column:
        passed = F.least(F.greatest(F.datediff(day, F.col("invoice_dt")), F.lit(0)), days)
        return F.floor(F.col("cents").cast("decimal(20,0)") * passed / days)

    one_month = F.expr("INTERVAL 1 MONTH")
    spread = kinds.withColumn("month", F.explode(F.sequence(
        month_start("invoice_dt"), month_start(F.date_sub("end_dt", 1)), one_month)))
    month = F.col("month")
    billed = F.when(month == month_start("invoice_dt"), F.col("cents")).otherwise(0)
    months = spread.groupBy("period_type", "month").agg(
        F.sum(F.col("terms") * billed).alias("billed"),
        F.sum(F.col("terms") * (earned_by(F.add_months(month, 1)) - earned_by(month))).alias("earned"))

    # One row per period type and month.
    calendar = Window.partitionBy("period_type").orderBy("month")
    filled = (months.withColumn("deferred", F.sum(F.col("billed") - F.col("earned")).over(calendar))
              .withColumn("next_month", F.coalesce(F.lead("month").over(calendar), F.add_months(month, 1)))
              .withColumn("day", F.explode(F.sequence(month, F.add_months("next_month", -1), one_month))))
    active = F.col("day") == month

    def dollars(cents: Column) -> Column:
        return (cents.cast("decimal(26,0)") / 100).cast(MONEY_TOTAL)

    return filled.select(
        F.col("day").alias("month"), "period_type",
        *[dollars(F.when(active, F.col(c)).otherwise(0)).alias(f"{c}_usd") for c in ("billed", "earned")],
        dollars(F.col("deferred")).alias("deferred_usd"))


def free_to_paid_conversion(valid: DataFrame, stats: DataFrame, churned: DataFrame, as_of) -> DataFrame:
    """Per signup month: readers who joined, and who paid within 30, 90 and 365 days.

    A reader joined on the earliest date that any current or former subscription
    or payment tells, up to ``as_of``. A count stays NULL until all who joined in
    the month have had that many days, so it never changes later.
    """
    t = date_lit(as_of)
    none = F.lit(None).cast("date")
    joined = stats.select("user_id", "subscription_created_at").unionByName(
        churned.select("user_id", "subscription_created_at")).select(
        "user_id", F.to_date("subscription_created_at").alias("day"), none.alias("paid"))
    paid = _paid(valid).select("user_id", F.col("invoice_dt").alias("day"), F.col("invoice_dt").alias("paid"))
    users = (joined.unionByName(paid).filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("day").alias("signup"), F.min("paid").alias("paid")).filter(F.col("signup") <= t))
    within = {n: F.datediff("paid", "signup") < n for n in (30, 90, 365)}
    months = users.groupBy(month_start("signup").alias("month")).agg(
        F.count("*").alias("signups"), *[F.count(F.when(c, 1)).alias(f"paid_{n}d") for n, c in within.items()])
    return months.select("month", "signups", *[
        F.when(F.date_add(F.last_day("month"), n) <= t, F.col(f"paid_{n}d")).alias(f"paid_{n}d") for n in within])


# Reference SQL (DuckDB dialect).

_PAID_SQL = """
SELECT *, CASE WHEN period > 30000000 THEN amount_usd ELSE 12 * amount_usd END AS yearly
FROM ({valid_invoices_sql}) WHERE user_id IS NOT NULL AND refund_amount IS NULL AND amount_usd > 0
"""

RECURRING_REVENUE_MOVEMENTS_SQL = """
WITH p AS (""" + _PAID_SQL + """),
months AS (SELECT CAST(unnest(generate_series(
    (SELECT CAST(date_trunc('month', min(invoice_dt)) AS DATE) FROM p), {as_of}, INTERVAL 1 MONTH)) AS DATE) AS month),
held AS (
  SELECT user_id, month, sum(yearly) AS value FROM months JOIN p ON invoice_dt <= month AND month < end_dt
  GROUP BY ALL),
users AS (SELECT user_id, min(month) AS first_month FROM held GROUP BY ALL),
v AS (
  SELECT user_id, month, first_month, coalesce(h.value, 0) AS now, coalesce(b.value, 0) AS before
  FROM users CROSS JOIN months LEFT JOIN held h USING (user_id, month)
  LEFT JOIN (SELECT user_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, value FROM held) b
    USING (user_id, month))
SELECT month, sum(before) AS opening_usd,
  coalesce(sum(now) FILTER (month = first_month), 0) AS new_usd,
  coalesce(sum(now) FILTER (before = 0 AND month > first_month), 0) AS returning_usd,
  coalesce(sum(now - before) FILTER (before > 0 AND now > before), 0) AS expansion_usd,
  coalesce(sum(now - before) FILTER (now > 0 AND now < before), 0) AS contraction_usd,
  coalesce(sum(now - before) FILTER (now = 0), 0) AS lost_usd,
  sum(now) AS closing_usd, count(*) FILTER (month = first_month) AS new_users,
  count(*) FILTER (now = 0 AND before > 0) AS lost_users
FROM v WHERE month >= (SELECT min(month) FROM held) GROUP BY month
"""

LIFETIME_VALUE_BY_SOURCE_SQL = """
WITH p AS (""" + _PAID_SQL + """),
users AS (SELECT user_id, min(invoice_dt) AS f FROM p GROUP BY ALL),
m AS (SELECT CAST(unnest(range(1, 25)) AS INT) AS months),
per_user AS (
  SELECT u.user_id, months, (SELECT sum(amount_usd) FROM p WHERE p.user_id = u.user_id
                             AND invoice_dt < f + months * INTERVAL 1 MONTH) AS usd
  FROM users u, m WHERE f + months * INTERVAL 1 MONTH <= {as_of})
SELECT coalesce(attribution_source, 'unknown') AS attribution_source, months, count(*) AS users,
       sum(usd) AS revenue_usd, CAST(sum(usd) AS DOUBLE) / count(*) AS value_per_user
FROM per_user LEFT JOIN ({latest_profile_sql}) s USING (user_id) GROUP BY ALL
"""

REVENUE_RECOGNITION_SCHEDULE_SQL = """
WITH t AS (
  SELECT CASE WHEN period > 30000000 THEN 'annual' ELSE 'monthly' END AS period_type, invoice_dt, end_dt,
         CAST(amount_usd * 100 AS BIGINT) AS cents, end_dt - invoice_dt AS n
  FROM ({valid_invoices_sql}) WHERE refund_amount IS NULL AND amount_usd > 0
    AND invoice_dt <= {as_of} AND invoice_dt < end_dt),
m AS (SELECT period_type, CAST(unnest(generate_series(date_trunc('month', min(invoice_dt)),
             max(end_dt) - INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month FROM t GROUP BY period_type),
e AS (
  SELECT period_type, month, CAST(month + INTERVAL 1 MONTH AS DATE) AS next, invoice_dt, cents,
         cents * least(greatest(month - invoice_dt, 0), n) // n AS at_start,
         cents * least(greatest(CAST(month + INTERVAL 1 MONTH AS DATE) - invoice_dt, 0), n) // n AS at_end
  FROM m JOIN t USING (period_type))
SELECT month, period_type,
  coalesce(sum(cents) FILTER (invoice_dt >= month AND invoice_dt < next), 0) * 0.01 AS billed_usd,
  sum(at_end - at_start) * 0.01 AS earned_usd,
  coalesce(sum(cents - at_end) FILTER (invoice_dt < next), 0) * 0.01 AS deferred_usd
FROM e GROUP BY ALL
"""

FREE_TO_PAID_CONVERSION_SQL = """
WITH p AS (SELECT user_id, min(invoice_dt) AS paid FROM (""" + _PAID_SQL + """) GROUP BY ALL),
d AS (SELECT user_id, CAST(subscription_created_at AS DATE) AS day FROM subscription_stats
      UNION ALL SELECT user_id, CAST(subscription_created_at AS DATE) FROM churned_subscriptions
      UNION ALL SELECT user_id, paid FROM p),
u AS (SELECT user_id, min(day) AS signup FROM d WHERE user_id IS NOT NULL GROUP BY ALL
      HAVING min(day) <= {as_of}),
m AS (SELECT CAST(date_trunc('month', signup) AS DATE) AS month, count(*) AS signups,
        count(*) FILTER (paid < signup + 30) AS a, count(*) FILTER (paid < signup + 90) AS b,
        count(*) FILTER (paid < signup + 365) AS c
      FROM u LEFT JOIN p USING (user_id) GROUP BY ALL)
SELECT month, signups, CASE WHEN last_day(month) + 30 <= {as_of} THEN a END AS paid_30d,
       CASE WHEN last_day(month) + 90 <= {as_of} THEN b END AS paid_90d,
       CASE WHEN last_day(month) + 365 <= {as_of} THEN c END AS paid_365d
FROM m
"""
