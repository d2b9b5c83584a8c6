"""Discounts that a coupon's own rules forbid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import blank_to_null, period_type


def _last_allowed(redemptions: DataFrame) -> DataFrame:
    """Per coupon whose limit was reached: the last redemption within it.

    Redemptions are counted per day first. Only those of the day on which a
    coupon reaches its limit are put in order, so a popular coupon's are never
    sorted whole.
    """
    days = redemptions.groupBy("coupon_id", "max_redemptions", "invoice_dt").agg(
        F.count(F.lit(1)).alias("of_day"))
    so_far = F.sum("of_day").over(Window.partitionBy("coupon_id").orderBy("invoice_dt"))
    full = (days.withColumn("left", F.col("max_redemptions") - so_far + F.col("of_day"))
            .filter((F.col("left") > 0) & (F.col("left") <= F.col("of_day")))
            .select("coupon_id", "invoice_dt", "left"))
    place = F.row_number().over(Window.partitionBy("coupon_id").orderBy("term"))
    return (redemptions.join(full, ["coupon_id", "invoice_dt"]).withColumn("place", place)
            .filter(F.col("place") == F.col("left")).select("coupon_id", F.col("term").alias("last_allowed")))


def coupon_rule_breaches(valid: DataFrame, invoice_plans: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per discounted invoice and rule of its coupon that it breaks.

    A user's first term with a coupon is the redemption; without a user every
    term is one. Breaches are ``period`` (a yearly-only coupon on a monthly
    term or the reverse), ``late`` (redeemed after redeem_by), ``limit``
    (redeemed after max_redemptions others) and ``repeat`` (a further term
    once the coupon's duration is over). An absent rule forbids nothing.
    """
    used = invoice_plans.select("user_invoice_id", blank_to_null("coupon_id").alias("coupon_id"))
    rules = coupons.select(F.col("id").alias("coupon_id"), "yearly_only", "monthly_only", "redeem_by",
                           "max_redemptions", "duration", "duration_in_months")
    terms = (valid.join(used.filter(F.col("coupon_id").isNotNull()), "user_invoice_id")
             .join(rules, "coupon_id")
             .withColumn("term", F.struct("invoice_ts", "user_invoice_id")))
    firsts = (terms.filter(F.col("user_id").isNotNull()).groupBy("coupon_id", "user_id")
              .agg(F.min("term").alias("first")))
    terms = (terms.join(firsts, ["coupon_id", "user_id"], "left")
             .withColumn("redeems", F.col("first").isNull() | (F.col("first") == F.col("term"))))
    limits = _last_allowed(terms.filter("redeems AND max_redemptions IS NOT NULL"))

    kind = period_type("period")
    over = F.add_months(F.to_date("first.invoice_ts"), F.col("duration_in_months").cast("int"))
    breaches = {
        "period": (F.col("yearly_only") & (kind == "monthly")) | (F.col("monthly_only") & (kind == "annual")),
        "late": F.col("redeems") & (F.col("invoice_ts") > F.col("redeem_by")),
        "limit": F.col("redeems") & ((F.col("max_redemptions") <= 0) | (F.col("term") > F.col("last_allowed"))),
        "repeat": ~F.col("redeems") & ((F.col("duration") == "once")
                                       | ((F.col("duration") == "repeating") & (F.col("invoice_dt") >= over)))}
    found = F.array_compact(F.array(*[F.when(broken, name) for name, broken in breaches.items()]))
    # At most one row per coupon of the catalogue, so a popular coupon's terms stay where they are.
    return terms.join(F.broadcast(limits), "coupon_id", "left").select(
        "user_invoice_id", F.explode(found).alias("breach"), "coupon_id", "user_id", "invoice_dt", "amount_usd")


# Reference SQL (DuckDB dialect).

COUPON_RULE_BREACHES_SQL = """
WITH t AS (
  SELECT v.*, c.*, row_number() OVER (PARTITION BY c.id, v.user_id ORDER BY invoice_ts, v.user_invoice_id) = 1
           OR v.user_id IS NULL AS redeems,
         min(invoice_dt) OVER (PARTITION BY c.id, v.user_id) AS first_dt
  FROM ({valid_invoices_sql}) v JOIN invoice_plans i ON i.user_invoice_id = v.user_invoice_id
  JOIN coupons c ON c.id = trim(i.coupon_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY id, redeems ORDER BY invoice_ts, user_invoice_id) AS place FROM t),
b AS (
  SELECT 'period' AS breach, * FROM r WHERE (yearly_only AND coalesce(period, 0) <= 30000000)
                                         OR (monthly_only AND period > 30000000)
  UNION ALL SELECT 'late', * FROM r WHERE redeems AND invoice_ts > redeem_by
  UNION ALL SELECT 'limit', * FROM r WHERE redeems AND place > max_redemptions
  UNION ALL SELECT 'repeat', * FROM r WHERE NOT redeems AND (duration = 'once' OR (duration = 'repeating'
    AND invoice_dt >= first_dt + to_months(CAST(duration_in_months AS INTEGER)))))
SELECT user_invoice_id, breach, id AS coupon_id, user_id, invoice_dt, amount_usd FROM b
"""
