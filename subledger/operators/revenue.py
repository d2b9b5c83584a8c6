"""Revenue and retention views over invoices and renewal matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import (
    MONEY_TOTAL,
    ANNUAL_PERIOD_THRESHOLD,
    as_date,
    first_per_group,
    month_start,
    next_on_later_day,
    period_type,
    ratio,
)


def monthly_invoiced_revenue(valid: DataFrame) -> DataFrame:
    """Per invoice month and period type: invoices, paying users, dollars, refunds.

    Dollars are ``amount_usd`` with no currency conversion; refunds are
    counted when non-NULL (0 included) and summed in their own unit.
    """
    rows = valid.select(
        month_start("invoice_dt").alias("invoice_month"), period_type("period").alias("period_type"),
        "user_id", "amount_usd", "refund_amount")
    return rows.groupBy("invoice_month", "period_type").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.countDistinct("user_id").alias("paying_users"),
        F.sum("amount_usd").cast(MONEY_TOTAL).alias("gross_amount_usd"),
        F.count("refund_amount").alias("refunded_invoices"),
        F.sum("refund_amount").alias("refund_amount_total"),
    )


def _months_in_force(start: Column, end: Column) -> Column:
    """First days of the months on which a term [start, end) is in force."""
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(
        F.add_months(F.trunc(start, "month"), 1))
    last = F.trunc(F.date_sub(end, 1), "month")
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def monthly_recurring_revenue(valid: DataFrame) -> DataFrame:
    """Recurring dollars of all unrefunded terms in force on each month's first day.

    A term is in force on day D when ``invoice_dt <= D < end_dt``. Annual
    terms contribute a twelfth of their amount, the others their amount.
    Each term expands to the (at most a dozen or so) month starts it covers,
    then months are aggregated; months with no term in force are absent.
    """
    terms = valid.filter(F.col("refund_amount").isNull()).select(
        "user_id",
        F.when(F.col("period") > F.lit(ANNUAL_PERIOD_THRESHOLD),
               F.col("amount_usd").cast("double") / F.lit(12.0))
         .otherwise(F.col("amount_usd").cast("double")).alias("mrr"),
        F.explode(_months_in_force(F.col("invoice_dt"), F.col("end_dt"))).alias("month"))
    per_user = terms.groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("mrr").alias("mrr"))
    return per_user.groupBy("month").agg(
        F.sum("terms").alias("active_terms"),
        F.count("user_id").alias("active_users"),
        F.sum("mrr").alias("mrr_usd"),
    )


def active_paid_users_daily(spark: SparkSession, valid: DataFrame, start_date,
                            end_date) -> DataFrame:
    """Distinct users holding an unrefunded term on each day of a range.

    A user is active on day D when any of their terms has
    ``invoice_dt <= D < end_dt``. Computed as an exact sweep instead of
    expanding terms into days:

    1. each term adds +1 to its user's coverage on its start day and -1 on
       its end day, summed per (user, day) with partial aggregation;
    2. a running sum over each user's boundary days gives the coverage after
       each boundary; since a user has at most one row per calendar day, no
       user's window grows with its number of terms;
    3. a user turns active (+1) when coverage rises from 0 and inactive (-1)
       when it falls back to 0; these are summed per day;
    4. a running total over the days (a few thousand rows) gives the active
       users on each boundary day, carried forward to the days in between.

    Days without users appear with 0.
    """
    from pyspark.sql import Window

    lo, hi = as_date(start_date), as_date(end_date)
    terms = valid.filter(F.col("refund_amount").isNull() & F.col("user_id").isNotNull()
                         & (F.col("end_dt") > F.col("invoice_dt"))
                         & (F.col("invoice_dt") <= F.lit(hi)))
    deltas = (terms.select("user_id", F.col("invoice_dt").alias("day"), F.lit(1).alias("d"))
              .unionByName(terms.select("user_id", F.col("end_dt").alias("day"),
                                        F.lit(-1).alias("d")))
              .groupBy("user_id", "day").agg(F.sum("d").alias("d")))
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    coverage = deltas.withColumn("after", F.sum("d").over(upto)).withColumn(
        "before", F.col("after") - F.col("d"))
    change = (F.when((F.col("before") == 0) & (F.col("after") > 0), 1)
              .when((F.col("before") > 0) & (F.col("after") == 0), -1).otherwise(0))
    per_day = (coverage.select("day", change.alias("c")).filter(F.col("c") != 0)
               .groupBy("day").agg(F.sum("c").alias("c")))
    # One row per boundary day across all users: a small frame ordered once.
    running = per_day.select(
        "day", F.sum("c").over(Window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, 0)).alias("active"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("cal_day"))
    # Each calendar day takes the total of the latest boundary day on or
    # before it, carried forward over the union of both (a few thousand rows).
    timeline = (calendar.select(F.col("cal_day").alias("day"), F.lit(None).cast("bigint")
                                .alias("active"), F.lit(1).alias("is_cal"))
                .unionByName(running.select("day", F.col("active").cast("bigint"),
                                            F.lit(0).alias("is_cal"))))
    carry = Window.orderBy("day", "is_cal").rowsBetween(Window.unboundedPreceding, 0)
    filled = timeline.withColumn("active", F.last("active", ignorenulls=True).over(carry))
    return filled.filter(F.col("is_cal") == 1).select(
        "day", F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active_users"))


def renewal_cohort_survival(valid: DataFrame, as_of, max_months: int = 24) -> DataFrame:
    """Retention curve per month of users' first paid term.

    Paid terms are valid, unrefunded invoices of positive length. A user's
    first term is the earliest (ties to the lowest id); ``cohort_month`` is
    its month. For k = 1..``max_months`` the user is probed on the first
    term's start date plus k months (clamped to month end) if that date is on
    or before ``as_of``, and counts as active when some paid term of theirs
    has ``invoice_dt <= probe < end_dt``.

    Coverage is swept, not paired: each term adds +1 on its start day and
    -1 on its end day, summed per (user, day); probes join the same per-user
    timeline, and the coverage after the last boundary on or before each
    probe is carried forward with a window. A user's timeline holds at most
    one boundary row per calendar day plus ``max_months`` probes.
    """
    from pyspark.sql import Window

    t = as_date(as_of)
    terms = valid.filter(F.col("refund_amount").isNull() & F.col("user_id").isNotNull()
                         & (F.col("end_dt") > F.col("invoice_dt")))
    first = first_per_group(terms, ["user_id"], ["invoice_ts", "user_invoice_id"],
                            ["invoice_dt"])
    probes = (first.select("user_id", month_start("invoice_dt").alias("cohort_month"),
                           "invoice_dt",
                           F.explode(F.sequence(F.lit(1), F.lit(int(max_months))))
                           .alias("months_after"))
              .withColumn("day", F.add_months("invoice_dt", F.col("months_after")))
              .filter(F.col("day") <= F.lit(t)).drop("invoice_dt"))
    deltas = (terms.select("user_id", F.col("invoice_dt").alias("day"), F.lit(1).alias("d"))
              .unionByName(terms.select("user_id", F.col("end_dt").alias("day"),
                                        F.lit(-1).alias("d")))
              .groupBy("user_id", "day").agg(F.sum("d").alias("d")))
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    boundaries = deltas.select("user_id", "day", F.sum("d").over(upto).alias("coverage"))
    timeline = (boundaries.select("user_id", "day", "coverage", F.lit(0).alias("is_probe"),
                                  F.lit(None).cast("date").alias("cohort_month"),
                                  F.lit(None).cast("int").alias("months_after"))
                .unionByName(probes.select("user_id", "day",
                                           F.lit(None).cast("bigint").alias("coverage"),
                                           F.lit(1).alias("is_probe"), "cohort_month",
                                           "months_after")))
    carry = (Window.partitionBy("user_id").orderBy("day", "is_probe")
             .rowsBetween(Window.unboundedPreceding, 0))
    probed = (timeline.withColumn("covered", F.last("coverage", ignorenulls=True).over(carry))
              .filter(F.col("is_probe") == 1))
    out = probed.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("eligible_users"),
        F.count(F.when(F.coalesce(F.col("covered"), F.lit(0)) > 0, 1)).alias("active_users"))
    return out.withColumn("survival_rate", ratio("active_users", "eligible_users"))


def first_term_retention_by_cohort(matches: DataFrame, as_of) -> DataFrame:
    """Per month and period type of users' first terms: expired and renewed.

    A user's first term is the valid invoice with the earliest start (ties to
    the lowest id). ``expired`` counts first terms ending before ``as_of``;
    ``renewed`` those of them that renewed.
    """
    t = as_date(as_of)
    firsts = first_per_group(
        matches.filter(F.col("user_id").isNotNull()), ["user_id"],
        ["expiring_invoice_at", "expiring_user_invoice_id"],
        ["expiring_invoice_dt", "period_type", "end_dt", "renewed"])
    expired = F.col("end_dt") < F.lit(t)
    out = firsts.groupBy(
        month_start("expiring_invoice_dt").alias("cohort_month"),
        F.col("period_type").alias("first_period_type"),
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(expired, 1)).alias("expired"),
        F.count(F.when(expired & (F.col("renewed") == 1), 1)).alias("renewed"),
    )
    return out.withColumn("retention_rate", ratio("renewed", "expired"))


def lapsed_term_return_gap(facts: DataFrame, valid: DataFrame, as_of) -> DataFrame:
    """Expired, unrenewed terms with the user's next invoice and the gap in days.

    The next invoice is the user's earliest-starting valid invoice dated
    after the term's end date (any subscription, refunded or not; ties to the
    lowest id). Found with :func:`next_on_later_day`, never by pairing terms
    with invoices.
    """
    t = as_date(as_of)
    lapsed = facts.filter((F.col("renewed") == 0) & (F.col("end_dt") < F.lit(t))).select(
        "expiring_user_invoice_id", "user_id", "period_type", "end_dt")
    items = valid.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("invoice_dt").alias("day"),
        F.struct(F.col("invoice_ts").alias("ts"), F.col("user_invoice_id").alias("id"),
                 F.col("invoice_dt").alias("dt")).alias("inv"))
    anchors = lapsed.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("end_dt").alias("day"))
    nxt = next_on_later_day(anchors, items, "user_id", "day", "inv", "next")
    j = lapsed.join(nxt.withColumnRenamed("user_id", "n_user_id"),
                    (F.col("user_id") == F.col("n_user_id")) & (F.col("end_dt") == F.col("day")),
                    "left")
    return j.select(
        "expiring_user_invoice_id", "user_id", "period_type", "end_dt",
        F.col("next.id").alias("next_invoice_id"), F.col("next.dt").alias("next_invoice_dt"),
        F.datediff(F.col("next.dt"), F.col("end_dt")).alias("gap_days"),
    )


MONTHLY_INVOICED_REVENUE_SQL = """
WITH v AS ({valid_invoices_sql})
SELECT CAST(date_trunc('month', invoice_dt) AS DATE) AS invoice_month,
       CASE WHEN period > 30000000 THEN 'annual' ELSE 'monthly' END AS period_type,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(count(DISTINCT user_id) AS BIGINT) AS paying_users,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS gross_amount_usd,
       CAST(count(refund_amount) AS BIGINT) AS refunded_invoices,
       CAST(sum(refund_amount) AS BIGINT) AS refund_amount_total
FROM v GROUP BY 1, 2
"""

MONTHLY_RECURRING_REVENUE_SQL = """
WITH v AS ({valid_invoices_sql}),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month
  FROM (SELECT unnest(generate_series(min(invoice_dt), max(end_dt), INTERVAL 1 MONTH)) AS d
        FROM v)
  UNION
  SELECT CAST(date_trunc('month', d) AS DATE)
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(invoice_dt)) AS DATE),
                                      max(end_dt), INTERVAL 1 MONTH)) AS d FROM v)
)
SELECT m.month, CAST(count(*) AS BIGINT) AS active_terms,
       CAST(count(DISTINCT v.user_id) AS BIGINT) AS active_users,
       sum(CASE WHEN v.period > 30000000 THEN CAST(v.amount_usd AS DOUBLE) / 12
                ELSE CAST(v.amount_usd AS DOUBLE) END) AS mrr_usd
FROM months m JOIN v ON v.invoice_dt <= m.month AND m.month < v.end_dt
WHERE v.refund_amount IS NULL
GROUP BY m.month
"""

ACTIVE_PAID_USERS_DAILY_SQL = """
WITH v AS ({valid_invoices_sql}),
days AS (SELECT CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY)) AS DATE)
           AS day)
SELECT days.day,
       CAST(count(DISTINCT v.user_id) AS BIGINT) AS active_users
FROM days LEFT JOIN v
  ON v.refund_amount IS NULL AND v.invoice_dt <= days.day AND days.day < v.end_dt
GROUP BY days.day
"""

FIRST_TERM_RETENTION_BY_COHORT_SQL = """
WITH m AS ({renewal_matches_sql}),
f AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY expiring_invoice_at, expiring_user_invoice_id) AS rk
  FROM m WHERE user_id IS NOT NULL
)
SELECT CAST(date_trunc('month', expiring_invoice_dt) AS DATE) AS cohort_month,
       period_type AS first_period_type, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE end_dt < {as_of}) AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE end_dt < {as_of} AND renewed = 1) AS BIGINT) AS renewed,
       CAST(count(*) FILTER (WHERE end_dt < {as_of} AND renewed = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE end_dt < {as_of}), 0) AS retention_rate
FROM f WHERE rk = 1
GROUP BY 1, 2
"""

LAPSED_TERM_RETURN_GAP_SQL = """
WITH f AS ({renewal_facts_sql}),
v AS ({valid_invoices_sql}),
l AS (SELECT * FROM f WHERE renewed = 0 AND end_dt < {as_of}),
n AS (
  SELECT l.expiring_user_invoice_id, v.user_invoice_id, v.invoice_dt,
         row_number() OVER (PARTITION BY l.expiring_user_invoice_id
                            ORDER BY v.invoice_ts, v.user_invoice_id) AS rk
  FROM l JOIN v ON v.user_id = l.user_id AND v.invoice_dt > l.end_dt
)
SELECT l.expiring_user_invoice_id, l.user_id, l.period_type, l.end_dt,
       n.user_invoice_id AS next_invoice_id, n.invoice_dt AS next_invoice_dt,
       CAST(n.invoice_dt - l.end_dt AS INTEGER) AS gap_days
FROM l LEFT JOIN n ON n.expiring_user_invoice_id = l.expiring_user_invoice_id AND n.rk = 1
"""

RENEWAL_COHORT_SURVIVAL_SQL = """
WITH v AS ({valid_invoices_sql}),
t AS (SELECT * FROM v WHERE refund_amount IS NULL AND user_id IS NOT NULL
                          AND end_dt > invoice_dt),
f AS (
  SELECT user_id, invoice_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY invoice_ts, user_invoice_id) AS rk
    FROM t) WHERE rk = 1
),
p AS (
  SELECT f.user_id, CAST(date_trunc('month', f.invoice_dt) AS DATE) AS cohort_month,
         CAST(r.k AS INTEGER) AS months_after,
         CAST(f.invoice_dt + to_months(CAST(r.k AS INTEGER)) AS DATE) AS day
  FROM f, range(1, 25) AS r(k)
)
SELECT cohort_month, months_after, CAST(count(*) AS BIGINT) AS eligible_users,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM t WHERE t.user_id = p.user_id AND t.invoice_dt <= p.day
           AND p.day < t.end_dt)) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM t WHERE t.user_id = p.user_id AND t.invoice_dt <= p.day
           AND p.day < t.end_dt)) AS DOUBLE) / count(*) AS survival_rate
FROM p WHERE day <= {as_of}
GROUP BY cohort_month, months_after
"""
