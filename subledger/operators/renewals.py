"""Renewal matching, renewal facts and the monthly renewal report.

A billing term *renews* when the same user pays an invoice dated on the
calendar day the term ends. From the invoice extract these operators build
one fact row per term and summarise, per month and period type, how many
users were due, how many renewed and what is coming due next.

Every operator takes the evaluation date ``as_of`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions import (
    ANNUAL_PERIOD_THRESHOLD,
    MONEY_TOTAL,
    add_months,
    as_date,
    calendar_date,
    cents_to_usd,
    date_lit,
    first_of_month,
    first_per_group,
    month_start,
    period_type,
    ratio,
)

VALID_INVOICE_COLUMNS = (
    "user_invoice_id", "user_id", "stripe_subscription_id", "invoice_ts", "invoice_dt",
    "adjusted_end_ts", "end_dt", "period", "refund_amount", "amount_usd",
)

RENEWAL_MATCH_COLUMNS = (
    "user_id", "stripe_subscription_id", "expiring_user_invoice_id",
    "expiring_invoice_at", "expiring_invoice_dt", "end_dt", "end_month", "period_type",
    "expiring_value", "refund_amount", "renewal_user_invoice_id", "renewal_value",
    "renewed_at", "renewed_date", "renewed", "is_historical_end_dt", "is_upcoming_end_dt",
)

RENEWAL_FACT_COLUMNS = (
    "expiring_user_invoice_id", "stripe_subscription_id", "renewal_user_invoice_id",
    "user_id", "period_type", "expiring_value", "refund_amount", "renewal_value",
    "renewed", "dt", "end_dt", "expiring_invoice_at", "expiring_invoice_dt", "renewed_at",
    "renewed_date", "end_month", "is_historical_end_dt", "is_upcoming_end_dt",
)

RENEWAL_REPORT_COLUMNS = (
    "dt", "period_type", "upcoming_payments", "successful_payments", "opportunity_value",
    "unsuccessful_payments", "paid_amount", "upcoming_expected_amount", "renewal_rate",
)


def _is_valid() -> Column:
    return (F.col("stripe_subscription_id").isNotNull() & F.col("timestamp").isNotNull()
            & F.col("adjusted_end_timestamp").isNotNull())


def valid_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices that can be placed on a timeline, with their dates and dollars.

    Keeps rows with a subscription id, a start and an end; derives calendar
    dates of both (no zone shift) and ``amount_usd`` = cents / 100 exactly,
    with no currency conversion. Refunds keep their own unit.
    """
    return invoices.filter(_is_valid()).select(
        "user_invoice_id", "user_id", "stripe_subscription_id",
        F.col("timestamp").alias("invoice_ts"),
        calendar_date("timestamp").alias("invoice_dt"),
        F.col("adjusted_end_timestamp").alias("adjusted_end_ts"),
        calendar_date("adjusted_end_timestamp").alias("end_dt"),
        "period", "refund_amount",
        cents_to_usd("amount").alias("amount_usd"),
    )


def invalid_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices that validation drops, each with the reasons it failed.

    All input columns stay unchanged; ``missing_subscription``,
    ``missing_start`` and ``missing_end`` flag the absent values. Together with
    :func:`valid_invoices` this covers every input row exactly once.
    """
    return invoices.filter(~_is_valid()).select(
        "*",
        F.col("stripe_subscription_id").isNull().alias("missing_subscription"),
        F.col("timestamp").isNull().alias("missing_start"),
        F.col("adjusted_end_timestamp").isNull().alias("missing_end"),
    )


def renewal_candidates(valid: DataFrame) -> DataFrame:
    """The winning renewal invoice per user and calendar day.

    A renewal for a term ending on day D is the user's earliest invoice dated
    D (ties to the lowest invoice id), whatever its subscription, refund or
    position relative to the evaluation date. Reducing candidates to one per
    (user, day) before the join keeps the join many-to-one, so several
    invoices on one day cannot multiply rows.
    """
    cands = valid.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("invoice_dt").alias("renewed_date"),
        F.col("invoice_ts").alias("renewed_at"),
        F.col("user_invoice_id").alias("renewal_user_invoice_id"),
        F.col("amount_usd").alias("renewal_value"),
    )
    return first_per_group(
        cands, ["user_id", "renewed_date"], ["renewed_at", "renewal_user_invoice_id"],
        ["renewed_at", "renewal_user_invoice_id", "renewal_value"],
    )


def renewal_matches(valid: DataFrame, as_of,
                    annual_threshold: int = ANNUAL_PERIOD_THRESHOLD) -> DataFrame:
    """Pair every valid invoice with the invoice that renewed it, if any.

    One row per valid invoice. The renewal is the user's earliest invoice
    dated on the term's end date (see :func:`renewal_candidates`); a term that
    starts and ends on one day can renew itself and one invoice may renew
    several terms. A NULL user never matches. Adds the period type, the end
    month and whether the term ends before ``as_of``.
    """
    return match_terms_to_winners(valid, renewal_candidates(valid), as_of, annual_threshold)


def match_terms_to_winners(terms: DataFrame, winners: DataFrame, as_of,
                           annual_threshold: int = ANNUAL_PERIOD_THRESHOLD) -> DataFrame:
    """Join valid invoices (terms) to the winning renewal of their end day.

    ``winners`` holds one row per (user_id, renewed_date) with
    ``renewed_at``, ``renewal_user_invoice_id`` and ``renewal_value``. The
    join is many-to-one on (user, day); the winners side arrives already
    partitioned by that key when it comes from :func:`renewal_candidates`.
    """
    t = as_date(as_of)
    og = terms.select(
        "user_id", "stripe_subscription_id",
        F.col("user_invoice_id").alias("expiring_user_invoice_id"),
        F.col("invoice_ts").alias("expiring_invoice_at"),
        F.col("invoice_dt").alias("expiring_invoice_dt"),
        "end_dt", "period", "refund_amount",
        F.col("amount_usd").alias("expiring_value"),
    )
    rn = winners.select(
        F.col("user_id").alias("renewal_user_id"), "renewed_date", "renewed_at",
        "renewal_user_invoice_id", "renewal_value")
    joined = og.join(
        rn, (F.col("user_id") == F.col("renewal_user_id"))
        & (F.col("end_dt") == F.col("renewed_date")), "left",
    )
    historical = F.when(F.col("end_dt") < date_lit(t), 1).otherwise(0).cast("int")
    return joined.select(
        "user_id", "stripe_subscription_id", "expiring_user_invoice_id",
        "expiring_invoice_at", "expiring_invoice_dt", "end_dt",
        month_start("end_dt").alias("end_month"),
        period_type("period", annual_threshold).alias("period_type"),
        "expiring_value", "refund_amount", "renewal_user_invoice_id", "renewal_value",
        "renewed_at", "renewed_date",
        F.when(F.col("renewal_user_invoice_id").isNotNull(), 1).otherwise(0)
         .cast("int").alias("renewed"),
        historical.alias("is_historical_end_dt"),
        (F.lit(1) - historical).cast("int").alias("is_upcoming_end_dt"),
    )


def renewal_facts(matches: DataFrame, as_of) -> DataFrame:
    """Every expired term plus every unexpired term that was not refunded.

    A refunded term (any non-NULL refund, 0 included) ending on or after
    ``as_of`` is dropped. ``dt`` is the first day of the end month.
    """
    t = as_date(as_of)
    keep = (F.col("end_dt") < date_lit(t)) | F.col("refund_amount").isNull()
    return matches.filter(keep).withColumn("dt", F.col("end_month")).select(
        *RENEWAL_FACT_COLUMNS)


def upcoming_terms(valid: DataFrame, as_of, horizon_months: int) -> DataFrame:
    """Unrefunded terms that end within ``horizon_months`` from ``as_of`` on.

    These are the upcoming rows of :func:`renewal_facts`, without the columns
    that need matching.
    """
    t = as_date(as_of)
    due = ((F.col("end_dt") >= date_lit(t)) & (F.col("end_dt") < date_lit(add_months(t, horizon_months)))
           & F.col("refund_amount").isNull())
    return valid.filter(due).select(
        F.col("user_invoice_id").alias("expiring_user_invoice_id"), "user_id",
        period_type("period").alias("period_type"), "end_dt", F.col("amount_usd").alias("expiring_value"))


def invoices_for_window(invoices: DataFrame, start, stop) -> DataFrame:
    """Raw invoices that can matter for terms ending in [start, stop).

    Keeps invoices ending in the window (the terms) or dated in it (their
    renewal candidates). The bounds compare the raw zone-less timestamps with
    midnight of each date, which is exact for calendar dates and lets the
    Parquet reader skip row groups outside the window.
    """
    lo = F.lit(as_date(start)).cast("timestamp_ntz")
    hi = F.lit(as_date(stop)).cast("timestamp_ntz")
    end, begin = F.col("adjusted_end_timestamp"), F.col("timestamp")
    return invoices.filter(((end >= lo) & (end < hi)) | ((begin >= lo) & (begin < hi)))


def report_invoices(invoices: DataFrame, as_of, lookback_months: int = 6,
                    horizon_months: int = 12) -> DataFrame:
    """Invoices a renewal report at ``as_of`` reads (see :func:`invoices_for_window`)."""
    _, hist_from, up_to = _report_window(as_of, lookback_months, horizon_months)
    return invoices_for_window(invoices, hist_from, up_to)


def renewal_facts_from_invoices(invoices: DataFrame, as_of) -> DataFrame:
    """Raw invoices to renewal facts in one plan."""
    return renewal_facts(renewal_matches(valid_invoices(invoices), as_of), as_of)


def latest_renewal(facts: DataFrame) -> DataFrame:
    """Each user's fact row with the latest end date (ties: lowest invoice id).

    Rows with a NULL user form one group.
    """
    rest = [c for c in RENEWAL_FACT_COLUMNS if c != "user_id"]
    out = first_per_group(
        facts, ["user_id"],
        [-F.unix_date("end_dt"), "expiring_user_invoice_id"], rest)
    return out.select(*RENEWAL_FACT_COLUMNS)


def _report_window(as_of, lookback_months: int | None, horizon_months: int):
    """(as_of, first day of history, end of the upcoming window, exclusive)."""
    t = as_date(as_of)
    hist_from = t if lookback_months is None else add_months(first_of_month(t), -lookback_months)
    return t, hist_from, add_months(t, horizon_months)


def _halves(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Both halves of the report from flagged fact rows.

    ``rows`` carries ``dt``, ``period_type``, ``user_id``, the flags ``h``
    (in the history window) and ``u`` (in the upcoming window) and the money
    columns. The rows are first aggregated per (keys, month, type, user):
    that turns the distinct user counts into plain counts and keeps a hot
    user's rows in one small partial aggregate per task. A half with no row
    for a (month, type) leaves its columns NULL.
    """
    per_user = rows.groupBy(*keys, "dt", "period_type", "user_id").agg(
        F.count(F.when(F.col("h"), 1)).alias("hist_rows"),
        F.max(F.when(F.col("h") & (F.col("renewed") == 1), 1).otherwise(0)).alias("hist_renewed"),
        F.sum(F.when(F.col("h") & (F.col("renewed") == 1), F.col("renewal_value"))).alias("paid"),
        F.count(F.when(F.col("u"), 1)).alias("up_rows"),
        F.sum(F.when(F.col("u"), F.col("expiring_value"))).alias("expected"),
    )
    has_user = F.col("user_id").isNotNull()
    agg = per_user.groupBy(*keys, "dt", "period_type").agg(
        F.sum("hist_rows").alias("hist_rows"),
        F.count(F.when((F.col("hist_rows") > 0) & has_user, 1)).alias("opportunity"),
        F.count(F.when((F.col("hist_renewed") == 1) & has_user, 1)).alias("successful"),
        F.sum("paid").alias("paid"),
        F.sum("up_rows").alias("up_rows"),
        F.count(F.when((F.col("up_rows") > 0) & has_user, 1)).alias("upcoming"),
        F.sum("expected").alias("expected"),
    )
    hist = F.col("hist_rows") > 0
    up = F.col("up_rows") > 0
    null_long = F.lit(None).cast("bigint")
    return agg.select(
        *keys, "dt", "period_type",
        F.when(up, F.col("upcoming")).otherwise(null_long).alias("upcoming_payments"),
        F.when(hist, F.col("successful")).otherwise(null_long).alias("successful_payments"),
        F.when(hist, F.col("opportunity")).otherwise(null_long).alias("opportunity_value"),
        F.when(hist, F.col("opportunity") - F.col("successful")).otherwise(null_long)
         .alias("unsuccessful_payments"),
        F.col("paid").cast(MONEY_TOTAL).alias("paid_amount"),
        F.col("expected").cast(MONEY_TOTAL).alias("upcoming_expected_amount"),
    )


def _flagged(facts: DataFrame, t: Column, hist_from: Column, up_to: Column) -> DataFrame:
    """Fact rows in either report window, flagged by window.

    History: ``hist_from <= end_dt < t``, refunds included. Upcoming:
    ``t <= end_dt < up_to`` and unrefunded. The windows are disjoint, so one
    pass over the facts feeds both halves.
    """
    in_hist = (F.col("end_dt") >= hist_from) & (F.col("end_dt") < t)
    in_up = (F.col("end_dt") >= t) & (F.col("end_dt") < up_to) & F.col("refund_amount").isNull()
    return (facts.withColumn("h", in_hist).withColumn("u", in_up)
            .filter(F.col("h") | F.col("u")))


def _report_halves(facts: DataFrame, as_of, lookback_months: int | None,
                   horizon_months: int) -> DataFrame:
    t, hist_from, up_to = _report_window(as_of, lookback_months, horizon_months)
    pruned = facts.filter((F.col("end_dt") >= F.lit(hist_from)) & (F.col("end_dt") < F.lit(up_to)))
    return _halves(_flagged(pruned, F.lit(t), F.lit(hist_from), F.lit(up_to)))


def renewal_history(facts: DataFrame, as_of, lookback_months: int = 6) -> DataFrame:
    """Recent renewal outcomes per end month and period type.

    Users due (``opportunity_value``), users with any renewal
    (``successful_payments``), their difference, and dollars paid by the
    renewing invoices (counted once per expiring term; NULL when none renewed).
    Refunded terms count.
    """
    halves = _report_halves(facts, as_of, lookback_months, 0)
    return halves.filter(F.col("opportunity_value").isNotNull()).select(
        "dt", "period_type", "paid_amount", "opportunity_value", "successful_payments",
        "unsuccessful_payments")


def upcoming_renewals(facts: DataFrame, as_of, horizon_months: int = 12) -> DataFrame:
    """Unrefunded terms coming due in the next ``horizon_months``, per month and type."""
    halves = _report_halves(facts, as_of, None, horizon_months)
    return halves.filter(F.col("upcoming_payments").isNotNull()).select(
        "dt", "period_type", "upcoming_payments", "upcoming_expected_amount")


def _with_rate(df: DataFrame, as_of) -> DataFrame:
    current = (F.trunc(as_of, "month") if isinstance(as_of, Column)
               else F.lit(first_of_month(as_date(as_of))))
    denominator = F.when(
        F.col("dt") == current, F.col("opportunity_value") + F.col("upcoming_payments")
    ).otherwise(F.col("opportunity_value"))
    return df.withColumn("renewal_rate", ratio("successful_payments", denominator))


def renewal_report(facts: DataFrame, as_of, lookback_months: int = 6,
                   horizon_months: int = 12) -> DataFrame:
    """Monthly renewal report: recent outcomes, upcoming book and renewal rate.

    One row per (month, period type) present in either half; a half with no
    row leaves its columns NULL, never 0. ``renewal_rate`` divides successful
    users by users due; in ``as_of``'s own month the upcoming users join the
    denominator, so the rate is NULL there unless both halves are present.
    Ordered by month, then period type.
    """
    halves = _report_halves(facts, as_of, lookback_months, horizon_months)
    return _with_rate(halves, as_of).select(*RENEWAL_REPORT_COLUMNS).orderBy(
        "dt", "period_type")


def renewal_report_by(facts: DataFrame, as_of, keys: tuple[str, ...],
                      lookback_months: int = 6, horizon_months: int = 12) -> DataFrame:
    """The renewal report split by extra grouping columns carried on the facts.

    Same halves, NULL rules and rate as :func:`renewal_report`, computed per
    value of ``keys`` (for example ``publication_id``) in the same single pass.
    """
    t, hist_from, up_to = _report_window(as_of, lookback_months, horizon_months)
    pruned = facts.filter((F.col("end_dt") >= F.lit(hist_from)) & (F.col("end_dt") < F.lit(up_to)))
    halves = _halves(_flagged(pruned, F.lit(t), F.lit(hist_from), F.lit(up_to)), tuple(keys))
    return _with_rate(halves, as_of).select(*keys, *RENEWAL_REPORT_COLUMNS).orderBy(
        *keys, "dt", "period_type")


def approx_renewal_report(facts: DataFrame, as_of, lookback_months: int = 6,
                          horizon_months: int = 12, rsd: float = 0.01) -> DataFrame:
    """The renewal report with HyperLogLog user counts for very large volumes.

    Skips the per-user pre-aggregation: each (month, type) group keeps one
    HyperLogLog++ sketch per count, merged map-side, so the shuffle carries
    sketches instead of user ids. Dollar sums stay exact.
    """
    t, hist_from, up_to = _report_window(as_of, lookback_months, horizon_months)
    in_hist = (F.col("end_dt") >= F.lit(hist_from)) & (F.col("end_dt") < F.lit(t))
    in_up = ((F.col("end_dt") >= F.lit(t)) & (F.col("end_dt") < F.lit(up_to))
             & F.col("refund_amount").isNull())
    rows = facts.filter(in_hist | in_up).select(
        "dt", "period_type", "user_id", in_hist.alias("h"), in_up.alias("u"),
        "renewed", "renewal_value", "expiring_value")
    agg = rows.groupBy("dt", "period_type").agg(
        F.count(F.when(F.col("h"), 1)).alias("hist_rows"),
        F.approx_count_distinct(F.when(F.col("h"), F.col("user_id")), rsd).alias("opportunity"),
        F.approx_count_distinct(F.when(F.col("h") & (F.col("renewed") == 1), F.col("user_id")),
                                rsd).alias("successful"),
        F.sum(F.when(F.col("h") & (F.col("renewed") == 1), F.col("renewal_value"))).alias("paid"),
        F.count(F.when(F.col("u"), 1)).alias("up_rows"),
        F.approx_count_distinct(F.when(F.col("u"), F.col("user_id")), rsd).alias("upcoming"),
        F.sum(F.when(F.col("u"), F.col("expiring_value"))).alias("expected"),
    )
    hist = F.col("hist_rows") > 0
    up = F.col("up_rows") > 0
    null_long = F.lit(None).cast("bigint")
    # A sketch can overshoot; successes never exceed the users due.
    successful = F.least(F.col("successful"), F.col("opportunity"))
    halves = agg.select(
        "dt", "period_type",
        F.when(up, F.col("upcoming")).otherwise(null_long).alias("upcoming_payments"),
        F.when(hist, successful).otherwise(null_long).alias("successful_payments"),
        F.when(hist, F.col("opportunity")).otherwise(null_long).alias("opportunity_value"),
        F.when(hist, F.col("opportunity") - successful).otherwise(null_long)
         .alias("unsuccessful_payments"),
        F.col("paid").cast(MONEY_TOTAL).alias("paid_amount"),
        F.col("expected").cast(MONEY_TOTAL).alias("upcoming_expected_amount"),
    )
    return _with_rate(halves, as_of).select(*RENEWAL_REPORT_COLUMNS).orderBy(
        "dt", "period_type")


def renewal_report_series(valid: DataFrame, first_month, last_month,
                          lookback_months: int = 6, horizon_months: int = 12) -> DataFrame:
    """The renewal report as it read at the end of each month of a range.

    Evaluation dates are the last days of the months from ``first_month`` to
    ``last_month``. Matching does not depend on the date, so it runs once;
    each term is then fanned out only to the evaluation dates whose windows
    can hold it (at most ``lookback_months + horizon_months + 1`` of them),
    and all reports are aggregated together in one job. The fact filter
    (expired, or unrefunded) is implied by the two windows.
    """
    lo = first_of_month(as_date(first_month))
    hi = first_of_month(as_date(last_month))
    matches = renewal_matches(valid, lo)
    start = F.greatest(F.add_months(F.col("end_month"), -horizon_months), F.lit(lo))
    stop = F.least(F.add_months(F.col("end_month"), lookback_months), F.lit(hi))
    months = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))
    fanned = (matches.withColumn("eval_month", F.explode(months))
              .withColumn("as_of", F.last_day("eval_month"))
              .withColumn("dt", F.col("end_month")))
    t = F.col("as_of")
    rows = _flagged(fanned, t, F.add_months(F.col("eval_month"), -lookback_months),
                    F.add_months(t, horizon_months))
    halves = _halves(rows, ("as_of",))
    return _with_rate(halves, F.col("as_of")).select("as_of", *RENEWAL_REPORT_COLUMNS)


def expected_upcoming_revenue(facts: DataFrame, as_of, lookback_months: int = 6,
                              horizon_months: int = 12) -> DataFrame:
    """Upcoming dollars per month weighted by the recent renewal rate of the type.

    The trailing rate of a period type is the sum of its monthly successful
    users over the sum of its monthly users due in the history window. Both
    halves come from one pass over the facts.
    """
    halves = _report_halves(facts, as_of, lookback_months, horizon_months)
    rates = halves.filter(F.col("opportunity_value").isNotNull()).groupBy("period_type").agg(
        ratio(F.sum("successful_payments"), F.sum("opportunity_value"))
        .alias("trailing_renewal_rate"))
    upcoming = halves.filter(F.col("upcoming_payments").isNotNull())
    return upcoming.join(rates, "period_type", "left").select(
        "dt", "period_type", "upcoming_expected_amount", "trailing_renewal_rate",
        (F.col("upcoming_expected_amount").cast("double") * F.col("trailing_renewal_rate"))
        .alias("expected_renewal_amount"),
    )


def renewal_revenue_retention(facts: DataFrame, as_of, lookback_months: int = 6) -> DataFrame:
    """Dollars due and dollars renewed per end month and period type.

    Over the history window of the renewal report (refunds included): terms
    due and renewed, the expiring dollars of all terms and of the renewed
    ones, and what the renewing invoices paid. ``dollar_retention`` is
    renewing dollars over expiring dollars; ``price_change`` compares the
    renewing dollars with what the same renewed terms cost, so a discount
    ending shows as a positive change. Plain sums per group: no distinct
    counts, so the aggregation is fully partial.
    """
    t, hist_from, _ = _report_window(as_of, lookback_months, 0)
    rows = facts.filter((F.col("end_dt") >= F.lit(hist_from)) & (F.col("end_dt") < F.lit(t)))
    renewed = F.col("renewed") == 1
    out = rows.groupBy("dt", "period_type").agg(
        F.count(F.lit(1)).alias("terms_due"),
        F.count(F.when(renewed, 1)).alias("terms_renewed"),
        F.sum("expiring_value").cast(MONEY_TOTAL).alias("expiring_amount"),
        F.sum(F.when(renewed, F.col("expiring_value"))).cast(MONEY_TOTAL)
         .alias("renewed_expiring_amount"),
        F.sum(F.when(renewed, F.col("renewal_value"))).cast(MONEY_TOTAL)
         .alias("renewal_amount"))
    return out.select(
        "*", ratio("renewal_amount", "expiring_amount").alias("dollar_retention"),
        (ratio("renewal_amount", "renewed_expiring_amount") - F.lit(1.0)).alias("price_change"))


def renewal_matches_with_grace(valid: DataFrame, grace_days: int = 3) -> DataFrame:
    """Renewal matching that also accepts payments up to ``grace_days`` late.

    Candidates are the user's invoices dated from the term's end date to
    ``grace_days`` after it; the earliest wins (ties to the lowest id).
    Candidates are first reduced to one per (user, day), then each term looks
    up the ``grace_days + 1`` days of its window with equi-joins on
    (user, day), so no range join or per-user pairing is needed.
    """
    rn = renewal_candidates(valid).withColumnRenamed("user_id", "renewal_user_id")
    og = valid.select(
        F.col("user_invoice_id").alias("expiring_user_invoice_id"), "user_id", "end_dt",
        period_type("period").alias("period_type"))
    probes = og.select(
        "expiring_user_invoice_id", "user_id", "end_dt",
        F.explode(F.sequence(F.lit(0), F.lit(int(grace_days)))).alias("lag"),
    ).withColumn("probe_dt", F.date_add("end_dt", F.col("lag")))
    hits = probes.join(
        rn, (F.col("user_id") == F.col("renewal_user_id"))
        & (F.col("probe_dt") == F.col("renewed_date")), "inner",
    ).select("expiring_user_invoice_id", "renewed_at", "renewal_user_invoice_id",
             "renewed_date")
    best = first_per_group(
        hits, ["expiring_user_invoice_id"], ["renewed_at", "renewal_user_invoice_id"],
        ["renewal_user_invoice_id", "renewed_date"])
    out = og.join(best, "expiring_user_invoice_id", "left")
    return out.select(
        "expiring_user_invoice_id", "user_id", "end_dt", "period_type",
        "renewal_user_invoice_id", "renewed_date",
        F.datediff("renewed_date", "end_dt").alias("days_late"),
        F.when(F.col("renewal_user_invoice_id").isNotNull(), 1).otherwise(0)
         .cast("int").alias("renewed"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the renewal queries return at
# the default windows (6 months back, 12 months ahead). Placeholders in
# braces are filled with SQL literals; the tests run these over the same
# extracts and compare with the Spark results.
# ---------------------------------------------------------------------------

VALID_INVOICES_SQL = """
SELECT user_invoice_id, user_id, stripe_subscription_id,
       "timestamp" AS invoice_ts, CAST("timestamp" AS DATE) AS invoice_dt,
       adjusted_end_timestamp AS adjusted_end_ts,
       CAST(adjusted_end_timestamp AS DATE) AS end_dt,
       period, refund_amount,
       CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount_usd
FROM user_invoices
WHERE stripe_subscription_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND adjusted_end_timestamp IS NOT NULL
"""

INVALID_INVOICE_QUARANTINE_SQL = """
SELECT *, stripe_subscription_id IS NULL AS missing_subscription,
       "timestamp" IS NULL AS missing_start,
       adjusted_end_timestamp IS NULL AS missing_end
FROM user_invoices
WHERE stripe_subscription_id IS NULL OR "timestamp" IS NULL
   OR adjusted_end_timestamp IS NULL
"""

RENEWAL_MATCHES_SQL = """
WITH v AS (""" + VALID_INVOICES_SQL + """),
cand AS (
  SELECT user_id, invoice_dt, user_invoice_id, invoice_ts, amount_usd,
         row_number() OVER (PARTITION BY user_id, invoice_dt
                            ORDER BY invoice_ts, user_invoice_id) AS rk
  FROM v WHERE user_id IS NOT NULL
)
SELECT og.user_id, og.stripe_subscription_id,
       og.user_invoice_id AS expiring_user_invoice_id,
       og.invoice_ts AS expiring_invoice_at, og.invoice_dt AS expiring_invoice_dt,
       og.end_dt, CAST(date_trunc('month', og.end_dt) AS DATE) AS end_month,
       CASE WHEN og.period > 30000000 THEN 'annual' ELSE 'monthly' END AS period_type,
       og.amount_usd AS expiring_value, og.refund_amount,
       c.user_invoice_id AS renewal_user_invoice_id, c.amount_usd AS renewal_value,
       c.invoice_ts AS renewed_at, c.invoice_dt AS renewed_date,
       CAST(CASE WHEN c.user_invoice_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS renewed,
       CAST(CASE WHEN og.end_dt < {as_of} THEN 1 ELSE 0 END AS INTEGER) AS is_historical_end_dt,
       CAST(CASE WHEN og.end_dt >= {as_of} THEN 1 ELSE 0 END AS INTEGER) AS is_upcoming_end_dt
FROM v og
LEFT JOIN cand c ON c.rk = 1 AND c.user_id = og.user_id AND c.invoice_dt = og.end_dt
"""

RENEWAL_FACTS_SQL = """
WITH m AS (""" + RENEWAL_MATCHES_SQL + """)
SELECT expiring_user_invoice_id, stripe_subscription_id, renewal_user_invoice_id,
       user_id, period_type, expiring_value, refund_amount, renewal_value, renewed,
       end_month AS dt, end_dt, expiring_invoice_at, expiring_invoice_dt, renewed_at,
       renewed_date, end_month, is_historical_end_dt, is_upcoming_end_dt
FROM m
WHERE end_dt < {as_of} OR refund_amount IS NULL
"""

LATEST_RENEWAL_SQL = """
WITH f AS (""" + RENEWAL_FACTS_SQL + """)
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY end_dt DESC, expiring_user_invoice_id) AS rk
  FROM f) WHERE rk = 1
"""

RENEWAL_HISTORY_SQL = """
WITH f AS (""" + RENEWAL_FACTS_SQL + """)
SELECT dt, period_type,
       CAST(sum(CASE WHEN renewed = 1 THEN renewal_value END) AS DECIMAL(28,2)) AS paid_amount,
       CAST(count(DISTINCT user_id) AS BIGINT) AS opportunity_value,
       CAST(count(DISTINCT CASE WHEN renewed = 1 THEN user_id END) AS BIGINT)
         AS successful_payments,
       CAST(count(DISTINCT user_id)
            - count(DISTINCT CASE WHEN renewed = 1 THEN user_id END) AS BIGINT)
         AS unsuccessful_payments
FROM f
WHERE end_dt >= CAST(date_trunc('month', {as_of}) - INTERVAL 6 MONTH AS DATE)
  AND end_dt < {as_of}
GROUP BY dt, period_type
"""

UPCOMING_RENEWALS_SQL = """
WITH f AS (""" + RENEWAL_FACTS_SQL + """)
SELECT dt, period_type,
       CAST(count(DISTINCT user_id) AS BIGINT) AS upcoming_payments,
       CAST(sum(expiring_value) AS DECIMAL(28,2)) AS upcoming_expected_amount
FROM f
WHERE end_dt >= {as_of} AND end_dt < CAST({as_of} + INTERVAL 12 MONTH AS DATE)
  AND refund_amount IS NULL
GROUP BY dt, period_type
"""

RENEWAL_REPORT_SQL = """
WITH h AS (""" + RENEWAL_HISTORY_SQL + """),
u AS (""" + UPCOMING_RENEWALS_SQL + """),
both_halves AS (
  SELECT dt, period_type, CAST(NULL AS BIGINT) AS upcoming_payments, successful_payments,
         opportunity_value, unsuccessful_payments, paid_amount,
         CAST(NULL AS DECIMAL(28,2)) AS upcoming_expected_amount
  FROM h
  UNION ALL
  SELECT dt, period_type, upcoming_payments, NULL, NULL, NULL, NULL,
         upcoming_expected_amount
  FROM u
)
SELECT dt, period_type,
       CAST(sum(upcoming_payments) AS BIGINT) AS upcoming_payments,
       CAST(sum(successful_payments) AS BIGINT) AS successful_payments,
       CAST(sum(opportunity_value) AS BIGINT) AS opportunity_value,
       CAST(sum(unsuccessful_payments) AS BIGINT) AS unsuccessful_payments,
       CAST(sum(paid_amount) AS DECIMAL(28,2)) AS paid_amount,
       CAST(sum(upcoming_expected_amount) AS DECIMAL(28,2)) AS upcoming_expected_amount,
       CASE WHEN dt = CAST(date_trunc('month', {as_of}) AS DATE)
            THEN CAST(sum(successful_payments) AS DOUBLE)
                 / nullif(sum(opportunity_value) + sum(upcoming_payments), 0)
            ELSE CAST(sum(successful_payments) AS DOUBLE) / nullif(sum(opportunity_value), 0)
       END AS renewal_rate
FROM both_halves
GROUP BY dt, period_type
ORDER BY dt, period_type
"""

EXPECTED_UPCOMING_REVENUE_SQL = """
WITH h AS (""" + RENEWAL_HISTORY_SQL + """),
u AS (""" + UPCOMING_RENEWALS_SQL + """),
r AS (
  SELECT period_type,
         CAST(sum(successful_payments) AS DOUBLE) / nullif(sum(opportunity_value), 0)
           AS trailing_renewal_rate
  FROM h GROUP BY period_type
)
SELECT u.dt, u.period_type, u.upcoming_expected_amount, r.trailing_renewal_rate,
       CAST(u.upcoming_expected_amount AS DOUBLE) * r.trailing_renewal_rate
         AS expected_renewal_amount
FROM u LEFT JOIN r ON r.period_type = u.period_type
"""

RENEWAL_MATCHES_WITH_GRACE_SQL = """
WITH v AS (""" + VALID_INVOICES_SQL + """),
hits AS (
  SELECT og.user_invoice_id AS expiring_user_invoice_id, c.user_invoice_id, c.invoice_dt,
         row_number() OVER (PARTITION BY og.user_invoice_id
                            ORDER BY c.invoice_ts, c.user_invoice_id) AS rk
  FROM v og JOIN v c
    ON c.user_id = og.user_id AND c.invoice_dt >= og.end_dt
   AND c.invoice_dt <= og.end_dt + INTERVAL 3 DAY
)
SELECT og.user_invoice_id AS expiring_user_invoice_id, og.user_id, og.end_dt,
       CASE WHEN og.period > 30000000 THEN 'annual' ELSE 'monthly' END AS period_type,
       h.user_invoice_id AS renewal_user_invoice_id, h.invoice_dt AS renewed_date,
       CAST(h.invoice_dt - og.end_dt AS INTEGER) AS days_late,
       CAST(CASE WHEN h.user_invoice_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS renewed
FROM v og LEFT JOIN hits h ON h.expiring_user_invoice_id = og.user_invoice_id AND h.rk = 1
"""

RENEWAL_REPORT_AS_OF_SERIES_SQL = """
WITH m AS (""" + RENEWAL_MATCHES_SQL + """),
evals AS (
  SELECT CAST(d AS DATE) AS eval_month, CAST(last_day(d) AS DATE) AS as_of
  FROM (SELECT unnest(generate_series(CAST({first_month} AS TIMESTAMP),
                                      CAST({last_month} AS TIMESTAMP), INTERVAL 1 MONTH)) AS d)
),
h AS (
  SELECT e.as_of, m.end_month AS dt, m.period_type,
         CAST(NULL AS BIGINT) AS upcoming_payments,
         CAST(count(DISTINCT CASE WHEN m.renewed = 1 THEN m.user_id END) AS BIGINT)
           AS successful_payments,
         CAST(count(DISTINCT m.user_id) AS BIGINT) AS opportunity_value,
         CAST(count(DISTINCT m.user_id)
              - count(DISTINCT CASE WHEN m.renewed = 1 THEN m.user_id END) AS BIGINT)
           AS unsuccessful_payments,
         CAST(sum(CASE WHEN m.renewed = 1 THEN m.renewal_value END) AS DECIMAL(28,2))
           AS paid_amount,
         CAST(NULL AS DECIMAL(28,2)) AS upcoming_expected_amount
  FROM evals e JOIN m
    ON m.end_dt >= CAST(e.eval_month - INTERVAL 6 MONTH AS DATE) AND m.end_dt < e.as_of
  GROUP BY 1, 2, 3
),
u AS (
  SELECT e.as_of, m.end_month AS dt, m.period_type,
         CAST(count(DISTINCT m.user_id) AS BIGINT) AS upcoming_payments,
         NULL, NULL, NULL, NULL,
         CAST(sum(m.expiring_value) AS DECIMAL(28,2)) AS upcoming_expected_amount
  FROM evals e JOIN m
    ON m.end_dt >= e.as_of AND m.end_dt < CAST(e.as_of + INTERVAL 12 MONTH AS DATE)
   AND m.refund_amount IS NULL
  GROUP BY 1, 2, 3
),
b AS (SELECT * FROM h UNION ALL SELECT * FROM u)
SELECT as_of, dt, period_type,
       CAST(sum(upcoming_payments) AS BIGINT) AS upcoming_payments,
       CAST(sum(successful_payments) AS BIGINT) AS successful_payments,
       CAST(sum(opportunity_value) AS BIGINT) AS opportunity_value,
       CAST(sum(unsuccessful_payments) AS BIGINT) AS unsuccessful_payments,
       CAST(sum(paid_amount) AS DECIMAL(28,2)) AS paid_amount,
       CAST(sum(upcoming_expected_amount) AS DECIMAL(28,2)) AS upcoming_expected_amount,
       CASE WHEN dt = CAST(date_trunc('month', as_of) AS DATE)
            THEN CAST(sum(successful_payments) AS DOUBLE)
                 / nullif(sum(opportunity_value) + sum(upcoming_payments), 0)
            ELSE CAST(sum(successful_payments) AS DOUBLE) / nullif(sum(opportunity_value), 0)
       END AS renewal_rate
FROM b GROUP BY as_of, dt, period_type
"""

RENEWAL_REVENUE_RETENTION_SQL = """
WITH f AS (""" + RENEWAL_FACTS_SQL + """),
g AS (
  SELECT dt, period_type, CAST(count(*) AS BIGINT) AS terms_due,
         CAST(count(*) FILTER (WHERE renewed = 1) AS BIGINT) AS terms_renewed,
         CAST(sum(expiring_value) AS DECIMAL(28,2)) AS expiring_amount,
         CAST(sum(CASE WHEN renewed = 1 THEN expiring_value END) AS DECIMAL(28,2))
           AS renewed_expiring_amount,
         CAST(sum(CASE WHEN renewed = 1 THEN renewal_value END) AS DECIMAL(28,2))
           AS renewal_amount
  FROM f
  WHERE end_dt >= CAST(date_trunc('month', {as_of}) - INTERVAL 6 MONTH AS DATE)
    AND end_dt < {as_of}
  GROUP BY dt, period_type
)
SELECT *, CAST(renewal_amount AS DOUBLE) / nullif(CAST(expiring_amount AS DOUBLE), 0)
            AS dollar_retention,
       CAST(renewal_amount AS DOUBLE) / nullif(CAST(renewed_expiring_amount AS DOUBLE), 0) - 1
         AS price_change
FROM g
"""

# The report per publication: the renewal report's SQL with each fact row
# tagged with its invoice's publication and that column added to every
# grouping.
RENEWAL_REPORT_BY_PUBLICATION_SQL = (
    RENEWAL_REPORT_SQL
    .replace("WITH f AS (" + RENEWAL_FACTS_SQL + ")",
             "WITH f AS (SELECT rf.*, ui.publication_id FROM (" + RENEWAL_FACTS_SQL + ") rf "
             "LEFT JOIN user_invoices ui ON ui.user_invoice_id = rf.expiring_user_invoice_id)")
    .replace("SELECT dt, period_type,", "SELECT publication_id, dt, period_type,")
    .replace("GROUP BY dt, period_type", "GROUP BY publication_id, dt, period_type")
    .replace("ORDER BY dt, period_type", "ORDER BY publication_id, dt, period_type")
)
