"""Properties the queries must hold on the sf0.01 extracts."""

from __future__ import annotations

from datetime import datetime

import math

import pytest
from pyspark.sql import functions as F

from subledger.operators import renewals
from subledger.plans import queries as q
from subledger.sources import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _close(approx, exact, rel=0.05):
    if exact is None:
        return approx is None
    return abs(approx - exact) <= (1 if exact < 20 else rel * exact)


def test_approx_renewal_report_within_bounds(spark, sf001):
    exact = {(r.dt, r.period_type): r for r in q.renewal_report(spark, sf001).collect()}
    approx = {(r.dt, r.period_type): r for r in q.approx_renewal_report(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert a.paid_amount == e.paid_amount and \
            a.upcoming_expected_amount == e.upcoming_expected_amount
        for col in ("upcoming_payments", "successful_payments", "opportunity_value"):
            assert _close(getattr(a, col), getattr(e, col)), (key, col)
        if a.opportunity_value is not None:
            assert a.unsuccessful_payments == a.opportunity_value - a.successful_payments


def test_approx_redeemers_within_bounds(spark, sf001):
    exact = {r.coupon_id: r.n for r in q.coupon_redemptions(spark, sf001)
             .groupBy("coupon_id").agg(F.count("user_id").alias("n")).collect()}
    approx = {r.coupon_id: r.approx_redeemers
              for r in q.approx_redeemers_by_coupon(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(_close(approx[c], exact[c]) for c in exact)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    profiles = q.subscriber_profiles(spark, sf001).select("country", "engagement_score")
    groups = {}
    for r in profiles.collect():
        groups.setdefault(r.country, []).append(r.engagement_score)
    for r in q.approx_engagement_score_quantiles(spark, sf001).collect():
        scores = sorted(groups[r.country])
        n = len(scores)
        assert r.subscriptions == n
        for qq, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks, (r.country, qq)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r.country, qq)


REGISTERED = [
    q.renewal_report, q.renewal_facts, q.coupon_facts, q.upcoming_annual_by_price,
    q.promo_outcomes, q.subscriber_profiles, q.renewal_users, q.churn_history,
    q.daily_event_counts, q.churn_winbacks, q.lapsed_term_return_gap,
    q.renewal_report_as_of_series, q.monthly_recurring_revenue, q.active_paid_users_daily,
    q.coupon_cohort_summary, q.trial_coupon_conversion, q.unknown_coupon_redemptions,
    q.latest_profile_per_user, q.engagement_by_renewal_status, q.renewal_matches_with_grace,
]


@pytest.mark.parametrize("fn", REGISTERED, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_without_pairing_rows(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("fn", [q.subscriber_profiles, q.engagement_metrics, q.engagement_score,
                                q.valid_invoices, q.stage_subscription_events],
                         ids=lambda f: f.__name__)
def test_row_projections_do_not_shuffle(spark, sf001, fn):
    assert "Exchange" not in _plan(fn(spark, sf001))


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(q.coupon_redemptions(spark, sf001))
    assert "PushedFilters: [IsNotNull(event), IsNotNull(user_id), EqualTo(event,User Subscribed)" \
        in plan or "EqualTo(event,User Subscribed)" in plan
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_matching_does_not_depend_on_input_order(spark, sf001):
    invoices = Sources(spark, sf001).user_invoices
    scrambled = invoices.repartition(7, F.xxhash64("user_invoice_id")).sortWithinPartitions(
        F.rand(3))
    as_of = "2025-12-31"
    a = renewals.renewal_matches(renewals.valid_invoices(invoices), as_of)
    b = renewals.renewal_matches(renewals.valid_invoices(scrambled), as_of)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_counts_and_price_buckets_add_up(spark, sf001):
    report = q.renewal_report(spark, sf001).collect()
    for r in report:
        if r.opportunity_value is not None:
            assert r.successful_payments + r.unsuccessful_payments == r.opportunity_value
    annual = {r.dt: r.upcoming_expected_amount for r in q.upcoming_renewals(spark, sf001)
              .filter("period_type = 'annual'").collect()}
    buckets = {}
    for r in q.upcoming_annual_by_price(spark, sf001).collect():
        buckets[r.end_month] = buckets.get(r.end_month, 0) + r.upcoming_expected_amount
    assert buckets == annual


def test_only_unexpired_refunded_terms_leave_the_facts(spark):
    # Terms made up for the test: (id, end, refund), evaluated on 2025-06-15.
    terms = [(1, "2025-06-14", 500), (2, "2025-06-15", 500), (3, "2025-06-15", None),
             (4, "2025-07-01", 0), (5, "2025-07-01", None), (6, "2024-01-01", None)]
    invoices = spark.createDataFrame(
        [(i, i, datetime(2024, 1, 1), datetime.fromisoformat(end), refund) for i, end, refund in terms],
        "user_invoice_id long, user_id long, timestamp timestamp_ntz, "
        "adjusted_end_timestamp timestamp_ntz, refund_amount long").selectExpr(
        "*", "'sub_x' AS stripe_subscription_id", "31536000L AS period", "7500L AS amount")
    facts = renewals.renewal_facts_from_invoices(invoices, "2025-06-15")
    assert {r.expiring_user_invoice_id for r in facts.collect()} == {1, 3, 5, 6}


def test_catalog_sources_read_like_folders(spark, sf001):
    import os
    names = ("user_invoices", "subscription_events", "coupons")
    for n in names:
        spark.read.parquet(os.path.join(sf001, f"{n}.parquet")).createOrReplaceTempView(
            f"src_{n}")
    catalog = Sources(spark, tables={n: f"src_{n}" for n in names})
    folder = Sources(spark, sf001)
    as_of = "2025-12-31"
    a = renewals.renewal_report(
        renewals.renewal_facts_from_invoices(catalog.user_invoices, as_of), as_of)
    b = renewals.renewal_report(
        renewals.renewal_facts_from_invoices(folder.user_invoices, as_of), as_of)
    assert a.collect() == b.collect()


def test_compacted_snapshot_reads_like_the_epochs(spark, tmp_path):
    from subledger import streaming
    target = str(tmp_path / "result")
    batches = [
        [(1, "a", 1), (2, "b", 5)],
        [(1, "a", 3), (3, "c", 1)],
        [(2, "b", 6)],
    ]
    for epoch, rows in enumerate(batches):
        spark.createDataFrame(rows, "user_id bigint, coupon_id string, n bigint") \
            .write.parquet(f"{target}/epoch={epoch}")
    expected = {(1, "a", 3), (2, "b", 6), (3, "c", 1)}
    keys = ["user_id", "coupon_id"]
    assert {tuple(r) for r in streaming.read_upserted(spark, target, keys).collect()} == expected
    assert streaming.compact_upserted(spark, target, keys) == 2
    spark.createDataFrame([(3, "c", 9)], "user_id bigint, coupon_id string, n bigint") \
        .write.parquet(f"{target}/epoch=3")
    got = {tuple(r) for r in streaming.read_upserted(spark, target, keys).collect()}
    assert got == {(1, "a", 3), (2, "b", 6), (3, "c", 9)}


def test_publication_reports_add_up_to_the_report(spark, sf001):
    from decimal import Decimal
    overall = {(r.dt, r.period_type): (r.paid_amount, r.upcoming_expected_amount)
               for r in q.renewal_report(spark, sf001).collect()}
    summed = {}
    for r in q.renewal_report_by_publication(spark, sf001).collect():
        key = (r.dt, r.period_type)
        paid, expected = summed.get(key, (None, None))
        add = lambda a, b: b if a is None else (a if b is None else a + b)
        summed[key] = (add(paid, r.paid_amount), add(expected, r.upcoming_expected_amount))
    assert set(summed) == set(overall)
    for key, (paid, expected) in overall.items():
        assert summed[key] == (paid, expected), key
    assert all(isinstance(v, (Decimal, type(None))) for pair in summed.values() for v in pair)


def test_outcomes_by_coupon_agree_with_single_coupon_runs(spark, sf001):
    from subledger.plans.marts import most_redeemed_coupon
    coupon = most_redeemed_coupon(q.coupon_facts(spark, sf001))
    everyone = q.promo_outcomes_by_coupon(spark, sf001)
    one = everyone.filter(F.col("coupon_id") == coupon).drop("coupon_id")
    single = q.promo_outcomes(spark, sf001, coupon_id=coupon)
    assert one.exceptAll(single).count() == 0 and single.exceptAll(one).count() == 0
    prices = spark.createDataFrame([(coupon, 100)], "coupon_id string, promo_price int")
    priced = q.promo_outcomes_by_coupon(spark, sf001, prices=prices).filter(
        F.col("coupon_id") == coupon).drop("coupon_id")
    single_100 = q.promo_outcomes(spark, sf001, coupon_id=coupon, promo_price=100)
    assert priced.exceptAll(single_100).count() == 0
    assert single_100.exceptAll(priced).count() == 0


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from subledger.__main__ import jobs, main
    assert {"renewal_report", "build_all_marts", "churn_propensity_model"} <= set(jobs())
    out = str(tmp_path / "report")
    main(["renewal_report", "--source", sf001, "--as-of", "2025-12-31", "--output", out])
    assert spark.read.parquet(out).count() == q.renewal_report(spark, sf001).count()


def test_group_picks_and_counts_reduce_before_shuffling(spark, sf001):
    matches = _plan(q.renewal_matches(spark, sf001))
    assert "partial_min(struct(" in matches
    latest = _plan(q.latest_renewal(spark, sf001))
    assert "partial_min(struct(" in latest and "Window" not in latest
    report = _plan(q.renewal_report(spark, sf001))
    assert "partial_count" in report and "count(distinct" not in report.lower()


def test_jobs_accept_catalog_sources(spark, sf001):
    import os
    for n in ("user_invoices", "subscription_events", "coupons"):
        spark.read.parquet(os.path.join(sf001, f"{n}.parquet")).createOrReplaceTempView(
            f"job_src_{n}")
    catalog = Sources(spark, tables={n: f"job_src_{n}" for n in
                                     ("user_invoices", "subscription_events", "coupons")})
    assert q.renewal_report(spark, catalog).collect() == q.renewal_report(spark, sf001).collect()
    a, b = q.upcoming_annual_by_price(spark, catalog), q.upcoming_annual_by_price(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_keep_their_state_out_of_the_heap(spark, tmp_path):
    from subledger import streaming
    source = str(tmp_path / "source")
    (spark.range(200).selectExpr(
        "id", "id % 50 AS user_id", "'Free Signup' AS event", "'{}' AS event_data",
        "TIMESTAMP_NTZ '2025-01-01 10:00:00' AS timestamp", "1L AS publication_id",
        "TIMESTAMP_NTZ '2025-01-01 10:00:05' AS received_at").write.parquet(source))
    query = streaming.daily_event_counts_stream(
        spark, source, str(tmp_path / "checkpoint"), str(tmp_path / "result"))
    query.awaitTermination()
    state = [s for p in query.recentProgress for s in p["stateOperators"]]
    assert state and all("rocksdbPutCount" in s["customMetrics"] for s in state)
    row = streaming.read_daily_event_counts(spark, str(tmp_path / "result")).first()
    assert (row.events, row.users) == (200, 50)
