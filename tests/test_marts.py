"""The nightly build replaces its tables whole and reads back what it wrote."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from subledger.plans import marts
from subledger.plans.tables import publish_table, read_table


def _counts(spark, sf, target):
    return {r.table_name: r.row_count
            for r in marts.build_all_marts(spark, sf, target=target).collect()}


def test_build_is_repeatable_and_leaves_no_stale_rows(spark, sf0001, tmp_path):
    target = str(tmp_path / "warehouse")
    first = _counts(spark, sf0001, target)
    assert set(first) == {
        "core.fct_subscription_renewals", "core.fct_user_coupons",
        "core.dim_subscription_renewal_users", "reports.rpt_subscription_renewals",
        "reports.rpt_upcoming_annual_renewals_by_price", "reports.rpt_coupons_performance"}
    assert _counts(spark, sf0001, target) == first


def test_published_tables_match_the_queries(spark, sf0001, tmp_path):
    from subledger.plans import queries as q
    target = str(tmp_path / "warehouse")
    report = marts.build_renewal_report_table(spark, sf0001, target=target)
    expected = q.renewal_report(spark, sf0001)
    assert report.exceptAll(expected).count() == 0 and expected.exceptAll(report).count() == 0
    facts = marts.build_renewal_facts_table(spark, sf0001, target=target)
    assert facts.columns == q.renewal_facts(spark, sf0001).columns
    assert spark.table("core.fct_subscription_renewals").count() == facts.count()


def test_catalog_entry_follows_the_latest_run(spark):
    for n in (3, 5):
        publish_table(spark, spark.range(n), "scratch", "numbers", root=spark.conf.get(
            "spark.sql.warehouse.dir"))
        assert spark.table("scratch.numbers").count() == n


def test_failed_write_leaves_the_table_and_earlier_results_stay_readable(spark, tmp_path):
    first = publish_table(spark, spark.range(3), "scratch", "kept", root=str(tmp_path))
    with pytest.raises(Exception):
        publish_table(spark, spark.range(9).selectExpr("raise_error('x') AS id"), "scratch", "kept",
                      root=str(tmp_path))
    assert read_table(spark, str(tmp_path), "scratch", "kept").count() == 3
    publish_table(spark, spark.range(7), "scratch", "kept", root=str(tmp_path))
    assert first.count() == 3
    assert read_table(spark, str(tmp_path), "scratch", "kept").count() == 7


def test_empty_partitioned_table_keeps_its_columns(spark, tmp_path):
    empty = spark.range(0).selectExpr("id", "id AS dt")
    out = publish_table(spark, empty, "scratch", "none", root=str(tmp_path), partition_by=("dt",))
    assert out.count() == 0 and out.columns == ["id", "dt"]
    assert spark.table("scratch.none").dtypes == empty.dtypes


def test_builds_at_the_same_time_do_not_disturb_each_other(spark, sf0001, tmp_path):
    builds = (marts.build_renewal_report_table, marts.build_annual_by_price_table,
              marts.build_promo_outcomes_table)
    with ThreadPoolExecutor(3) as pool:
        together = [f.result() for f in [pool.submit(b, spark, sf0001, target=str(tmp_path))
                                         for b in builds]]
    for build, out in zip(builds, together):
        alone = build(spark, sf0001, target=str(tmp_path))
        assert out.exceptAll(alone).count() == 0 and alone.exceptAll(out).count() == 0


def test_builds_publish_their_key_test_results(spark, sf0001, tmp_path):
    marts.build_renewal_facts_table(spark, sf0001, target=str(tmp_path))
    rows = read_table(spark, str(tmp_path), "quality", "source_key_tests").collect()
    assert {(r.source_table, r.test) for r in rows} == {
        ("user_invoices", "unique"), ("user_invoices", "not_null")}
    assert all(r.passed for r in rows)


def test_reports_prune_fact_partitions(spark, sf0001, tmp_path):
    from subledger.operators import renewals
    target = str(tmp_path)
    marts.build_renewal_facts_table(spark, sf0001, target=target)
    facts = read_table(spark, target, "core", "fct_subscription_renewals")
    window = marts._report_window_facts(facts, "2025-12-31", 6, 12)
    plan = renewals.renewal_report(window, "2025-12-31")._jdf.queryExecution() \
        .executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "dt#" in scan.split("PartitionFilters: [")[1]


def test_reports_are_built_from_existing_core_tables(spark, sf0001, tmp_path):
    from subledger.plans import queries as q
    target = str(tmp_path / "warehouse")

    def core():
        return sorted(p.name for t in ("fct_subscription_renewals", "fct_user_coupons")
                      for p in (tmp_path / "warehouse" / "core" / t).iterdir())

    first = marts.build_reports_from_core(spark, sf0001, target=target).collect()
    built = core()
    assert len(built) == 2
    again = marts.build_reports_from_core(spark, sf0001, target=target).collect()
    assert again == first and core() == built
    for name, expected in (("rpt_subscription_renewals", q.renewal_report(spark, sf0001)),
                           ("rpt_coupons_performance", q.promo_outcomes(spark, sf0001))):
        found = read_table(spark, target, "reports", name)
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    # Another evaluation date needs core tables of its own.
    marts.build_reports_from_core(spark, sf0001, as_of="2025-06-30", target=target)
    assert len(core()) == 4


def test_reports_of_a_new_date_read_the_new_extract(spark, tmp_path):
    """An extract of made-up events is replaced before the next day's reports."""
    from subledger.sources.schemas import SOURCE_SCHEMAS

    folder, target = tmp_path / "extracts", str(tmp_path / "warehouse")

    def deliver(users):
        rows = spark.range(1, users + 1).selectExpr(
            "id", "id AS user_id", "'User Subscribed' AS event", """'{"coupon":"A"}' AS event_data""",
            "TIMESTAMP_NTZ'2025-01-01 00:00:00' AS timestamp")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/subscription_events.parquet")

    for name, schema in SOURCE_SCHEMAS.items():
        if name != "subscription_events":
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    for date, users in (("2025-06-29", 3), ("2025-06-30", 7)):
        deliver(users)
        marts.build_reports_from_core(spark, str(folder), as_of=date, target=target)
        assert read_table(spark, target, "core", "fct_user_coupons").count() == users


def test_renewal_users_table_reuses_the_facts(spark, sf0001, tmp_path):
    from subledger.plans import queries as q
    target = str(tmp_path / "warehouse")
    marts.build_renewal_facts_table(spark, sf0001, target=target)
    users = marts.build_renewal_users_table(spark, sf0001, target=target)
    assert users.count() == q.renewal_users(spark, sf0001).count()
    assert len(list((tmp_path / "warehouse" / "core" / "fct_subscription_renewals").iterdir())) == 1
