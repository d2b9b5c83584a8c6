"""Nightly mart builds: test source keys, then publish core and report tables.

Core tables are written first; the report tables read back the core tables that
the same run wrote, which both shares one computation of the renewal facts among
the readers and cuts the lineage between the two layers. Every run resolves
its evaluation date once and replaces each table whole.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from subledger.functions import add_months, as_date, first_of_month
from subledger.operators import promotions as promo
from subledger.operators import quality
from subledger.operators import renewals as rn
from subledger.operators import subscribers as subs
from subledger.plans.params import (
    DEFAULT_AS_OF,
    DEFAULT_HORIZON_MONTHS,
    DEFAULT_LEAD_DAYS,
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_PROMO_PRICE,
)
from subledger.plans.tables import publish_table, read_table, warehouse_root
from subledger.session import apply_job_settings, checkpoint_root
from subledger.sources import SOURCE_KEYS, Sources, as_sources, register_staged_views

log = logging.getLogger("subledger.marts")

CORE, REPORTS = "core", "reports"
FACTS = (CORE, "fct_subscription_renewals")
USER_COUPONS = (CORE, "fct_user_coupons")
RENEWAL_USERS = (CORE, "dim_subscription_renewal_users")
RENEWAL_REPORT = (REPORTS, "rpt_subscription_renewals")
ANNUAL_BY_PRICE = (REPORTS, "rpt_upcoming_annual_renewals_by_price")
PROMO_OUTCOMES = (REPORTS, "rpt_coupons_performance")


def run_source_key_tests(spark: SparkSession, src: Sources, root: str,
                         tables: tuple[str, ...] | None = None) -> list[dict]:
    """Run the unique / not-null key tests of the sources read and report them.

    The results are published as ``quality.source_key_tests`` and failing
    rows are written under ``<root>/test_failures``; failures are also logged
    as warnings and returned (six rows at most). They do not stop the build.
    """
    keys = tuple(k for k in SOURCE_KEYS if tables is None or k[0] in tables)
    if not keys:
        return []
    frames = {t: src.read(t) for t, _ in keys}
    summary = quality.run_key_tests(spark, frames, keys, f"{root}/test_failures")
    summary = publish_table(spark, summary, "quality", "source_key_tests", root=root)
    results = [r.asDict() for r in summary.collect()]
    for r in results:
        if not r["passed"]:
            log.warning("source test %s(%s.%s) failed: %s", r["test"], r["source_table"],
                        r["column_name"], r["failures"])
    return results


def source_label(src: Sources, *params) -> str:
    """Names the sources and parameters that a core table was built from."""
    what = repr((src.source_dir, sorted(src.tables.items()), *map(str, params)))
    return "-" + hashlib.sha256(what.encode()).hexdigest()[:16]


def existing_table(spark: SparkSession, root: str, table: tuple[str, str], label: str) -> DataFrame | None:
    """A core table that an earlier run left, or None if there is none with rows."""
    try:
        return read_table(spark, root, *table, label)
    except FileNotFoundError:
        return None
    except AnalysisException as error:
        # A partitioned table without rows has no files.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def write_renewal_facts(spark: SparkSession, src: Sources, as_of, root: str) -> DataFrame:
    """core.fct_subscription_renewals, partitioned by month (``dt``).

    Partitioning by month lets the reports, which read a window of about
    19 months, prune the rest of the table.
    """
    facts = rn.renewal_facts_from_invoices(src.user_invoices, as_of)
    return publish_table(spark, facts, *FACTS, root=root, partition_by=("dt",),
                         label=source_label(src, as_of))


def write_user_coupons(spark: SparkSession, src: Sources, as_of, root: str) -> DataFrame:
    """core.fct_user_coupons from the event log and the catalogue as they are at ``as_of``."""
    facts = promo.coupon_facts(promo.coupon_redemptions(src.subscription_events), src.coupons)
    return publish_table(spark, facts, *USER_COUPONS, root=root, label=source_label(src, as_of))


def write_renewal_users(spark: SparkSession, src: Sources, facts: DataFrame, as_of,
                        root: str) -> DataFrame:
    """core.dim_subscription_renewal_users: renewal users with their full profiles."""
    users = subs.renewal_users(facts,
                               subs.subscriber_profile_details(src.subscription_stats, as_of))
    return publish_table(spark, users, *RENEWAL_USERS, root=root)


def _report_window_facts(facts: DataFrame, as_of, lookback_months: int,
                         horizon_months: int) -> DataFrame:
    """Restrict facts to the months a report reads (prunes month partitions)."""
    t = as_date(as_of)
    lo = add_months(first_of_month(t), -lookback_months)
    hi = first_of_month(add_months(t, horizon_months))
    return facts.filter((F.col("dt") >= F.lit(lo)) & (F.col("dt") <= F.lit(hi)))


def write_renewal_report(spark: SparkSession, facts: DataFrame, as_of, root: str,
                         lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                         horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """reports.rpt_subscription_renewals."""
    window = _report_window_facts(facts, as_of, lookback_months, horizon_months)
    report = rn.renewal_report(window, as_of, lookback_months, horizon_months)
    return publish_table(spark, report, *RENEWAL_REPORT, root=root)


def write_annual_by_price(spark: SparkSession, facts: DataFrame, coupon_facts: DataFrame,
                          as_of, root: str,
                          horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """reports.rpt_upcoming_annual_renewals_by_price."""
    window = _report_window_facts(facts, as_of, 0, horizon_months)
    flags = promo.user_promo_flags(coupon_facts)
    report = promo.upcoming_annual_by_price(window, flags, as_of, horizon_months)
    return publish_table(spark, report, *ANNUAL_BY_PRICE, root=root)


def most_redeemed_coupon(coupon_facts: DataFrame) -> str | None:
    """The coupon with the most distinct redeemers (ties: lowest id)."""
    row = (coupon_facts.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("coupon_id")).select("coupon_id").first())
    return row[0] if row else None


def write_promo_outcomes(spark: SparkSession, facts: DataFrame, coupon_facts: DataFrame,
                         as_of, root: str, coupon_id: str | None = None,
                         promo_price=DEFAULT_PROMO_PRICE, override_user_ids=(),
                         lead_days: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """reports.rpt_coupons_performance for one promotion."""
    checkpoint_root(spark)
    coupon = coupon_id if coupon_id is not None else most_redeemed_coupon(coupon_facts)
    outcomes = promo.promo_outcomes_for(facts, coupon_facts, as_of, coupon, promo_price,
                                        override_user_ids, lead_days)
    return publish_table(spark, outcomes, *PROMO_OUTCOMES, root=root)


def _together(*steps: Callable) -> list:
    """Run steps whose jobs share the cluster and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def _prepare(spark: SparkSession, source_dir: str, target: str | None):
    apply_job_settings(spark)
    return as_sources(spark, source_dir), (target or warehouse_root(spark)).rstrip("/")


def build_renewal_facts_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              target: str | None = None) -> DataFrame:
    """Test the invoice key, then replace core.fct_subscription_renewals."""
    src, root = _prepare(spark, source_dir, target)
    as_of = as_date(as_of)
    run_source_key_tests(spark, src, root, ("user_invoices",))
    return write_renewal_facts(spark, src, as_of, root)


def build_user_coupons_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             target: str | None = None) -> DataFrame:
    """Test the coupon key, then replace core.fct_user_coupons."""
    src, root = _prepare(spark, source_dir, target)
    run_source_key_tests(spark, src, root, ("coupons",))
    return write_user_coupons(spark, src, as_date(as_of), root)


def build_renewal_report_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                               horizon_months: int = DEFAULT_HORIZON_MONTHS,
                               target: str | None = None) -> DataFrame:
    """Refresh the renewal facts, then replace reports.rpt_subscription_renewals
    from the written fact table."""
    src, root = _prepare(spark, source_dir, target)
    as_of = as_date(as_of)
    run_source_key_tests(spark, src, root, ("user_invoices",))
    facts = write_renewal_facts(spark, src, as_of, root)
    return write_renewal_report(spark, facts, as_of, root, lookback_months, horizon_months)


def build_annual_by_price_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                horizon_months: int = DEFAULT_HORIZON_MONTHS,
                                target: str | None = None) -> DataFrame:
    """Refresh both core fact tables, then replace the annual-by-price report."""
    src, root = _prepare(spark, source_dir, target)
    as_of = as_date(as_of)
    run_source_key_tests(spark, src, root, ("user_invoices", "coupons"))
    facts, coupons = _together(lambda: write_renewal_facts(spark, src, as_of, root),
                               lambda: write_user_coupons(spark, src, as_of, root))
    return write_annual_by_price(spark, facts, coupons, as_of, root, horizon_months)


def build_promo_outcomes_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               coupon_id: str | None = None, promo_price=DEFAULT_PROMO_PRICE,
                               override_user_ids=(), lead_days: int = DEFAULT_LEAD_DAYS,
                               target: str | None = None) -> DataFrame:
    """Refresh both core fact tables, then replace the promo performance report."""
    src, root = _prepare(spark, source_dir, target)
    as_of = as_date(as_of)
    run_source_key_tests(spark, src, root, ("user_invoices", "coupons"))
    facts, coupons = _together(lambda: write_renewal_facts(spark, src, as_of, root),
                               lambda: write_user_coupons(spark, src, as_of, root))
    return write_promo_outcomes(spark, facts, coupons, as_of, root, coupon_id, promo_price,
                                override_user_ids, lead_days)


def _core_facts(spark: SparkSession, src: Sources, as_of, root: str) -> DataFrame:
    """The renewal facts that an earlier build left for ``as_of``, else built now."""
    found = existing_table(spark, root, FACTS, source_label(src, as_of))
    return write_renewal_facts(spark, src, as_of, root) if found is None else found


def _core_coupons(spark: SparkSession, src: Sources, as_of, root: str) -> DataFrame:
    """The coupon facts that an earlier build left for ``as_of``, else built now."""
    found = existing_table(spark, root, USER_COUPONS, source_label(src, as_of))
    return write_user_coupons(spark, src, as_of, root) if found is None else found


def build_renewal_users_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              target: str | None = None) -> DataFrame:
    """Replace core.dim_subscription_renewal_users, from the existing renewal facts if there are any."""
    src, root = _prepare(spark, source_dir, target)
    as_of = as_date(as_of)
    run_source_key_tests(spark, src, root, ("subscription_stats",))
    return write_renewal_users(spark, src, _core_facts(spark, src, as_of, root), as_of, root)


def _table_counts(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Name and row count of published tables, as read back from storage."""
    rows = _together(*[table.count for table in tables.values()])
    return spark.createDataFrame([(f"{ns}.{name}", n) for (ns, name), n in zip(tables, rows)],
                                 "table_name string, row_count bigint")


def build_reports_from_core(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            coupon_id: str | None = None, promo_price=DEFAULT_PROMO_PRICE,
                            override_user_ids=(), target: str | None = None) -> DataFrame:
    """Replace the three report tables from core tables that an earlier build left.

    Core tables count if they were built from the same sources for the same
    evaluation date; those stay as they are and no extract is read. Missing
    ones are built first. Returns each report's row count.
    """
    src, root = _prepare(spark, source_dir, target)
    as_of = as_date(as_of)
    facts, coupons = _together(lambda: _core_facts(spark, src, as_of, root),
                               lambda: _core_coupons(spark, src, as_of, root))
    checkpoint_root(spark)
    reports = _together(
        lambda: write_renewal_report(spark, facts, as_of, root),
        lambda: write_annual_by_price(spark, facts, coupons, as_of, root),
        lambda: write_promo_outcomes(spark, facts, coupons, as_of, root, coupon_id,
                                     promo_price, override_user_ids))
    return _table_counts(spark, dict(zip((RENEWAL_REPORT, ANNUAL_BY_PRICE, PROMO_OUTCOMES), reports)))


def build_all_marts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    coupon_id: str | None = None, promo_price=DEFAULT_PROMO_PRICE,
                    override_user_ids=(), target: str | None = None) -> DataFrame:
    """The full nightly build.

    Tests the six source keys, exposes the staged sources as views, writes
    the three core tables and then the three report tables (reading the
    core tables back), all for one evaluation date, and returns each table's
    row count as read back from storage.
    """
    src, root = _prepare(spark, source_dir, target)
    as_of = as_date(as_of)
    run_source_key_tests(spark, src, root)
    register_staged_views(spark, src)
    facts, coupons = _together(lambda: write_renewal_facts(spark, src, as_of, root),
                               lambda: write_user_coupons(spark, src, as_of, root))
    # The dimension and the three reports only read the written core tables,
    # so their jobs are submitted together and share the cluster.
    checkpoint_root(spark)
    others = _together(
        lambda: write_renewal_users(spark, src, facts, as_of, root),
        lambda: write_renewal_report(spark, facts, as_of, root),
        lambda: write_annual_by_price(spark, facts, coupons, as_of, root),
        lambda: write_promo_outcomes(spark, facts, coupons, as_of, root, coupon_id,
                                     promo_price, override_user_ids))
    names = (FACTS, USER_COUPONS, RENEWAL_USERS, RENEWAL_REPORT, ANNUAL_BY_PRICE, PROMO_OUTCOMES)
    return _table_counts(spark, dict(zip(names, (facts, coupons, *others))))


def _count_rows_sql(*parts: tuple[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) "
        "AS row_count" for name, sql in parts)


_REPORTS_SQL = (
    ("reports.rpt_subscription_renewals", rn.RENEWAL_REPORT_SQL),
    ("reports.rpt_upcoming_annual_renewals_by_price", promo.UPCOMING_ANNUAL_BY_PRICE_SQL),
    ("reports.rpt_coupons_performance", promo.PROMO_OUTCOMES_SQL),
)
# Reference SQL (DuckDB dialect): the row count of each published table.
BUILD_REPORTS_SQL = _count_rows_sql(*_REPORTS_SQL)
BUILD_ALL_MARTS_SQL = _count_rows_sql(
    ("core.fct_subscription_renewals", rn.RENEWAL_FACTS_SQL),
    ("core.fct_user_coupons", promo.COUPON_FACTS_SQL),
    ("core.dim_subscription_renewal_users", subs.RENEWAL_USERS_SQL),
    *_REPORTS_SQL)
