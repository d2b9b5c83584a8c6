"""Deletion requests: taking users out of every table that holds people.

Cleaned extracts are written as tables of the ``cleaned`` namespace; published
tables are replaced by copies without the users. Each table is switched only
once its copy is complete, and taking out the same users again changes
nothing, so a failed run is simply repeated. Folders of earlier runs and the
raw extracts still hold the users until their retention removes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.plans import event_log
from subledger.plans.marts import existing_table
from subledger.plans.tables import complete_runs, publish_table, warehouse_root
from subledger.session import apply_job_settings, checkpoint_root
from subledger.sources import as_sources

CLEANED = "cleaned"
EXTRACTS = ("subscription_stats", "churned_subscriptions", "subscription_snapshots", "user_invoices",
            "subscription_events")

# Published tables with a user_id, and the column that divides them, if any.
PUBLISHED = {("core", "fct_subscription_renewals"): ("dt",), ("core", "fct_user_coupons"): (),
             ("core", "dim_subscription_renewal_users"): (), ("core", "subscription_state_history"): (),
             ("reports", "rpt_coupons_performance"): ()}

_RUN = re.compile(r"/\d{8}T\d+-[0-9a-f]{8}([^/]*)$")


def _user_rows(spark: SparkSession, user_ids: DataFrame | Iterable[int]) -> DataFrame:
    if not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame([(u,) for u in user_ids], "user_id long")
    return user_ids.select(F.col("user_id").cast("long")).filter("user_id IS NOT NULL").distinct().checkpoint()


def _clean(spark: SparkSession, name: str, rows: DataFrame, erased: DataFrame, key: str, root: str) -> DataFrame:
    """Write ``rows`` without those whose ``key`` is in ``erased`` (key, who).

    Returns counts of both, which add up to the table's line of the report.
    """
    kept = publish_table(spark, rows.join(erased, key, "left_anti").select(*rows.columns), CLEANED, name, root=root)
    # One row per user first, so that a user with very many rows is counted in many tasks.
    gone = rows.select(key).join(erased, key).groupBy("who").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    return gone.agg(F.lit(name).alias("table_name"), F.count("n").alias("users_found"),
                    F.coalesce(F.sum("n"), none).alias("rows_erased"), none.alias("rows_kept")).unionByName(
        kept.agg(F.lit(name).alias("table_name"), none.alias("users_found"), none.alias("rows_erased"),
                 F.count(F.lit(1)).alias("rows_kept")))


def erase_published(spark: SparkSession, users: DataFrame, root: str) -> None:
    """Replace the published core and report tables by copies without ``users``.

    A table's latest run for each of its sources and dates is replaced, oldest
    first, so the one that readers see stays the same.
    """
    for (namespace, name), divided_by in PUBLISHED.items():
        latest = {}
        for run in complete_runs(spark, root, namespace, name):
            label = _RUN.search(run).group(1)
            latest[label] = run
        for label in sorted(latest, key=latest.get):
            if (held := existing_table(spark, root, (namespace, name), label)) is None:
                continue
            publish_table(spark, held.join(users, "user_id", "left_anti").select(*held.columns), namespace, name,
                          root=root, partition_by=divided_by, label=label)
    if complete_runs(spark, root, *event_log.DAYS):
        event_log.erase_users(spark, users, root)


def erase_subscriber_data(spark: SparkSession, source_dir: str, user_ids: DataFrame | Iterable[int],
                          target: str | None = None) -> DataFrame:
    """Erase users from the extracts and the published tables; report rows erased and kept.

    ``user_ids`` is a frame with a user_id column, for any number of users, or
    a short list. Rows without a user stay. An invoice's plan goes with its
    invoice. Published tables are cleaned after the extracts.
    """
    apply_job_settings(spark)
    src, root = as_sources(spark, source_dir), (target or warehouse_root(spark)).rstrip("/")
    checkpoint_root(spark)
    users = _user_rows(spark, user_ids)
    by_user = users.withColumn("who", F.col("user_id"))
    report = [_clean(spark, name, src.raw(name), by_user, "user_id", root) for name in EXTRACTS]
    invoices = (src.user_invoices.join(users, "user_id", "left_semi")
                .select("user_invoice_id", F.col("user_id").alias("who")))
    report.append(_clean(spark, "invoice_plans", src.raw("invoice_plans"), invoices, "user_invoice_id", root))
    erase_published(spark, users, root)
    return reduce(DataFrame.unionByName, report).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in ("users_found", "rows_erased", "rows_kept")])


def erase_departed_subscribers(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Erase everyone who churned and holds no subscription any more."""
    src = as_sources(spark, source_dir)
    gone = src.churned_subscriptions.join(src.subscription_stats, "user_id", "left_anti")
    return erase_subscriber_data(spark, src, gone.select("user_id"), target)


# Reference SQL (DuckDB dialect).

ERASE_DEPARTED_SUBSCRIBERS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM churned_subscriptions
           WHERE user_id NOT IN (SELECT user_id FROM subscription_stats WHERE user_id IS NOT NULL)),
t AS (SELECT 'subscription_stats' AS table_name, user_id FROM subscription_stats
      UNION ALL SELECT 'churned_subscriptions', user_id FROM churned_subscriptions
      UNION ALL SELECT 'subscription_snapshots', user_id FROM subscription_snapshots
      UNION ALL SELECT 'user_invoices', user_id FROM user_invoices
      UNION ALL SELECT 'subscription_events', user_id FROM subscription_events
      UNION ALL SELECT 'invoice_plans', user_id FROM invoice_plans LEFT JOIN user_invoices USING (user_invoice_id))
SELECT table_name, count(DISTINCT u.user_id) AS users_found, count(u.user_id) AS rows_erased,
       count(*) - count(u.user_id) AS rows_kept
FROM t LEFT JOIN u ON u.user_id = t.user_id GROUP BY table_name
"""
