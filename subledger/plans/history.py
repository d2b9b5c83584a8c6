"""Keeping the subscription state history up to date as dated snapshots arrive.

Each run's folder is named for the last snapshot date that it covers. A new
date is applied to the latest run that ends before it, so only the snapshots
since then are read. Applying a date again starts from the same run: nothing
changes, unless the snapshots were corrected, and then the correction counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import as_date
from subledger.operators.snapshots import state_history
from subledger.plans.marts import source_label
from subledger.plans.tables import complete_runs, publish_table, warehouse_root
from subledger.session import apply_job_settings
from subledger.sources import Sources, as_sources

STATE_HISTORY = ("core", "subscription_state_history")


def _publish(spark: SparkSession, src: Sources, history: DataFrame, through, root: str) -> DataFrame:
    return publish_table(spark, history, *STATE_HISTORY, root=root,
                         label=f"{source_label(src)}-through-{through or 'none'}")


def _last_date(snapshots: DataFrame):
    return snapshots.filter("subscription_id IS NOT NULL").agg(F.max("snapshot_date")).first()[0]


def build_state_history(spark: SparkSession, source_dir: str, through=None,
                        target: str | None = None) -> DataFrame:
    """Write the history of all snapshots, or of those up to the date ``through``."""
    apply_job_settings(spark)
    src = as_sources(spark, source_dir)
    rows = src.subscription_snapshots
    if through is not None:
        rows = rows.filter(F.col("snapshot_date") <= F.lit(as_date(through)))
    return _publish(spark, src, state_history(rows), _last_date(rows), target or warehouse_root(spark))


def apply_snapshot_date(spark: SparkSession, source_dir: str, snapshot_date,
                        target: str | None = None) -> DataFrame:
    """Bring the history table up to date once the snapshots of ``snapshot_date`` have arrived.

    Starts from the latest stored history that ends before that date and adds
    the snapshots after it. For a late date those include later dates applied
    earlier. Without such a history the table is built from all snapshots.
    """
    apply_job_settings(spark)
    src = as_sources(spark, source_dir)
    root = target or warehouse_root(spark)
    mark = f"{source_label(src)}-through-"
    runs = [(run.rsplit("-through-", 1)[1], run) for run in complete_runs(spark, root, *STATE_HISTORY)
            if mark in run and not run.endswith("-none")]
    earlier = [run for run in runs if run[0] < as_date(snapshot_date).isoformat()]
    if not earlier:
        return build_state_history(spark, src, target=target)
    through, path = max(earlier)
    new = src.subscription_snapshots.filter(F.col("snapshot_date") > F.lit(as_date(through)))
    history = state_history(new, earlier=spark.read.parquet(path))
    return _publish(spark, src, history, _last_date(new) or through, root)


def subscription_state_history(spark: SparkSession, source_dir: str,
                               target: str | None = None) -> DataFrame:
    """Rebuild the history table, the newest snapshot date as the nightly job applies it.

    The snapshots up to the date before are built as one, whatever earlier runs
    left, so changed extracts can't mix with an old history.
    """
    src = as_sources(spark, source_dir)
    newest = _last_date(src.subscription_snapshots)
    before = src.subscription_snapshots.filter(F.col("snapshot_date") < F.lit(newest))
    through = _last_date(before) if newest else None
    built = build_state_history(spark, src, through, target)
    return apply_snapshot_date(spark, src, newest, target) if through else built
