"""The clean event log: a table by day that grows as events arrive.

Each run writes the days that it changes to a folder of its own. A small list
says which run holds each day, and replacing that list is what makes a run
visible. So a new delivery rewrites only the days it has events for, a failed
run leaves the table as it was, and its repetition leaves no double rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.events import LOGGED_EVENT_COLUMNS, logged_events
from subledger.plans.tables import publish_table, read_table, warehouse_root
from subledger.session import apply_job_settings
from subledger.sources import as_sources

EVENT_LOG = ("core", "fct_subscription_events")
DAYS = ("core", "subscription_event_days")
UNDATED = ("quarantine", "undated_subscription_events")

_SCHEMA = ("event_id long, user_id long, event string, event_data string, timestamp timestamp_ntz, "
           "publication_id long, received_at timestamp_ntz, event_date date, run string")


def _folder(root: str) -> str:
    return f"{root}/{'/'.join(EVENT_LOG)}"


def _root(spark: SparkSession, target: str | None) -> str:
    return (target or warehouse_root(spark)).rstrip("/")


def read_event_log(spark: SparkSession, target: str | None = None) -> DataFrame:
    """The event log as the latest complete run left it."""
    root = _root(spark, target)
    return _rows(spark, root, read_table(spark, root, *DAYS))


def _rows(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    # One row a day, so the list is small; it prunes the folders that are read.
    return (spark.read.schema(_SCHEMA).parquet(_folder(root))
            .join(F.broadcast(days), ["event_date", "run"]).select(*LOGGED_EVENT_COLUMNS))


def _day_folders(spark: SparkSession, path: str) -> list[str]:
    """The days that a run wrote, by its folders' names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(where)]
    return [name.partition("=")[2] for name in names if name.startswith("event_date=")]


def _replace_days(spark: SparkSession, root: str, events: DataFrame, changed: DataFrame | None) -> DataFrame:
    """Make ``events`` the rows of the days ``changed``, or of the whole table if None."""
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{_folder(root)}/run={run}"
    events.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    days = spark.createDataFrame([(day, run) for day in _day_folders(spark, path)], "day string, run string").select(
        F.to_date("day").alias("event_date"), "run")
    if changed is not None:
        days = read_table(spark, root, *DAYS).join(changed, "event_date", "left_anti").unionByName(days)
    days = publish_table(spark, days.coalesce(1), *DAYS, root=root)
    # Files without any day would not tell the view its columns.
    if not days.isEmpty():
        spark.sql(f"CREATE OR REPLACE VIEW {'.'.join(EVENT_LOG)} AS SELECT {', '.join(LOGGED_EVENT_COLUMNS)} "
                  f"FROM parquet.`{_folder(root)}` JOIN {'.'.join(DAYS)} USING (event_date, run)")
    return _rows(spark, root, days)


def build_event_log_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the event log anew from the whole extract, whatever earlier runs left.

    Returns the table as read back. Events without a timestamp go to
    ``quarantine.undated_subscription_events``.
    """
    apply_job_settings(spark)
    root = _root(spark, target)
    events = logged_events(as_sources(spark, source_dir).subscription_events)
    publish_table(spark, events.filter("event_date IS NULL"), *UNDATED, root=root)
    return _replace_days(spark, root, events.filter("event_date IS NOT NULL"), None)


def add_events(spark: SparkSession, delivery_dir: str, target: str | None = None) -> DataFrame:
    """Add a folder of newly arrived events to the table, and return the table.

    The rows equal those of a full rebuild, in whatever order events arrive
    and however often the same ones do.
    """
    apply_job_settings(spark)
    root = _root(spark, target)
    new = logged_events(as_sources(spark, delivery_dir).subscription_events)
    undated = read_table(spark, root, *UNDATED).unionByName(new.filter("event_date IS NULL"))
    publish_table(spark, _merged(undated), *UNDATED, root=root)
    new = new.filter("event_date IS NOT NULL")
    changed = new.select("event_date").distinct()
    held = read_event_log(spark, root).join(F.broadcast(changed), "event_date", "left_semi")
    return _replace_days(spark, root, _merged(held.unionByName(new)), changed)


def _merged(events: DataFrame) -> DataFrame:
    return logged_events(events.withColumnRenamed("event_id", "id"))


def erase_users(spark: SparkSession, users: DataFrame, target: str | None = None) -> DataFrame:
    """Take the events of ``users`` (user_id) out of the table; other days keep their files."""
    root = _root(spark, target)
    log = read_event_log(spark, root)
    changed = log.join(users, "user_id", "left_semi").select("event_date").distinct()
    undated = read_table(spark, root, *UNDATED).join(users, "user_id", "left_anti")
    publish_table(spark, undated.select(*LOGGED_EVENT_COLUMNS), *UNDATED, root=root)
    kept = log.join(F.broadcast(changed), "event_date", "left_semi").join(users, "user_id", "left_anti")
    return _replace_days(spark, root, kept.select(*LOGGED_EVENT_COLUMNS), changed)
