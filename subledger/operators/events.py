"""Event log summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions import calendar_date


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per calendar day and event name: rows logged and distinct users.

    Event names are taken exactly as given (case and blanks distinguish them,
    NULL is a name of its own); a NULL timestamp forms a NULL day. Re-delivered
    rows count. The distinct count is planned as a two-level aggregation keyed
    by (day, event, user), which pre-reduces the hot account map-side.
    """
    return (events.select(calendar_date("timestamp").alias("event_date"), "event", "user_id")
            .groupBy("event_date", "event")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


LOGGED_EVENT_COLUMNS = ("event_date", "event_id", "user_id", "event", "event_data", "timestamp",
                        "publication_id", "received_at")


def logged_events(events: DataFrame) -> DataFrame:
    """One row per event, however often it was delivered.

    Rows that differ only in received_at are deliveries of one event, which
    keeps the earliest arrival. Rows that share an id but differ elsewhere are
    events of their own. ``event_date`` is NULL without a timestamp.
    """
    return (events.groupBy("id", "user_id", "event", "event_data", "timestamp", "publication_id")
            .agg(F.min("received_at").alias("received_at"))
            .withColumnRenamed("id", "event_id").withColumn("event_date", calendar_date("timestamp"))
            .select(*LOGGED_EVENT_COLUMNS))


DAILY_EVENT_COUNTS_SQL = """
SELECT CAST("timestamp" AS DATE) AS event_date, event, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM subscription_events
GROUP BY 1, 2
"""

LOGGED_EVENTS_SQL = """
SELECT CAST("timestamp" AS DATE) AS event_date, id AS event_id, user_id, event, event_data, "timestamp",
       publication_id, min(received_at) AS received_at
FROM subscription_events WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""
