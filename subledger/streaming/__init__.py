"""Incremental versions of the event and invoice jobs on Structured Streaming.

Each job reads a folder of arriving Parquet files, keeps its running state in
Spark's state store (checkpointed, so a restart resumes without losing or
double-counting rows) and upserts changed keys into a result table.

Result tables are merge-on-read: every micro-batch writes the new values of
the keys it changed into its own ``epoch=<id>`` folder, replacing that folder
if the batch is replayed after a failure, so each epoch lands exactly once.
:func:`read_upserted` resolves a table to the latest value per key;
:func:`compact_upserted` folds the epochs into a snapshot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subledger.functions import calendar_date, first_per_group
from subledger.operators import promotions as promo
from subledger.operators import renewals as rn
from subledger.sources.readers import conform

EPOCH = "epoch"


def _epoch_writer(target: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{target.rstrip('/')}/{EPOCH}={int(epoch_id)}"))
    return write


SNAPSHOT = "upto"


def _snapshot_root(target: str) -> str:
    return f"{target.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, target: str):
    """(epoch covered, rows) of the newest compacted snapshot, or (None, None)."""
    try:
        snaps = spark.read.parquet(_snapshot_root(target))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None, None
        raise
    upto = snaps.agg(F.max(SNAPSHOT)).first()[0]
    if upto is None:
        return None, None
    return upto, snaps.filter(F.col(SNAPSHOT) == upto).drop(SNAPSHOT)


# A task that looks for latest values sorts about this many rows.
ROWS_PER_TASK = 500_000


def read_upserted(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The latest value of every key of a merge-on-read result table.

    Reads the newest compacted snapshot (if any) and only the epochs written
    after it, then keeps each key's row from the latest epoch. A larger table
    is spread over more tasks, so the memory of one doesn't grow with it.
    """
    upto, snapshot = _latest_snapshot(spark, target)
    epochs = spark.read.parquet(target)
    cols = [c for c in epochs.columns if c not in keys and c != EPOCH]
    if upto is not None:
        epochs = epochs.filter(F.col(EPOCH) > F.lit(upto)).unionByName(
            snapshot.select(*keys, *cols, F.lit(upto).cast(epochs.schema[EPOCH].dataType)
                            .alias(EPOCH)))
    spread = epochs.repartition(-(-epochs.count() // ROWS_PER_TASK) or 1, *keys)
    latest = first_per_group(spread, keys, [-F.col(EPOCH)], cols)
    return latest.select(*keys, *cols)


def compact_upserted(spark: SparkSession, target: str, keys: list[str]) -> int | None:
    """Fold every epoch written so far into one snapshot of the latest rows.

    The snapshot goes to ``<target>_snapshots/upto=<last epoch>``; readers
    then skip the epochs it covers. Epoch folders are left in place, for the
    table's retention policy to remove. Returns the epoch covered.
    """
    last = spark.read.parquet(target).agg(F.max(EPOCH)).first()[0]
    if last is None:
        return None
    current = read_upserted(spark, target, keys)
    current.write.mode("overwrite").parquet(f"{_snapshot_root(target)}/{SNAPSHOT}={int(last)}")
    return int(last)


def _stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(source_dir)
    return conform(raw, name)


# State grows with the number of keys, so it is kept on the executors' disks with
# a bounded cache instead of in their heaps. A checkpoint begun with another
# store goes on with that one.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Else each partition's store reserves megabytes of disk before it holds a row.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _run(query_df: DataFrame, checkpoint: str, writer, mode: str = "update") -> StreamingQuery:
    for key, value in STATE_SETTINGS.items():
        query_df.sparkSession.conf.set(key, value)
    return (query_df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(writer).trigger(availableNow=True).start())


def coupon_redemptions_stream(spark: SparkSession, source_dir: str, checkpoint: str,
                              target: str) -> StreamingQuery:
    """Keep per-(user, coupon) redemption counts current as events arrive.

    No watermark: a row arriving however late still updates its key, which
    the state store keeps for as long as the key exists (one row per user
    and coupon, the size of the result itself).
    """
    events = _stream(spark, source_dir, "subscription_events")
    counts = promo.redemption_rows(events).groupBy("user_id", "coupon_id").agg(
        F.min("timestamp").alias("first_coupon_ts"),
        F.count(F.lit(1)).alias("times_coupon_applied"))
    return _run(counts, checkpoint, _epoch_writer(target))


def read_coupon_redemptions(spark: SparkSession, target: str) -> DataFrame:
    """Current redemption counts per (user, coupon) from the result table."""
    return read_upserted(spark, target, ["user_id", "coupon_id"]).select(
        "user_id", "coupon_id", "first_coupon_ts", "times_coupon_applied")


def daily_event_counts_stream(spark: SparkSession, source_dir: str, checkpoint: str,
                              target: str) -> StreamingQuery:
    """Keep per-(day, event, user) event counts current as events arrive.

    Streaming aggregations cannot count distinct values, so the state is kept
    one level finer, per (day, event, user); the daily totals and distinct
    users are a plain aggregation of that table (see
    :func:`read_daily_event_counts`). Rows arriving up to any delay count.
    """
    events = _stream(spark, source_dir, "subscription_events")
    per_user = (events.select(calendar_date("timestamp").alias("event_date"), "event",
                              "user_id")
                .groupBy("event_date", "event", "user_id")
                .agg(F.count(F.lit(1)).alias("events")))
    return _run(per_user, checkpoint, _epoch_writer(target))


def read_daily_event_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current events and distinct users per (day, event) from the per-user table."""
    per_user = read_upserted(spark, target, ["event_date", "event", "user_id"])
    return per_user.groupBy("event_date", "event").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"))


def renewal_winners_stream(spark: SparkSession, source_dir: str, checkpoint: str,
                           target: str) -> StreamingQuery:
    """Keep each (user, day)'s winning renewal invoice and every term current.

    Two upserted tables live under ``target``: ``winners`` holds the earliest
    invoice (ties to the lowest id) per user and calendar day, revised when an
    earlier same-day payment arrives later; ``terms`` holds every valid
    invoice by id. Matches are their join (:func:`read_renewal_matches`), so
    the result does not depend on the order in which invoices arrive.
    """
    invoices = _stream(spark, source_dir, "user_invoices")
    valid = rn.valid_invoices(invoices)
    winners = (valid.filter(F.col("user_id").isNotNull())
               .groupBy("user_id", F.col("invoice_dt").alias("renewed_date"))
               .agg(F.min(F.struct(F.col("invoice_ts").alias("renewed_at"),
                                   F.col("user_invoice_id").alias("renewal_user_invoice_id"),
                                   F.col("amount_usd").alias("renewal_value"))).alias("w"))
               .select("user_id", "renewed_date", "w.*"))
    root = target.rstrip("/")

    def write_terms(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/terms/{EPOCH}={int(epoch_id)}")

    terms_query = (valid.writeStream.outputMode("append")
                   .option("checkpointLocation", f"{checkpoint.rstrip('/')}/terms")
                   .foreachBatch(write_terms).trigger(availableNow=True).start())
    winners_query = _run(winners, f"{checkpoint.rstrip('/')}/winners",
                         _epoch_writer(f"{root}/winners"))
    terms_query.awaitTermination()
    return winners_query


def read_renewal_matches(spark: SparkSession, target: str, as_of) -> DataFrame:
    """Renewal matches from the streamed terms and winners, as of a date."""
    root = target.rstrip("/")
    terms = read_upserted(spark, f"{root}/terms", ["user_invoice_id"])
    winners = read_upserted(spark, f"{root}/winners", ["user_id", "renewed_date"])
    return rn.match_terms_to_winners(terms, winners, as_of)
