"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results or plans, applied to any session a job gets.
# Timestamps in the extracts carry no zone; pinning the session zone keeps
# date arithmetic identical on every executor.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "subledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to a session created elsewhere."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only when the session names
    none (a local or test session) does it fall back to a folder inside the
    session's warehouse directory, and it registers that folder so that
    ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def cluster_settings(input_bytes: int, executor_cores_total: int,
                     partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a cluster run over ``input_bytes`` of extracts.

    Scan splits and shuffle partitions target ``partition_bytes`` each, with
    at least two tasks per core; adaptive execution then merges small shuffle
    partitions and splits skewed ones (a key holding a large share of rows is
    split across tasks instead of landing in one).
    """
    shuffle = max(2 * executor_cores_total, -(-int(input_bytes) // int(partition_bytes)))
    return {
        **JOB_SETTINGS,
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        # Checkpoint files a job wrote are removed once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
