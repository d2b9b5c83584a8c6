"""Publishing result tables in namespaces under a warehouse root.

Every run writes a table to a folder of its own. Readers are switched to it
only once it is complete, and earlier folders stay, so runs at the same time,
failed runs and running readers never disturb each other. Old runs' folders
are left to the warehouse's retention.
"""

from __future__ import annotations

import re
import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# One switch at a time, since the catalog can't create a database or view twice at once.
_SWITCH = threading.Lock()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory: where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def complete_runs(spark: SparkSession, root: str, namespace: str, name: str) -> list[str]:
    """Folders of the complete runs of table ``namespace.name``, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{namespace}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [f.getPath() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted(r.toString() for r in runs if files.exists(jvm.org.apache.hadoop.fs.Path(r, "_SUCCESS")))


def latest_run(spark: SparkSession, root: str, namespace: str, name: str, label: str = "") -> str:
    """Folder of the latest complete run of table ``namespace.name``, of those with ``label`` if given."""
    complete = [r for r in complete_runs(spark, root, namespace, name) if r.endswith(label)]
    if not complete:
        raise FileNotFoundError(f"{namespace}.{name} has no complete run under {root}")
    return complete[-1]


def read_table(spark: SparkSession, root: str, namespace: str, name: str, label: str = "") -> DataFrame:
    """Table ``namespace.name`` as its latest complete run (with ``label``) left it."""
    return spark.read.parquet(latest_run(spark, root, namespace, name, label))


def _switch(spark: SparkSession, qualified: str, path: str, schema: StructType, empty: bool) -> None:
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" if empty
                        else f"`{f.name}`" for f in schema)
    source = "WHERE false" if empty else f"FROM parquet.`{path}`"
    with _SWITCH:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified.split('.')[0]}")
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT {columns} {source}")


def publish_table(spark: SparkSession, df: DataFrame, namespace: str, name: str,
                  root: str | None = None, partition_by: tuple[str, ...] = (),
                  label: str = "") -> DataFrame:
    """Replace table ``namespace.name`` with ``df`` and return it as read back.

    The rows go to a new folder ``<root>/<namespace>/<name>/<run>``. After the
    write the catalog's view ``namespace.name`` shows it and `read_table` finds
    it; a failed write changes neither. The result reads exactly the files of
    this run, in the input's column order, whatever later runs do. ``label``
    ends the folder's name and says what the run was built from.
    """
    for part in (namespace, name):
        if not _NAME.match(part):
            raise ValueError(f"not a table identifier: {part!r}")
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}/{name}/{now}-{uuid.uuid4().hex[:8]}{label}"
    if partition_by:
        # One writer per partition value instead of one per (task, value):
        # adaptive execution splits an oversized value and merges small ones.
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    # An empty partitioned table has no file that would tell its columns.
    _switch(spark, f"{namespace}.{name}", path, df.schema, bool(partition_by) and written.isEmpty())
    return written
