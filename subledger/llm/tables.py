"""Reading the document tables and running numpy code over their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crc_remainder(doc_id, divisor: int):
    """crc32 of the id's decimal text, modulo ``divisor``; null ids give null."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def in_small_batches(df: DataFrame, most: str = "16m") -> DataFrame:
    """``df``, whose session hands Python batches of at most about ``most`` bytes.

    Batches are else bounded by rows alone, and long texts would fill a worker.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)
    return df


def map_batches(df: DataFrame, fn: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``.

    ``fn`` takes the batch's columns by name and yields dicts of equally long
    columns that match ``schema``. Batches are streamed, so a task holds one
    batch and its output at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for out in fn(columns):
                yield pa.RecordBatch.from_arrays(
                    [x.cast(f.type) if isinstance(x := out[f.name], pa.Array)
                     else pa.array(x, f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()

    return in_small_batches(df).mapInArrow(run, schema)


def map_stream(df: DataFrame, fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Like `map_batches`, but ``fn`` takes all batches of a partition, one after another.

    It can carry what it needs from one batch to the next.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (dict(zip(batch.schema.names, batch.columns)) for batch in batches)
        for out in fn(columns):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return in_small_batches(df).mapInArrow(run, schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents: doc_id, text and quality.

    The choice depends on the ids alone. A document with several labels has
    the lowest. Rows without an id or label are left out.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
