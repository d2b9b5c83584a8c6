"""Reading the source extracts with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.sources.schemas import OPEN_SOURCES, SOURCE_SCHEMAS


def conform(df: DataFrame, name: str, complete: bool = True) -> DataFrame:
    """Cast a raw extract's declared columns to their declared types.

    Columns keep their input order. A missing declared column is an error, or
    a typed NULL if the extract need not be ``complete``. Open sources
    (invoices, events) keep their extra columns; the others drop them.
    """
    schema = SOURCE_SCHEMAS[name]
    declared = {f.name: f.dataType for f in schema.fields}
    present = set(df.columns)
    if complete and (missing := sorted(set(declared) - present)):
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    cols = []
    for c in df.columns:
        if c in declared:
            field = df.schema[c]
            expr = F.col(c) if field.dataType == declared[c] else F.col(c).cast(declared[c])
            cols.append(expr.alias(c))
        elif name in OPEN_SOURCES:
            cols.append(F.col(c))
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def source_path(source_dir: str, name: str) -> str:
    """Location of a source extract inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str,
                complete: bool = True) -> DataFrame:
    """Read one source extract (Parquet) and conform it to its schema."""
    return conform(spark.read.parquet(source_path(source_dir, name)), name, complete)


def read_table_source(spark: SparkSession, identifier: str, name: str,
                      complete: bool = True) -> DataFrame:
    """Read one source from a catalog table and conform it to its schema."""
    return conform(spark.table(identifier), name, complete)


class Sources:
    """Lazy access to the source extracts.

    Sources come from a folder holding one Parquet file per extract, or from
    catalog tables: ``tables`` maps a logical source name (``user_invoices``,
    ``subscription_events``, ...) to a table identifier such as
    ``billing.user_invoices``. Each extract is read once per
    ``Sources``: a job that uses a table in several operators lists its files
    once and hands Spark the same relation, which also lets identical
    sub-plans share their shuffles. Extracts that lack a declared column are an
    error unless ``complete`` is off, which fills it with NULLs.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 tables: dict[str, str] | None = None, complete: bool = True):
        if source_dir is None and not tables:
            raise ValueError("give a source folder or a map of catalog tables")
        self.spark = spark
        self.source_dir = source_dir
        self.tables = dict(tables or {})
        self.complete = complete
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in self.tables:
                frame = read_table_source(self.spark, self.tables[name], name, self.complete)
            elif self.source_dir is not None:
                frame = read_source(self.spark, self.source_dir, name, self.complete)
            else:
                raise KeyError(f"no table given for source {name!r}")
            self._frames[name] = frame
        return self._frames[name]

    def raw(self, name: str) -> DataFrame:
        """An extract as it arrived: every column, with the type that it has."""
        if name in self.tables:
            return self.spark.table(self.tables[name])
        return self.spark.read.parquet(source_path(self.source_dir, name))

    @property
    def user_invoices(self) -> DataFrame:
        return self.read("user_invoices")

    @property
    def subscription_events(self) -> DataFrame:
        return self.read("subscription_events")

    @property
    def coupons(self) -> DataFrame:
        return self.read("coupons")

    @property
    def subscription_stats(self) -> DataFrame:
        return self.read("subscription_stats")

    @property
    def churned_subscriptions(self) -> DataFrame:
        return self.read("churned_subscriptions")

    @property
    def subscription_snapshots(self) -> DataFrame:
        return self.read("subscription_snapshots")

    @property
    def invoice_plans(self) -> DataFrame:
        return self.read("invoice_plans")

    @property
    def plan_prices(self) -> DataFrame:
        return self.read("plan_prices")


def as_sources(spark: SparkSession, source) -> "Sources":
    """A job's sources: a folder path, or a ready :class:`Sources` (for
    example one mapping logical names to catalog tables)."""
    return source if isinstance(source, Sources) else Sources(spark, source)
