"""Source key tests: uniqueness and presence of declared key columns."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that occur in more than one row, with their counts.

    NULLs are ignored; identical re-delivered rows count as repeats. The value
    is reported as text. Empty output means the test passes.
    """
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns unchanged; empty means pass."""
    return df.filter(F.col(column).isNull())


def key_test_counts(df: DataFrame, column: str) -> DataFrame:
    """Both key tests of one column from a single aggregation.

    Grouping by the column puts NULL keys in a group of their own, so one
    shuffle yields the NULL row count (not-null failures) and the number of
    non-NULL values seen more than once (unique failures).
    """
    per_value = df.groupBy(F.col(column).alias("__k")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("n"))), F.lit(0))
         .cast("bigint").alias("not_null"),
        F.count(F.when(F.col("__k").isNotNull() & (F.col("n") > 1), 1))
         .cast("bigint").alias("unique"))


def run_key_tests(spark: SparkSession, tables: dict[str, DataFrame],
                  keys: tuple[tuple[str, str], ...], failures_root: str | None = None
                  ) -> DataFrame:
    """Run the unique and not-null tests of each declared key.

    Returns one row per (table, column, test) with the number of failures
    (repeated non-NULL values for 'unique', NULL rows for 'not_null') and
    whether it passed. With ``failures_root`` the failing rows of each failed
    test are written under it, in a folder of this run with one folder per test.
    """
    rows, run = [], f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for table, column in keys:
        df = tables[table]
        counts = key_test_counts(df, column).first()
        for test, failing in (("unique", check_unique), ("not_null", check_not_null)):
            failures = int(counts[test])
            if failures and failures_root:
                path = f"{failures_root.rstrip('/')}/{run}/{table}__{column}__{test}"
                failing(df, column).write.parquet(path)
            rows.append((table, column, test, failures, failures == 0))
    return spark.createDataFrame(
        rows, "source_table string, column_name string, test string, failures bigint, "
              "passed boolean")


CHECK_UNIQUE_SQL = """
SELECT CAST({column} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM {table} WHERE {column} IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT * FROM {table} WHERE {column} IS NULL
"""

RUN_SOURCE_TESTS_SQL = """
SELECT *, failures = 0 AS passed FROM (
SELECT 'subscription_stats' AS source_table, 'subscription_id' AS column_name,
       'unique' AS test,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT subscription_id FROM subscription_stats
        WHERE subscription_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'subscription_stats', 'subscription_id', 'not_null',
       (SELECT CAST(count(*) AS BIGINT) FROM subscription_stats WHERE subscription_id IS NULL)
UNION ALL
SELECT 'user_invoices', 'user_invoice_id', 'unique',
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT user_invoice_id FROM user_invoices
        WHERE user_invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'user_invoices', 'user_invoice_id', 'not_null',
       (SELECT CAST(count(*) AS BIGINT) FROM user_invoices WHERE user_invoice_id IS NULL)
UNION ALL
SELECT 'coupons', 'id', 'unique',
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT id FROM coupons
        WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'coupons', 'id', 'not_null',
       (SELECT CAST(count(*) AS BIGINT) FROM coupons WHERE id IS NULL)
)
"""
