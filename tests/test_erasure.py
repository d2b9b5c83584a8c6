"""Deletion requests against extracts, published tables and the event log."""

from __future__ import annotations

from pyspark.sql import functions as F

from subledger.plans import erasure, event_log, history, marts
from subledger.plans.tables import complete_runs, read_table
from subledger.sources import Sources
from test_event_log import FIRST, SECOND, deliver, rows_of


def test_users_leave_every_table_and_nobody_else_does(spark, sf0001, tmp_path):
    root = str(tmp_path)
    marts.build_all_marts(spark, sf0001, target=root)
    history.build_state_history(spark, sf0001, target=root)
    users = [r[0] for r in read_table(spark, root, "reports", "rpt_coupons_performance").select("user_id").limit(3).collect()]
    before = {t: read_table(spark, root, *t) for t in erasure.PUBLISHED}
    expected = {t: rows_of(df.filter(F.col("user_id").isNull() | ~F.col("user_id").isin(users)).select(sorted(df.columns)))
                for t, df in before.items()}
    newest = {t: complete_runs(spark, root, *t)[-1] for t in before}

    report = erasure.erase_subscriber_data(spark, sf0001, [*users, users[0], None, -5], root).collect()
    assert len(report) == 6 and {r.table_name: r.users_found for r in report}["user_invoices"] == 3
    for r in report:
        assert r.rows_erased + r.rows_kept == spark.read.parquet(f"{sf0001}/{r.table_name}.parquet").count()
    for table, rows in expected.items():
        assert complete_runs(spark, root, *table)[-1] != newest[table]
        held = read_table(spark, root, *table)
        assert rows_of(held.select(sorted(held.columns))) == rows

    cleaned = Sources(spark, tables={r.table_name: f"cleaned.{r.table_name}" for r in report})
    again = erasure.erase_subscriber_data(spark, cleaned, users, str(tmp_path / "again")).collect()
    assert {(r.table_name, r.rows_erased, r.rows_kept) for r in again} == {
        (r.table_name, 0, r.rows_kept) for r in report}


def test_users_leave_the_event_log(spark, tmp_path):
    root = str(tmp_path / "log")
    rows = rows_of(event_log.build_event_log_table(spark, deliver(spark, tmp_path / "a", FIRST + SECOND), root))
    users = spark.createDataFrame([(2,), (3,)], "user_id long")
    for _ in range(2):
        event_log.erase_users(spark, users, root)
        assert rows_of(event_log.read_event_log(spark, root)) == [r for r in rows if r[2] not in (2, 3)]
