"""The event log table as made-up deliveries arrive."""

from __future__ import annotations

import datetime as dt

import pytest

from subledger.plans import event_log

AT = dt.datetime(2025, 3, 1, 23, 59)
LATER = dt.datetime(2025, 3, 9)
COLUMNS = ("id long, user_id long, event string, event_data string, timestamp timestamp_ntz, "
           "publication_id long, received_at timestamp_ntz")

FIRST = [(1, 1, "Open", "{}", AT, 7, LATER), (1, 1, "Open", "{}", AT, 7, AT), (1, 1, "Open", "{ }", AT, 7, AT),
         (2, None, None, None, None, None, LATER), (3, 2, "Open", None, AT + dt.timedelta(9), None, None)]
SECOND = [(1, 1, "Open", "{}", AT, 7, None), (3, 2, "Open", None, AT + dt.timedelta(9), None, LATER),
          (4, 3, "Late", "{}", AT - dt.timedelta(30), 7, LATER), (5, 1, "Open", "{}", AT, 7, LATER),
          (2, None, None, None, None, None, AT)]


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/subscription_events.parquet")
    return str(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("order", [(FIRST, SECOND), (SECOND, FIRST)])
def test_deliveries_in_any_order_equal_a_full_rebuild(spark, tmp_path, order):
    both = deliver(spark, tmp_path / "both", FIRST + SECOND)
    expected = rows_of(event_log.build_event_log_table(spark, both, str(tmp_path / "whole")))
    undated = rows_of(spark.table("quarantine.undated_subscription_events"))
    assert len(expected) == 5 and len(undated) == 1 and undated[0][-1] == AT

    target = str(tmp_path / "grown")
    event_log.build_event_log_table(spark, deliver(spark, tmp_path / "a", order[0]), target)
    later = deliver(spark, tmp_path / "b", order[1])
    for _ in range(2):
        assert rows_of(event_log.add_events(spark, later, target)) == expected
    assert rows_of(spark.table("core.fct_subscription_events")) == expected
    assert rows_of(spark.table("quarantine.undated_subscription_events")) == undated


def test_a_failed_run_changes_nothing(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "log")
    before = rows_of(event_log.build_event_log_table(spark, deliver(spark, tmp_path / "a", FIRST), target))
    later = deliver(spark, tmp_path / "b", SECOND)
    publish = event_log.publish_table

    def lost(spark, df, *table, root):
        if table == event_log.DAYS:
            raise RuntimeError("lost before the run was made visible")
        return publish(spark, df, *table, root=root)

    monkeypatch.setattr(event_log, "publish_table", lost)
    with pytest.raises(RuntimeError):
        event_log.add_events(spark, later, target)
    assert rows_of(event_log.read_event_log(spark, target)) == before
    monkeypatch.undo()
    assert len(rows_of(event_log.add_events(spark, later, target))) == 5
