"""Reading sources: declared columns typed, extras kept only for open sources."""

from __future__ import annotations

from functools import partial

import pytest

from subledger.sources import SOURCE_SCHEMAS, Sources, conform

# Rows made up for a test hold only the columns that it needs.
conform = partial(conform, complete=False)


def test_open_source_keeps_extra_columns_and_casts_declared_ones(spark):
    raw = spark.createDataFrame([(1, "2", "usd ")],
                                "user_invoice_id int, user_id string, currency string")
    out = conform(raw, "user_invoices")
    types = dict((f.name, f.dataType.simpleString()) for f in out.schema.fields)
    assert types["user_invoice_id"] == "bigint" and types["user_id"] == "bigint"
    assert types["currency"] == "string"
    assert out.columns[:3] == ["user_invoice_id", "user_id", "currency"]
    assert types["refund_amount"] == "bigint" and types["timestamp"] == "timestamp_ntz"
    assert out.first()["refund_amount"] is None and out.first()["currency"] == "usd "


def test_closed_source_drops_unknown_columns(spark):
    raw = spark.createDataFrame([("c1", "x")], "id string, surprise string")
    out = conform(raw, "coupons")
    assert "surprise" not in out.columns
    assert set(out.columns) == {f.name for f in SOURCE_SCHEMAS["coupons"].fields}


def test_sources_resolve_tables_before_folders_and_read_once(spark, sf001):
    spark.createDataFrame([(7,)], "id bigint").createOrReplaceTempView("src_coupons_small")
    src = Sources(spark, sf001, tables={"coupons": "src_coupons_small"}, complete=False)
    assert src.coupons.count() == 1
    assert src.user_invoices is src.user_invoices
    with pytest.raises(ValueError):
        Sources(spark)
    with pytest.raises(KeyError):
        Sources(spark, tables={"coupons": "src_coupons_small"}, complete=False).read("user_invoices")


def test_cluster_settings_scale_with_input():
    from subledger.session import cluster_settings
    small = cluster_settings(10 * 2 ** 30, 400)
    large = cluster_settings(100 * 10 ** 12, 4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 800
    assert int(large["spark.sql.shuffle.partitions"]) == -(-100 * 10 ** 12 // (256 * 2 ** 20))
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 2 ** 20)
