"""Lenient conversion of source tables and text exports."""

from __future__ import annotations

import datetime as dt

import pytest

from martlake.sources.tables import conform
from martlake.sources.text_export import import_text


def test_text_export_with_unreadable_values(spark, tmp_path):
    # Made up for this test: cells that a careless export may hold.
    lines = [" order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value,Pickup_TIME,remark",
             "a,2.0,p,s,2023-01-02 03:04:05, 1.5 ,1e1,2023-01-02T03:04:05+01:00,fine",
             "a,2.5, p\t,,2023-01-02,nan,1d,unknown,",
             "b,9007199254740993,p,s,soon,n/a,-.5,2023-01-02,\"x, \"\"y\"\"\"",
             "b,9007199254740993,p,s,soon,n/a,-.5,2023-01-02,\"x, \"\"y\"\"\""]
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    rows, unreadable = import_text(spark, str(tmp_path / "lines.csv"), "order_items", str(tmp_path / "out"))
    at = lambda *x: dt.datetime(*x)
    assert [tuple(r) for r in rows.collect()] == [
        ("a", 2, "p", "s", at(2023, 1, 2, 3, 4, 5), 1.5, 10.0, at(2023, 1, 2, 2, 4, 5), "fine"),
        ("a", None, "p", None, at(2023, 1, 2), None, None, None, None),
        *[("b", 9007199254740993, "p", "s", None, None, -0.5, at(2023, 1, 2), 'x, "y"')] * 2]
    assert {c: n for c, n in unreadable.items() if n} == {"order_item_id": 1, "shipping_limit_date": 2, "price": 3, "freight_value": 1, "Pickup_TIME": 1}
    assert spark.read.parquet(str(tmp_path / "out" / "staged")).count() == 1


def test_missing_key_and_fractions(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 2.5)], "order_id string, order_item_id double")
    assert [r["order_item_id"] for r in conform(df, "order_items").collect()] == [2, None]
    with pytest.raises(ValueError, match="order_item_id"):
        conform(df.drop("order_item_id"), "order_items")
