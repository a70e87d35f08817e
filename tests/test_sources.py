"""CSV dialect edge cases and the storage layouts."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from golden import golden_store
from pyspark.sql import functions as F

from souk import Store
from souk.plans import reports
from souk.sources import csv_io
from souk.sources.layout import (
    layout_customers,
    layout_orders,
    read_orders_layout,
    write_orders_layout,
)
from souk.sources.schemas import SCHEMAS

HEADER = "category_id,category_name"


def _write(folder, name, text: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(text)


def test_crlf_and_lf_read_the_same(spark, scratch_dir):
    body = [HEADER, '1,Audio', '2,"A, ""B"""', '3,""', '4,', '5, padded ']
    _write(f"{scratch_dir}/lf", "part.csv", "\n".join(body).encode() + b"\n")
    _write(f"{scratch_dir}/crlf", "part.csv", "\r\n".join(body).encode() + b"\r\n")
    lf, _ = csv_io.read_csv_table(spark, f"{scratch_dir}/lf", "categories")
    crlf, _ = csv_io.read_csv_table(spark, f"{scratch_dir}/crlf", "categories")
    want = [(1, "Audio"), (2, 'A, "B"'), (3, ""), (4, None), (5, " padded ")]
    assert sorted(map(tuple, lf.collect())) == want
    assert sorted(map(tuple, crlf.collect())) == want


def test_malformed_line_is_set_aside_with_its_text(spark, scratch_dir):
    # A made-up file with one deliberately broken line.
    _write(scratch_dir, "part.csv", f"{HEADER}\n1,Audio\nzz,Kitchen\n".encode())
    rows, bad = csv_io.read_csv_table(spark, scratch_dir, "categories")
    assert [tuple(r) for r in rows.collect()] == [(1, "Audio")]
    assert [r.raw_line for r in bad.collect()] == ["zz,Kitchen"]


def test_wrong_header_fails(spark, scratch_dir):
    # A categories file under another table's name: its header gives it away.
    _write(scratch_dir, "part.csv", f"{HEADER}\n1,Audio\n".encode())
    with pytest.raises(Exception, match="header|schema"):
        rows, _ = csv_io.read_csv_table(spark, scratch_dir, "sellers")
        rows.collect()


def test_header_only_gives_an_empty_table(spark, scratch_dir):
    _write(scratch_dir, "part.csv", f"{HEADER}\n".encode())
    rows, bad = csv_io.read_csv_table(spark, scratch_dir, "categories")
    assert rows.count() == 0 and bad.count() == 0
    assert rows.schema == SCHEMAS["categories"]


def test_round_trip_keeps_every_value(spark, scratch_dir):
    ts = dt.datetime(2024, 6, 1, 10, 11, 12, 345678)
    rows = [(1, 2, ts, " Delivered\t", "", D("0.10")), (1, 2, ts, " Delivered\t", "", D("0.10")),
            (3, None, None, None, 'say "hi", ok', None), (4, 5, ts, "ünïcødé ✓", "x\ny", D("-1.00"))]
    df = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    csv_io.write_csv_table(df, f"{scratch_dir}/orders")
    back, bad = csv_io.read_csv_table(spark, f"{scratch_dir}/orders", "shop_orders")
    assert bad.count() == 0
    assert csv_io.mismatched_rows(df, back).count() == 0


def _scan_rows(spark, df):
    """Rows the Parquet scan produced for ``df`` (run without adaptive execution)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    total = 0
    for i in range(leaves.size()):
        metrics = leaves.apply(i).metrics()
        if metrics.contains("numOutputRows"):
            total += metrics.apply("numOutputRows").value()
    return total


def test_orders_layout_prunes_folders_and_row_groups(spark, scratch_dir, data_dir):
    orders = spark.read.parquet(os.path.join(data_dir, "sf0.01", "shop_orders.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("parquet.block.size", str(16 * 1024))
    spark.sparkContext._jsc.hadoopConfiguration().set("parquet.block.size", str(16 * 1024))
    try:
        back = layout_orders(orders, f"{scratch_dir}/orders")
        assert back.columns == SCHEMAS["shop_orders"].fieldNames() + ["order_day"]
        assert back.count() == orders.distinct().count()
        laid = spark.read.parquet(f"{scratch_dir}/orders")
        wanted = laid.where((F.col("order_status") == "delivered")
                            & (F.col("payment_method") == "cod")
                            & F.col("order_day").between("2024-06-01", "2024-06-30"))
        scanned = _scan_rows(spark, wanted)
        assert 0 < wanted.count() <= scanned < orders.count() / 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.sparkContext._jsc.hadoopConfiguration().unset("parquet.block.size")


def test_orders_layout_keeps_empty_and_unknown_statuses(spark, scratch_dir):
    ts = dt.datetime(2024, 1, 1)
    rows = [(1, 1, ts, "", "cod", D("1")), (2, 1, ts, None, "COD ", D("1")),
            (3, 1, ts, "Lost", "gift card", D("1"))]
    back = layout_orders(spark.createDataFrame(rows, SCHEMAS["shop_orders"]),
                         f"{scratch_dir}/o")
    got = sorted((r.order_id, r.order_status, r.payment_method) for r in back.collect())
    assert got == [(1, "", "cod"), (2, None, "cod"), (3, "lost", "gift card")]


def test_customers_layout_clusters_by_city(spark, scratch_dir):
    customers = golden_store(spark).raw("customers")
    back = layout_customers(customers, f"{scratch_dir}/c")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, customers.distinct().collect()), key=repr)


def test_dashboard_on_the_layout_gives_the_same_cities(spark, scratch_dir, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    store = Store.open(spark, root)
    write_orders_layout(store.raw("shop_orders"), f"{scratch_dir}/orders")
    laid = store.with_table("shop_orders", read_orders_layout(spark, f"{scratch_dir}/orders"))
    assert reports.city_revenue(laid).collect() == reports.city_revenue(store).collect()


def test_an_opened_store_keeps_tasks_small_unless_the_session_has_a_size(spark, scratch_dir):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        Store.open(spark, scratch_dir)
        assert spark.conf.get(key) == "8m"
        spark.conf.set(key, "32m")
        Store.open(spark, scratch_dir)
        assert spark.conf.get(key) == "32m"
    finally:
        spark.conf.set(key, before)
