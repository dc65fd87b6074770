"""Builds over small made-up shops: gated tables, backfilled dates, layers over two days."""

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.operators.quality import QualityFailure
from ledgerline.plans import gate, layers, refresh
from ledgerline.plans.warehouse import LAYOUT
from ledgerline.sources import sinks
from tests.builders import CHANNELS, item, order, product, table, ts, user, warehouse

D = dt.date


def shop(price=10.0, days=(1, 2, 3)):
    return {
        "shop_users": [user(1), user(2)], "products": [product(1)],
        "shop_orders": [order(k, 1, ts(2024, 5, k)) for k in days],
        "order_items": [item(10 * k, k, 1, price, ts(2024, 5, k)) for k in days],
    }


def test_faults_skip_the_tables_that_read_them_and_fail_the_build(spark, scratch_dir):
    store = f"{scratch_dir}/gated"
    tables = ("slv_users", "slv_orders", "dim_users", "fct_orders", "rpt_mrr")
    good = warehouse(spark, **shop())
    assert {r.status for r in gate.gated_build(good, store, tables).collect()} == {"built"}
    # An order line without product: an error of the lines alone.
    later = shop(days=(1, 2, 3, 4))
    later["order_items"][0]["product_id"] = None
    later["products"][0]["name"] = None  # only a warning
    with pytest.raises(QualityFailure, match="order_items.product_id"):
        gate.gated_build(warehouse(spark, **later), store, tables)
    log = {(r.build, r.table_name): (r.failed_rules, r.status, r.row_count) for r in gate.build_log(spark, store).collect()}
    assert log[2, "slv_orders"] == (0, "built", 4) and log[2, "slv_users"] == (0, "built", 2)
    assert log[2, "dim_users"] == (1, "skipped", 2) and log[2, "fct_orders"] == (1, "skipped", 3) and log[2, "rpt_mrr"][1] == "skipped"
    report = gate.read_newest(spark, store, gate.REPORT)
    assert report.filter("status = 'error'").count() == 1 and "_run_context" in report.columns


def test_later_tables_read_the_stored_rows(spark, scratch_dir):
    store, w = f"{scratch_dir}/read_back", warehouse(spark, **shop())
    gate.gated_build(w, store, ("slv_orders", "dim_users", "fct_orders"))
    for name in ("slv_orders", "dim_users"):
        files = w.table(name).inputFiles()
        assert files and all(f"{store}/{name}/version=" in file for file in files)


def test_rows_that_break_an_assertion_fail_the_build_after_its_log(spark, scratch_dir):
    store = f"{scratch_dir}/negative"
    with pytest.raises(QualityFailure, match="check_mrr_non_negative"):
        gate.gated_build(warehouse(spark, **shop(price=-10.0)), store, ("fct_orders", "rpt_mrr"))
    assert gate.build_log(spark, store).filter("status = 'built'").count() == 2


def test_backfill_replaces_its_dates_only(spark, scratch_dir):
    path = f"{scratch_dir}/backfilled/fct_orders"
    sinks.write_table(warehouse(spark, **shop()).table("fct_orders"), path, *LAYOUT["fct_orders"])
    corrected = warehouse(spark, **shop(price=30.0, days=(1, 3, 4)))  # the order of day 2 is gone, day 4 is new
    for _ in range(2):
        got = refresh.backfill_orders(corrected, path, D(2024, 5, 2), D(2024, 5, 4))
        assert sorted((r.order_date.day, r.order_revenue) for r in got.collect()) == [(1, 10.0), (3, 30.0), (4, 30.0)]


def test_a_merge_stopped_halfway_loses_no_row(spark, scratch_dir, monkeypatch):
    path, schema = f"{scratch_dir}/halfway", "k long, v string, day date"
    sinks.write_table(spark.createDataFrame([(k, "old", D(2024, 1, k % 3 + 1)) for k in range(9)], schema), path, ("day",))
    batch = spark.createDataFrame([(0, "new", D(2024, 1, 3)), (9, "new", D(2024, 1, 2))], schema)

    def stop(rows, target, *_):
        # What replacing a date leaves when it stops between removing the old folder and moving in the new one.
        spark.createDataFrame([], "k long, v string").write.mode("overwrite").parquet(f"{target}/day=2024-01-01")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "overwrite_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            sinks.merge_upsert(spark, path, batch, ["k"], "day")
    assert sinks.read_table(spark, path).count() < 9
    for _ in range(2):
        sinks.merge_upsert(spark, path, batch, ["k"], "day")
        rows = {r.k: (r.v, r.day.day) for r in sinks.read_table(spark, path).collect()}
        assert rows == {0: ("new", 3), 9: ("new", 2)} | {k: ("old", k % 3 + 1) for k in range(1, 9)}


def test_the_dimension_reads_stored_layers(spark, scratch_dir):
    store = f"{scratch_dir}/layers"

    def day(tables):
        channels = spark.createDataFrame(CHANNELS, schemas.CHANNEL_MAP)
        return lambda name: channels if name == "traffic_source_map" else table(spark, name, tables[name])

    first = {"shop_users": [user(1), user(2), user(3)],
             "shop_orders": [order(1, 1, ts(2024, 5, 1)), order(2, 1, ts(2024, 5, 9)), order(3, 3, ts(2024, 5, 9))],
             "order_items": [item(1, 1, 1, 10.0, ts(2024, 5, 1)), item(2, 2, 1, 10.0, ts(2024, 5, 9))]}
    layers.build_user_layers(spark, day(first), store, D(2024, 5, 10))
    # User 2 moves and user 3 is gone; both lines get dearer, but the first day of May isn't read again.
    second = {"shop_users": [user(1), user(2, city="Elsewhere")], "shop_orders": first["shop_orders"],
              "order_items": [dict(i, sale_price=50.0) for i in first["order_items"]]}
    for _ in range(2):
        dim = layers.build_user_layers(spark, day(second), store, D(2024, 5, 11))
        got = sorted((r.user_id, r.city, r.total_orders, r.lifetime_revenue, r.valid_from.day) for r in dim.collect())
        assert got == [(1, "springfield", 2, 60.0, 10), (2, "elsewhere", 0, 0.0, 11)]
    assert spark.table("slv_orders").count() == 3
