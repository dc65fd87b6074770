"""Loads that follow a stopped load, and jobs that follow a change of their sources."""

import datetime as dt
import os
import shutil

import pytest

from ledgerline.config import RunContext
from ledgerline.plans import jobs, refresh
from ledgerline.sources import sinks
from ledgerline.sources.tables import SchemaMismatch
from tests.conftest import data_dir


def test_a_stopped_first_load_is_repeated_in_full(spark, scratch_dir):
    root, path = data_dir("sf0.001"), f"{scratch_dir}/stopped_orders"
    os.makedirs(f"{path}/_temporary/0")
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").count()
    for _ in range(2):  # the second load finds a committed table and replaces recent days only
        loaded = jobs.incremental_load(spark, root, "brz_orders", path, dt.date(2024, 12, 20), RunContext())
        assert loaded.count() == orders


def test_a_stopped_snapshot_leaves_the_history(spark, scratch_dir):
    path = f"{scratch_dir}/stopped_history"
    products = jobs.slv_products(spark, data_dir("sf0.001"))
    refresh.snapshot_table(spark, path, "snap_products", products, dt.date(2024, 1, 1))
    os.makedirs(f"{path}/version=00000002/_temporary/0")
    history = refresh.snapshot_table(spark, path, "snap_products", products.filter("product_id % 2 = 0"), dt.date(2024, 2, 1))
    assert history.count() == products.count()
    assert history.filter("valid_to is not null").count() == products.filter("product_id % 2 <> 0").count()


def test_a_stopped_reload_leaves_the_earlier_rows(spark, scratch_dir):
    path = f"{scratch_dir}/stopped_reload"
    sinks.replace_by_key(spark, path, spark.createDataFrame([(1, "a"), (2, "a")], "k long, v string"), "k")
    os.makedirs(f"{path}/version=00000002/_temporary/0")
    batch = spark.createDataFrame([(2, "b"), (3, "b")], "k long, v string")
    for _ in range(2):
        assert sorted(sinks.replace_by_key(spark, path, batch, "k").collect()) == [(1, "a"), (2, "b"), (3, "b")]


def test_a_merge_refuses_repeated_keys(spark, scratch_dir):
    path = f"{scratch_dir}/repeated_keys"
    rows = spark.createDataFrame([(1, "x", "d1"), (1, "y", "d1")], "k long, v string, day string")
    with pytest.raises(sinks.RepeatedKey):
        sinks.merge_upsert(spark, path, rows, ["k"], "day", (), scratch_dir)
    assert not os.path.exists(path)


def test_jobs_see_changed_sources(spark, scratch_dir):
    root = f"{scratch_dir}/changing"
    shutil.copytree(data_dir("sf0.001"), root, copy_function=shutil.copyfile)
    os.chmod(root, 0o755)
    before = jobs.slv_orders(spark, root).count()
    more = spark.read.parquet(f"{data_dir('sf0.001')}/shop_orders.parquet").toPandas()
    more = more._append(more.assign(order_id=more.order_id + 10**9))
    more.to_parquet(f"{root}/shop_orders.parquet", coerce_timestamps="us", index=False)
    assert jobs.slv_orders(spark, root).count() == 2 * before


def test_a_load_refuses_a_source_without_a_column(spark, scratch_dir):
    root = f"{scratch_dir}/drifted"
    spark.read.parquet(f"{data_dir('sf0.001')}/shop_users.parquet").drop("age").write.parquet(f"{root}/shop_users.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.brz_users_load(spark, root)
