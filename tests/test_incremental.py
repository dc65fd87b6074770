"""Partition reloads, keyed merges and snapshots: the right partitions change and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from ledgerline.config import RunContext
from ledgerline.plans import jobs, refresh
from ledgerline.sources import sinks
from tests.builders import table, ts

UTC = dt.timezone.utc


def test_lookback_reloads_only_recent_partitions(spark, scratch_dir, tmp_path):
    # Made-up orders on 2024-01-05 .. 2024-01-08; the run on 01-10 reloads 01-07 onwards.
    root = str(tmp_path / "src")
    os.makedirs(root)
    rows = [{"order_id": k, "user_id": 1, "status": "Complete", "created_at": ts(2024, 1, k, 12)} for k in (5, 6, 7, 8)]
    table(spark, "shop_orders", rows).write.parquet(f"{root}/shop_orders.parquet")
    path = f"{scratch_dir}/brz_orders-{uuid.uuid4().hex}"
    r0 = RunContext("r0", dt.datetime(2024, 1, 9, tzinfo=UTC))
    r1 = RunContext("r1", dt.datetime(2024, 1, 10, tzinfo=UTC))
    jobs.incremental_load(spark, root, "brz_orders", path, r0.run_ts, r0, full=True)
    # The source changes on 01-06 and 01-07 (status updates arrive).
    changed = [dict(r, status="Returned") if r["order_id"] in (6, 7) else r for r in rows]
    table(spark, "shop_orders", changed).write.mode("overwrite").parquet(f"{root}/shop_orders.parquet")
    once = jobs.incremental_load(spark, root, "brz_orders", path, dt.date(2024, 1, 10), r1).collect()
    got = {r.order_id: (r.status, r._run_id) for r in once}
    assert got == {5: ("Complete", "r0"), 6: ("Complete", "r0"), 7: ("Returned", "r1"), 8: ("Complete", "r1")}
    twice = jobs.incremental_load(spark, root, "brz_orders", path, dt.date(2024, 1, 10), r1).collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, once))


def test_merge_upsert_moves_keys_and_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/merge-{uuid.uuid4().hex}"
    d = dt.date
    first = spark.createDataFrame([(1, "a", d(2024, 1, 1)), (2, "b", d(2024, 1, 1)), (3, "c", d(2024, 1, 2))],
                                  "k bigint, v string, day date")
    sinks.write_table(first, path, ("day",))
    # Key 3 moves from 01-02 (its only row) to 01-03; key 4 is new; key 1 changes in place.
    batch = spark.createDataFrame([(1, "A", d(2024, 1, 1)), (3, "C", d(2024, 1, 3)), (4, "d", d(2024, 1, 3))],
                                  "k bigint, v string, day date")
    sinks.merge_upsert(spark, path, batch, ["k"], "day", (), scratch_dir)
    after = sorted(map(tuple, sinks.read_table(spark, path, first.schema).select("k", "v", "day").collect()))
    assert after == [(1, "A", d(2024, 1, 1)), (2, "b", d(2024, 1, 1)), (3, "C", d(2024, 1, 3)), (4, "d", d(2024, 1, 3))]
    sinks.merge_upsert(spark, path, batch, ["k"], "day", (), scratch_dir)
    again = sorted(map(tuple, sinks.read_table(spark, path, first.schema).select("k", "v", "day").collect()))
    assert again == after


def test_schema_drift_fails_before_merge(spark, scratch_dir):
    import pytest

    from ledgerline.operators.quality import ContractViolation

    path = f"{scratch_dir}/drift-{uuid.uuid4().hex}"
    base = spark.createDataFrame([(1, "x", dt.date(2024, 1, 1))], "order_id bigint, v string, order_date date")
    sinks.write_table(base, path, ("order_date",))
    drifted = base.withColumn("v", F.lit(1))
    with pytest.raises(ContractViolation):
        refresh.merge_fact(spark, path, "fct_orders", drifted, ["order_id"], scratch_dir)
    assert sinks.read_table(spark, path).count() == 1


def test_staging_folders_are_removed_after_a_merge(spark, tmp_path):
    from ledgerline.sources.sinks import remove_staging

    # The test session has a checkpoint folder, so stage by hand the way ``staged`` does without one.
    path = f"{tmp_path}/_staging/manual"
    spark.createDataFrame([(1, "a")], "k bigint, v string").write.parquet(path)
    remove_staging(spark, path)
    assert not os.path.exists(path)
    remove_staging(spark, str(tmp_path))  # not a staging folder: left alone
    assert os.path.exists(str(tmp_path))
