"""Build telemetry on a hand-made run document (invented for the test) and on the sample tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from ledgerline.plans import jobs
from tests.conftest import data_dir

LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

DOC = {
    "metadata": {"invocation_id": "inv-1"},
    "results": [
        {"unique_id": "model.shop.fct_orders", "status": "success", "execution_time": 2.5,
         "timing": [{"started_at": "2024-05-01T10:00:00Z", "completed_at": "2024-05-01T10:00:02.5+00:00"}],
         "config": {"materialized": "incremental"},
         "adapter_response": {"job_id": "job_a", "bytes_processed": 1, "state": "DONE"}},
        {"unique_id": "test.shop.unique_fct_orders_order_id", "status": "pass", "execution_time": "1.25",
         "timing": [], "adapter_response": {"jobId": "job_b", "bytesProcessed": "2048", "state": "DONE"}},
        {"unique_id": "nodots", "status": "warn", "execution_time": "junk",
         "timing": [{"started_at": "not a time", "completed_at": "2024-05-01T10:00:09"}],
         "adapter_response": {"job_id": "", "bytes_processed": "junk"}},
    ],
}


def test_sample_run_documents(spark):
    root = data_dir("sf0.01")
    runs = spark.read.parquet(f"{root}/run_invocations.parquet")
    summary = jobs.run_summary(spark, root)
    assert summary.count() == runs.count()
    steps = jobs.run_steps_flatten(spark, root)
    assert steps.filter("model_unique_id is null").count() == 0
    check = jobs.run_totals_validation(spark, root).collect()
    assert len(check) == 1 and check[0].passed
