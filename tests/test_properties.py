"""Properties over generated inputs (every generated row is made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import history, reports
from tests.conftest import data_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

MONTHS = [dt.date(2024, m, 1) for m in range(1, 13)]
ORDER = st.tuples(
    st.integers(1, 6),                       # user
    st.sampled_from(MONTHS),                 # billing month
    st.booleans(),                           # completed
    st.integers(0, 50_000).map(lambda c: c / 100),  # revenue with cents
)


@SETTINGS
@given(st.lists(ORDER, min_size=1, max_size=40))
def test_recurring_revenue_adds_up_to_completed_revenue(spark, orders):
    rows = [(u, done, m, "s", dt.date(2023, 1, 1), rev) for u, m, done, rev in orders]
    fct = spark.createDataFrame(rows, "user_id bigint, is_completed boolean, billing_month date, customer_segment string, "
                                      "cohort_month date, order_revenue double")
    mrr = reports.mrr_movements(fct).collect()
    got = sum(Decimal(str(r.monthly_revenue)) for r in mrr if r.mrr_movement_type != "churned")
    want = sum(Decimal(str(rev)) for _, _, done, rev in orders if done)
    assert got == want
    per_user_month = {}
    for r in mrr:
        key = (r.user_id, r.revenue_month)
        per_user_month[key] = per_user_month.get(key, 0) + 1
    assert max(per_user_month.values(), default=1) == 1
    for r in mrr:
        movements = [r.new_mrr, r.expansion_mrr, r.contraction_mrr, r.churned_mrr, r.retained_mrr]
        assert sum(1 for v in movements if v != 0) <= 1


USER_ROW = st.tuples(st.integers(1, 8), st.sampled_from(["a", "b", None]))


@SETTINGS
@given(st.lists(st.lists(USER_ROW, max_size=8, unique_by=lambda t: t[0]), min_size=1, max_size=4))
def test_snapshots_keep_one_open_version_and_are_idempotent(spark, batches):
    schema = ("user_id bigint, email string, first_name string, last_name string, state string, city string, "
              "country string, raw_traffic_source string, acquisition_channel string, age_band string, "
              "cohort_month date, created_at timestamp")
    hist = None
    for i, batch in enumerate(batches):
        rows = [(uid, "e", "f", "l", "s", city, "c", "src", "ch", "band", None, None) for uid, city in batch]
        current = spark.createDataFrame(rows, schema)
        run_ts = dt.datetime(2024, 1 + i, 1, tzinfo=dt.timezone.utc)
        new = history.snapshot_users(hist, current, run_ts)
        hist = spark.createDataFrame(new.collect(), new.schema)
        again = history.snapshot_users(hist, current, run_ts).collect()
        assert sorted(map(tuple, again), key=str) == sorted(map(tuple, hist.collect()), key=str)
        open_keys = [r.user_id for r in hist.collect() if r.valid_to is None]
        assert sorted(open_keys) == sorted(uid for uid, _ in batch)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    from ledgerline.plans.warehouse import Warehouse

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            w = Warehouse(spark, root)
            results.append(sorted(map(tuple, w.table("rpt_churn").collect()), key=str))
            results.append(sorted(map(tuple, w.table("rpt_product_analytics").collect()), key=str))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
