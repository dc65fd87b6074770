"""Behaviours kept on purpose, each pinned by a small made-up case."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import insights, marts, reports
from tests.builders import item, order, product, ts, user, warehouse

D = dt.date


def test_product_report_counts_returns_among_completed_lines_only(spark):
    # One completed line, one completed-and-returned line, one line whose status is 'returned'.
    orders = [order(1, 1, ts(2024, 1, 1)), order(2, 1, ts(2024, 1, 2)), order(3, 1, ts(2024, 1, 3), status="Returned")]
    items = [item(1, 1, 1, 10.0, ts(2024, 1, 1)), item(2, 2, 1, 10.0, ts(2024, 1, 2), returned_at=ts(2024, 1, 5)),
             item(3, 3, 1, 10.0, ts(2024, 1, 3), status="Returned", returned_at=ts(2024, 1, 6))]
    w = warehouse(spark, shop_users=[user(1)], shop_orders=orders, order_items=items, products=[product(1)])
    perf = w.table("rpt_product_analytics").collect()[0]
    dim = w.table("dim_products").collect()[0]
    assert (perf.total_units_sold, perf.total_returns) == (2, 1)
    assert (dim.total_units_sold, dim.total_returns) == (3, 2)


def test_facts_keep_product_text_as_delivered(spark):
    items = [item(1, 1, 1, 10.0, ts(2024, 1, 1))]
    w = warehouse(spark, shop_users=[user(1)], shop_orders=[order(1, 1, ts(2024, 1, 1))], order_items=items,
                  products=[product(1, category=" Tops ", name="Blue Shirt")])
    fact = w.table("fct_order_items").collect()[0]
    dim = w.table("dim_products").collect()[0]
    assert (fact.category, fact.product_name) == (" Tops ", "Blue Shirt")
    assert (dim.category, dim.product_name) == ("tops", "blue shirt")


def test_churn_totals_divide_by_current_month(spark):
    churn = spark.createDataFrame(
        [(D(2024, 2, 1), "a", 2, 0, 1, 3, 200.0, 0.0, -50.0, 100.0, 50.0, 0.0)],
        "cohort_month date, customer_segment string, active_subscribers bigint, new_subscribers bigint, "
        "churned_subscribers bigint, prior_active_subscribers bigint, total_mrr double, new_mrr double, "
        "churned_mrr double, retained_mrr double, expansion_mrr double, contraction_mrr double",
    )
    t = insights.churn_totals(churn).collect()[0]
    assert t.revenue_churn_rate == pytest.approx(50 / 200)
    assert t.net_revenue_retention_rate == pytest.approx(150 / 200)
    assert t.subscriber_churn_rate == pytest.approx(1 / 3)


def test_waterfall_beginning_leaves_out_retained_revenue(spark):
    mrr = spark.createDataFrame(
        [(D(2024, 2, 1), "retained", 50.0, 0.0, 0.0, 0.0, 0.0, 50.0),
         (D(2024, 2, 1), "expansion", 150.0, 0.0, 50.0, 0.0, 0.0, 0.0)],
        "revenue_month date, mrr_movement_type string, monthly_revenue double, new_mrr double, "
        "expansion_mrr double, contraction_mrr double, churned_mrr double, retained_mrr double",
    )
    steps = {r.step: r.amount for r in insights.mrr_waterfall(mrr).collect()}
    assert steps["Beginning MRR"] == 100.0 and steps["Net New MRR"] == 50.0
    mix = {r.movement: (r.amount, r.share) for r in insights.mrr_movement_mix(mrr).collect()}
    assert mix["Retained"] == (50.0, 0.5) and mix["Expansion"] == (50.0, 0.5)


def test_cohort_size_omits_segments_without_first_period_buyers(spark):
    retention = spark.createDataFrame(
        [(D(2024, 1, 1), "standard", 10, 0, 5, 0.5), (D(2024, 1, 1), "low_value", 20, 1, 4, 0.2)],
        "cohort_month date, customer_segment string, cohort_size bigint, period_number bigint, "
        "active_users bigint, retention_rate double",
    )
    sizes = insights.cohort_sizes(insights.retention_rollup(retention)).collect()
    assert [(r.cohort, r.cohort_size) for r in sizes] == [("2024-01", 10)]


def test_date_spine_excludes_its_end(spark):
    days = marts.dim_date(spark)
    assert days.count() == 4747
    last = days.orderBy(days.date_day.desc()).first()
    assert last.date_day == D(2030, 12, 30) and len(last.date_id) == 32
    first = days.orderBy("date_day").first()
    assert (first.day_of_week, first.day_of_week_name, first.is_weekend) == (2, "Monday", False)


def test_two_segments_in_one_month_are_ordered_by_segment(spark):
    # An incremental history can hold a user under two segments in one month.
    fct = spark.createDataFrame(
        [(1, True, D(2024, 1, 1), "high_value", D(2023, 1, 1), 10.0),
         (1, True, D(2024, 1, 1), "standard", D(2023, 1, 1), 20.0),
         (1, True, D(2024, 2, 1), "standard", D(2023, 1, 1), 20.0)],
        "user_id bigint, is_completed boolean, billing_month date, customer_segment string, cohort_month date, "
        "order_revenue double",
    )
    rows = {(r.revenue_month, r.customer_segment): r for r in reports.mrr_movements(fct).collect()}
    assert rows[(D(2024, 1, 1), "high_value")].mrr_movement_type == "new"
    assert rows[(D(2024, 1, 1), "standard")].mrr_movement_type == "expansion"
    assert rows[(D(2024, 2, 1), "standard")].mrr_movement_type == "retained"
    assert (D(2024, 2, 1), "high_value") not in rows


def test_status_counts_any_order_not_only_completed(spark):
    # A user whose only order was cancelled long ago is churned, not never_ordered.
    w = warehouse(spark, D(2024, 6, 1), shop_users=[user(1)], shop_orders=[order(1, 1, ts(2023, 1, 1), status="Cancelled")])
    r = w.table("dim_users").collect()[0]
    assert (r.total_orders, r.completed_orders, r.subscriber_status, r.is_subscriber) == (1, 0, "churned", False)
