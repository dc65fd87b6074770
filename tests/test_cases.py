"""Hand-worked cases: small made-up inputs whose results were derived by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import reports
from tests.builders import item, order, product, ts, user, warehouse

D = dt.date


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.fixture(scope="module")
def mrr_case(spark):
    # Users 1 and 2 buy in Jan/Feb/Apr 2024; user 3 only has a cancelled order.
    users = [user(1), user(2), user(3)]
    orders = [
        order(10, 1, ts(2024, 1, 5)), order(11, 1, ts(2024, 2, 5)), order(12, 1, ts(2024, 4, 5)),
        order(20, 2, ts(2024, 1, 6)), order(21, 2, ts(2024, 2, 6)),
        order(30, 3, ts(2024, 1, 7), status="Cancelled"),
    ]
    items = [
        item(100, 10, 1, 100.0, ts(2024, 1, 5)), item(110, 11, 1, 150.0, ts(2024, 2, 5)),
        item(120, 12, 1, 120.0, ts(2024, 4, 5)), item(200, 20, 2, 50.0, ts(2024, 1, 6)),
        item(210, 21, 2, 50.0, ts(2024, 2, 6)), item(300, 30, 3, 80.0, ts(2024, 1, 7), status="Cancelled"),
    ]
    return warehouse(spark, D(2024, 6, 1), shop_users=users, shop_orders=orders, order_items=items,
                     products=[product(1)])


def test_mrr_movements(mrr_case):
    rows = by(mrr_case.table("rpt_mrr").collect(), "revenue_month", "user_id")
    expected = {
        (D(2024, 1, 1), 1): (100, None, "new", 100),
        (D(2024, 1, 1), 2): (50, None, "new", 50),
        (D(2024, 2, 1), 1): (150, 100, "expansion", 50),
        (D(2024, 2, 1), 2): (50, 50, "retained", 0),
        (D(2024, 3, 1), 1): (0, 150, "churned", -150),
        (D(2024, 3, 1), 2): (0, 50, "churned", -50),
        (D(2024, 4, 1), 1): (120, 150, "contraction", -30),
        (D(2024, 5, 1), 1): (0, 120, "churned", -120),
    }
    assert set(rows) == set(expected)
    for k, (rev, prior, kind, delta) in expected.items():
        r = rows[k]
        assert (r.monthly_revenue, r.prior_month_revenue, r.mrr_movement_type, r.mrr_delta) == (rev, prior, kind, delta)
    assert rows[(D(2024, 2, 1), 2)].retained_mrr == 50
    assert rows[(D(2024, 3, 1), 1)].churned_mrr == -150


def test_churn_and_health(mrr_case):
    health = {r.revenue_month: r for r in mrr_case.table("rpt_subscription_health").collect()}
    expected = {
        D(2024, 1, 1): (150, 2, None, None, None, 75, 150),
        D(2024, 2, 1): (200, 2, 0.0, 0.0, 2 / 3, 100, 50),
        D(2024, 3, 1): (0, 0, 1.0, 1.0, 0.0, None, -200),
        D(2024, 4, 1): (120, 1, None, None, None, 120, 120),
        D(2024, 5, 1): (0, 0, 1.0, 1.0, 0.0, None, -120),
    }
    assert set(health) == set(expected)
    for m, (mrr, active, sub_churn, rev_churn, nrr, arpu, net_new) in expected.items():
        h = health[m]
        got = (h.total_mrr, h.active_subscribers, h.subscriber_churn_rate, h.revenue_churn_rate,
               h.net_revenue_retention_rate, h.arpu, h.net_new_mrr)
        assert got[:2] == (mrr, active)
        for a, b in zip(got[2:], (sub_churn, rev_churn, nrr, arpu, net_new)):
            assert (a is None and b is None) or a == pytest.approx(b)
    # Per segment: user 1 (370 lifetime) is standard, user 2 (100) low value.
    churn = {(r.cohort_month, r.customer_segment): r for r in mrr_case.table("rpt_churn").collect()}
    assert churn[(D(2024, 2, 1), "standard")].net_revenue_retention_rate == pytest.approx(0.5)
    assert churn[(D(2024, 2, 1), "low_value")].net_revenue_retention_rate == pytest.approx(1.0)
    assert churn[(D(2024, 3, 1), "standard")].subscriber_churn_rate == pytest.approx(1.0)
    assert churn[(D(2024, 2, 1), "standard")].prior_active_subscribers == 1


def test_lifetime_value_and_rfm(spark):
    orders = [order(1, 7, ts(2024, 1, 31)), order(2, 7, ts(2024, 2, 1)), order(3, 7, ts(2024, 4, 1))]
    items = [item(11, 1, 7, 100.0, ts(2024, 1, 31)), item(12, 2, 7, 150.0, ts(2024, 2, 1)),
             item(13, 3, 7, 120.0, ts(2024, 4, 1))]
    w = warehouse(spark, D(2024, 5, 1), shop_users=[user(7), user(8)], shop_orders=orders, order_items=items,
                  products=[product(1)])
    rows = by(w.table("rpt_customer_ltv").collect(), "user_id")
    r = rows[(7,)]
    assert r.tenure_months == 3
    assert r.avg_order_value == pytest.approx(370 / 3)
    assert r.orders_per_month == pytest.approx(1.0)
    assert r.predicted_12m_ltv == pytest.approx(1480)
    assert (r.rfm_recency_score, r.rfm_frequency_score, r.rfm_monetary_score) == (5, 2, 3)
    assert r.avg_days_between_orders == pytest.approx(30.5)
    assert (r.customer_segment, r.subscriber_status) == ("standard", "active")
    n = rows[(8,)]
    assert n.days_since_last_order == 9999 and n.subscriber_status == "never_ordered"
    assert n.customer_segment == "low_value"
    assert n.tenure_months is None and n.avg_order_value is None and n.predicted_12m_ltv is None
    assert (n.rfm_recency_score, n.rfm_frequency_score, n.rfm_monetary_score) == (1, 1, 1)


def test_status_and_segment_thresholds(spark):
    as_of = D(2024, 6, 30)
    last_90 = dt.datetime.combine(as_of - dt.timedelta(days=90), dt.time(12), dt.timezone.utc)
    last_91 = dt.datetime.combine(as_of - dt.timedelta(days=91), dt.time(12), dt.timezone.utc)
    orders = [order(1, 1, last_90), order(2, 2, last_91), order(3, 3, last_90)]
    items = [item(1, 1, 1, 149.99, last_90), item(2, 2, 2, 150.0, last_91), item(3, 3, 3, 500.0, last_90)]
    w = warehouse(spark, as_of, shop_users=[user(1), user(2), user(3)], shop_orders=orders, order_items=items,
                  products=[product(1)])
    rows = by(w.table("dim_users").collect(), "user_id")
    assert rows[(1,)].subscriber_status == "active" and rows[(2,)].subscriber_status == "churned"
    assert [rows[(k,)].customer_segment for k in (1, 2, 3)] == ["low_value", "standard", "high_value"]


def test_cohort_retention(spark):
    users = [user(k, created=ts(2024, 1, 2)) for k in (1, 2, 3, 4)]
    orders = [order(1, 1, ts(2024, 1, 10)), order(2, 2, ts(2024, 1, 11)), order(3, 3, ts(2024, 3, 3))]
    items = [item(k, k, u, 10.0, t) for k, u, t in ((1, 1, ts(2024, 1, 10)), (2, 2, ts(2024, 1, 11)), (3, 3, ts(2024, 3, 3)))]
    w = warehouse(spark, shop_users=users, shop_orders=orders, order_items=items, products=[product(1)])
    rows = by(w.table("rpt_cohort_retention").collect(), "period_number")
    assert set(rows) == {(0,), (2,)}
    assert rows[(0,)].retention_rate == pytest.approx(0.5) and rows[(2,)].retention_rate == pytest.approx(0.25)
    assert rows[(2,)].activity_month == D(2024, 3, 1) and rows[(0,)].cohort_size == 4


def test_product_rank_ties(spark):
    orders = [order(k, 1, ts(2024, 1, k)) for k in (1, 2, 3)]
    items = [item(k, k, 1, p, ts(2024, 1, k), product=k) for k, p in ((1, 100.0), (2, 100.0), (3, 50.0))]
    w = warehouse(spark, shop_users=[user(1)], shop_orders=orders, order_items=items,
                  products=[product(1), product(2), product(3)])
    ranks = {r.product_id: r.overall_revenue_rank for r in w.table("rpt_product_analytics").collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}


def test_order_revenue_repeats_per_category(spark):
    orders = [order(1, 1, ts(2024, 1, 1))]
    items = [item(1, 1, 1, 30.0, ts(2024, 1, 1), product=1), item(2, 1, 1, 70.0, ts(2024, 1, 1), product=2)]
    w = warehouse(spark, shop_users=[user(1)], shop_orders=orders, order_items=items,
                  products=[product(1, category="Tops"), product(2, category="Jeans")])
    rows = w.table("rpt_revenue_by_segment").collect()
    assert sorted((r.category, r.total_revenue) for r in rows) == [("Jeans", 100.0), ("Tops", 100.0)]


def test_clean_users_bands_and_channels(spark):
    users = [user(1, age=24, traffic_source="SEARCH"), user(2, age=25, traffic_source="Podcast"), user(3, age=40),
             user(4, age=55, traffic_source=" Organic"), user(5, age=None, traffic_source=None)]
    rows = by(warehouse(spark, shop_users=users).table("slv_users").collect(), "user_id")
    assert [rows[(k,)].age_band for k in range(1, 6)] == ["gen_z", "millennial", "gen_x", "boomer_plus", "boomer_plus"]
    assert [rows[(k,)].acquisition_channel for k in (1, 2, 4, 5)] == ["paid_search", "unknown", "unknown", "unknown"]
    assert rows[(1,)].is_paid_acquisition is True and rows[(2,)].is_paid_acquisition is False


def test_clean_orders_hours_and_status(spark):
    o = order(1, 1, ts(2024, 1, 1, 10, 59), status=" Complete\t")
    o["shipped_at"] = ts(2024, 1, 1, 11, 1)
    r = warehouse(spark, shop_orders=[o]).table("slv_orders").collect()[0]
    assert r.hours_to_ship == 0 and r.status == "complete" and r.is_completed and not r.is_refunded


def test_unit_cost_falls_back_to_catalogue(spark):
    items = [item(1, 1, 1, 0.0, ts(2024, 1, 1), inventory_item_id=999)]
    r = warehouse(spark, order_items=items, products=[product(1, cost=4.0)]).table("slv_order_items").collect()[0]
    assert r.unit_cost == 4.0 and r.gross_margin == -4.0 and r.gross_margin_pct is None


def test_snapshot_versions(spark, scratch_dir):
    from ledgerline.plans import refresh

    path = f"{scratch_dir}/snap_case"
    base = [user(1, city="a"), user(2, age=20), user(3)]
    w1 = warehouse(spark, shop_users=base).table("slv_users")
    refresh.snapshot_table(spark, path, "snap_users", w1, ts(2024, 1, 1))
    changed = [user(1, city="b"), user(2, age=60)]  # city changes; only the age band changes; user 3 vanishes
    w2 = warehouse(spark, shop_users=changed).table("slv_users")
    refresh.snapshot_table(spark, path, "snap_users", w2, ts(2024, 2, 1))
    w3 = warehouse(spark, shop_users=changed + [user(3)]).table("slv_users")
    refresh.snapshot_table(spark, path, "snap_users", w3, ts(2024, 3, 1))
    hist = refresh.snapshot_table(spark, path, "snap_users", w3, ts(2024, 3, 1)).collect()
    versions = sorted((r.user_id, r.valid_from.month, r.valid_to.month if r.valid_to else None) for r in hist)
    assert versions == [(1, 1, 2), (1, 2, None), (2, 1, None), (3, 1, 2), (3, 3, None)]
    assert len({r.scd_id for r in hist}) == len(hist)
    open_per_user = {}
    for r in hist:
        if r.valid_to is None:
            open_per_user[r.user_id] = open_per_user.get(r.user_id, 0) + 1
    assert set(open_per_user.values()) == {1}


def test_session_straddling_the_cutoff(spark, scratch_dir):
    from ledgerline.plans import refresh
    from ledgerline.sources import sinks

    events = [
        {"id": 1, "user_id": 1, "sequence_number": 1, "session_id": "s1", "event_type": "home", "traffic_source": "Email",
         "browser": "Firefox", "created_at": ts(2024, 1, 6, 23, 50)},
        {"id": 2, "user_id": 1, "sequence_number": 2, "session_id": "s1", "event_type": "purchase",
         "traffic_source": "Email", "browser": "Firefox", "created_at": ts(2024, 1, 7, 0, 10)},
    ]
    w = warehouse(spark, D(2024, 1, 10), shop_users=[user(1)], web_events=events)
    full = w.table("fct_user_sessions").collect()[0]
    assert (full.num_events, full.session_duration_sec, full.session_date) == (2, 1200, D(2024, 1, 6))
    path = f"{scratch_dir}/sessions_case"
    sinks.write_table(w.table("fct_user_sessions"), path, ("session_date",))
    batch = refresh.sessions_batch(w, D(2024, 1, 7))
    merged = refresh.merge_fact(spark, path, "fct_user_sessions", batch, ["session_sk"], scratch_dir).collect()
    assert len(merged) == 1
    m = merged[0]
    assert (m.num_events, m.session_duration_sec, m.session_date, m.converted) == (1, 0, D(2024, 1, 7), True)


def test_first_non_null_attributes(spark):
    events = [
        {"id": 1, "user_id": None, "sequence_number": 2, "session_id": "g", "event_type": " CART ", "browser": "Safari",
         "created_at": ts(2024, 1, 1, 0, 1)},
        {"id": 2, "user_id": None, "sequence_number": 1, "session_id": "g", "event_type": "product", "browser": None,
         "city": "Oslo", "created_at": ts(2024, 1, 1, 0, 0)},
    ]
    r = warehouse(spark, web_events=events).table("fct_user_sessions").collect()[0]
    assert r.user_id is None and r.user_sk is None
    assert (r.browser, r.city, r.product_views, r.cart_adds) == ("Safari", "Oslo", 1, 1)


def test_cadence_matches_pairwise_gaps(spark):
    dates = [ts(2024, 1, 1), ts(2024, 1, 1), ts(2024, 1, 9), ts(2024, 3, 1)]
    orders = [order(k, 1, t) for k, t in enumerate(dates)]
    w = warehouse(spark, shop_users=[user(1)], shop_orders=orders)
    got = reports.order_cadence(w.table("fct_orders")).collect()[0].avg_days_between_orders
    days = sorted(t.date() for t in dates)
    gaps = [(b - a).days for a, b in zip(days, days[1:])]
    assert got == pytest.approx(sum(gaps) / len(gaps))
