"""Hand-worked spells, touches, page conversions and baskets, and the quality of the learned scores."""

import datetime as dt

import pytest

from ledgerline.operators import journeys, propensity
from ledgerline.plans import jobs
from ledgerline.sources.tables import load_source
from tests.builders import item, product, table, ts
from tests.conftest import data_dir

D = dt.date
AS_OF = ts(2024, 10, 1)


def test_spells_end_after_the_segments_limit(spark):
    orders = spark.createDataFrame(
        [(1, D(2024, 1, 1), 10.0), (1, D(2024, 1, 31), 5.0), (1, D(2024, 1, 31), 1.0), (1, D(2024, 3, 2), 2.0), (2, D(2024, 10, 3), 3.0),
         (3, D(2024, 10, 2), 4.0), (3, None, 4.0), (9, D(2024, 10, 2), 4.0)],
        "user_id long, order_date date, order_revenue double",
    )
    users = spark.createDataFrame([(1, "vip"), (2, "other"), (3, None), (4, "vip")], "user_id long, customer_segment string")
    limits = spark.createDataFrame([("vip", 30), ("Other", 1)], "segment string, churn_days long")
    got = journeys.customer_spells(orders, users, limits, D(2025, 1, 1)).orderBy("user_id", "spell_number").collect()
    assert [(r.user_id, r.spell_number, r.ended_on, r.orders, r.revenue, r.gap_days, r.outcome) for r in got] == [
        (1, 1, D(2024, 1, 31), 3, 16.0, None, "won_back"), (1, 2, D(2024, 3, 2), 1, 2.0, 31, "lapsed"),
        (2, 1, D(2024, 10, 3), 1, 3.0, None, "active"), (3, 1, D(2024, 10, 2), 1, 4.0, None, "lapsed"),
    ]


def test_touches_up_to_each_order(spark):
    sessions = spark.createDataFrame(
        [("b", 1, ts(2024, 1, 5), "email"), ("a", 1, ts(2024, 1, 5), "search"), ("c", 1, ts(2024, 3, 1), "social"),
         ("d", 1, ts(2024, 3, 2), None), ("e", None, ts(2023, 1, 1), "guest"), ("f", 2, ts(2024, 5, 1), "display")],
        "session_id string, user_id long, session_start timestamp, acquisition_channel string",
    )
    orders = spark.createDataFrame(
        [(1, 1, ts(2024, 1, 5)), (2, 1, ts(2024, 3, 1, 12)), (3, 1, ts(2024, 4, 1)), (4, 2, ts(2024, 4, 30)), (5, None, ts(2024, 6, 1)),
         (6, 1, None), (7, 1, ts(2024, 1, 4))],
        "order_id long, user_id long, created_at timestamp",
    ).selectExpr("*", "order_id * 1.5D as order_revenue")
    got = {r.order_id: (r.touches, r.first_touch_channel, r.last_touch_channel) for r in journeys.order_attribution(orders, sessions).collect()}
    assert got == {
        1: (2, "search", "email"), 2: (3, "search", "social"), 3: (4, "search", None), 4: (0, None, None), 5: (0, None, None),
        6: (0, None, None), 7: (0, None, None),
    }


def test_buyers_count_from_their_first_view(spark):
    def view(i, user, uri, day, kind=" Product"):
        return {"id": i, "user_id": user, "session_id": "s", "event_type": kind, "uri": uri, "created_at": ts(2024, 1, day)}

    events = table(spark, "web_events", [
        view(1, 1, "/product/1", 5), view(1, 1, "/product/1", 5), view(2, 2, "/product/1?ref=x", 5), view(3, None, "/product/1", 1),
        view(4, 3, "/product/1/reviews", 1), view(5, 3, "/product/10", 1), view(6, 3, "/product/1", 1, "cart"), view(7, 4, "/product/1", 5),
    ])
    items = table(spark, "order_items", [
        item(1, 1, 1, 5.0, ts(2024, 1, 5)), item(2, 2, 2, 5.0, ts(2024, 1, 4)), item(3, 3, 3, 5.0, ts(2024, 1, 9)), item(4, 4, 4, 5.0, None),
    ])
    got = journeys.product_view_conversion(events, table(spark, "products", [product(1), product(2)]), items).orderBy("product_id").collect()
    assert [tuple(r) for r in got] == [(1, 4, 3, 1, 3, pytest.approx(1 / 3)), (2, 0, 0, 0, 0, None)]


def test_lift_counts_each_order_once(spark):
    bought = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 3), (4, 1), (4, 3)]
    items = table(spark, "order_items", [item(i, o, 1, 5.0, None, product=p) for i, (o, p) in enumerate(bought)])
    got = {(r.product_id, r.other_product_id): (r.orders_together, r.lift) for r in journeys.products_bought_together(items).collect()}
    assert got == {(1, 2): (2, pytest.approx(2 * 4 / (3 * 2))), (1, 3): (1, pytest.approx(1 * 4 / (3 * 2)))}


def ranked_right(rows, outcome, chance):
    """Share of pairs in which the customer with the outcome has the higher chance; ties count half."""
    yes, no = [r[chance] for r in rows if r[outcome]], [r[chance] for r in rows if not r[outcome]]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_churn_scores_tell_customers_apart(spark):
    rows = jobs.churn_propensity(spark, data_dir("sf0.01")).collect()
    assert ranked_right(rows, "churned", "churn_probability") >= 0.68
    assert sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows) <= 0.235


def test_upsell_scores_tell_customers_apart(spark):
    rows = jobs.upsell_propensity(spark, data_dir("sf0.01")).collect()
    share = sum(r.upsold for r in rows) / len(rows)
    assert ranked_right(rows, "upsold", "upsell_probability") >= 0.6
    assert sum((r.upsell_probability - r.upsold) ** 2 for r in rows) / len(rows) <= 0.99 * share * (1 - share)


def test_later_orders_change_no_chance(spark, scratch_dir):
    orders = load_source(spark, data_dir("sf0.01"), "shop_orders")
    chances = []
    for name, known in (("all", orders), ("past", orders.filter(orders.created_at < AS_OF)), ("shuffled", orders.repartition(5))):
        path = f"{scratch_dir}/churn-{name}"
        propensity.learn(propensity.order_purchases(known), AS_OF, propensity.churned(), path)
        chances.append({r.user_id: r.churn_probability for r in propensity.churn_scores(known, AS_OF, path).collect()})
    assert chances[0] and chances[0] == chances[1] == chances[2]


def test_no_history_gives_a_model_and_no_scores(spark, scratch_dir):
    none = table(spark, "order_items", [])
    propensity.learn(propensity.line_purchases(none), AS_OF, propensity.upsold(), f"{scratch_dir}/none")
    assert propensity.upsell_scores(none, AS_OF, f"{scratch_dir}/none").count() == 0
