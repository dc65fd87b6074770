"""The revenue page's charts for each choice of segment and category, worked out by hand."""

import datetime as dt

from ledgerline.operators.revenue_page import revenue_page_choices

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_each_choice_has_its_own_charts(spark):
    rev = spark.createDataFrame(
        [(JAN, "vip", "Hats", "us", "email", 10.0, 5.0, 1, 0, 1.0), (FEB, "vip", "Hats", "fr", "search", 30.0, 3.0, 0, 2, 0.0),
         (FEB, "vip", "Hats", None, None, 2.0, 1.0, 1, 1, None), (None, "vip", "Hats", "us", "email", 25.0, 0.0, 1, 0, 1.0),
         (JAN, "vip", "hats", "us", "email", 0.0, 0.0, 0, 1, None), (JAN, None, "Hats", "us", "email", 9.0, 9.0, 9, 9, 1.0),
         (JAN, "vip", None, "us", "email", 9.0, 9.0, 9, 9, 1.0)],
        "billing_month date, customer_segment string, category string, country string, acquisition_channel string, total_revenue double, "
        "total_gross_margin double, subscriber_orders long, non_subscriber_orders long, subscriber_revenue_share double",
    )
    got = {tuple(r)[:5]: tuple(r)[5:] for r in revenue_page_choices(rev, n_countries=1).collect()}

    def money(x):
        return (x, *[None] * 6)

    def mix(subscribed, others, share):
        return (*[None] * 4, subscribed, others, share)

    hats, lower = ("vip", "Hats"), ("vip", "hats")
    assert got == {
        (*hats, "segment_revenue_trend", JAN, None): money(10.0), (*hats, "segment_revenue_trend", FEB, None): money(32.0),
        (*hats, "category_margin", None, None): (67.0, 9.0, 13.4, "low", None, None, None),
        (*hats, "top_countries", None, "us"): money(35.0),
        (*hats, "subscriber_mix", JAN, None): mix(1, 0, 100.0), (*hats, "subscriber_mix", FEB, None): mix(1, 3, 0.0),
        (*hats, "channel_revenue_matrix", JAN, "email"): money(10.0), (*hats, "channel_revenue_matrix", FEB, "email"): money(0.0),
        (*hats, "channel_revenue_matrix", JAN, "search"): money(0.0), (*hats, "channel_revenue_matrix", FEB, "search"): money(30.0),
        (*lower, "segment_revenue_trend", JAN, None): money(0.0), (*lower, "category_margin", None, None): (0.0, 0.0, None, "low", None, None, None),
        (*lower, "top_countries", None, "us"): money(0.0), (*lower, "subscriber_mix", JAN, None): mix(0, 1, None),
        (*lower, "channel_revenue_matrix", JAN, "email"): money(0.0),
    }
    assert revenue_page_choices(rev.limit(0)).count() == 0
