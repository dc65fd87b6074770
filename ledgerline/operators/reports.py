"""Gold reports: recurring revenue, churn, retention, lifetime value, payback, funnel, products.

Money is summed in an exact decimal type and compared or ranked in it, so a
movement class, a segment or a rank never depends on the order in which a
cluster happened to add the rows; it is cast to double only on output.
Windows run over already-aggregated rows (one per user and month, per
segment and month, or per month), never over raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import (
    exact_avg,
    exact_sum,
    money,
    month_diff,
    month_start,
    safe_divide,
    strict_greatest,
    utc_date,
)
from ledgerline.functions.ranking import rank_desc

MOVEMENTS = ("new", "expansion", "contraction", "retained", "churned")


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def mrr_movements(fct_orders: DataFrame) -> DataFrame:
    """Per user and month: completed revenue classed as a recurring-revenue movement.

    A user's month is compared with their previous month *with revenue*,
    however far back (a returning user is therefore compared with the month
    before their gap).  A month with no revenue in the next calendar month
    also yields a ``churned`` row in that next month.
    """
    monthly = (
        fct_orders.filter(F.col("is_completed"))
        .groupBy(F.col("billing_month").alias("revenue_month"), "user_id", "customer_segment", "cohort_month")
        .agg(exact_sum("order_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_orders"))
        .withColumn("_midx", _month_index("revenue_month"))
    )
    by_user = Window.partitionBy("user_id").orderBy("_midx", "customer_segment")
    next_month = Window.partitionBy("user_id").orderBy("_midx").rangeBetween(1, 1)
    scored = monthly.withColumns(
        {
            "_prior": F.lag("_revenue").over(by_user),
            "_has_next": F.count(F.lit(1)).over(next_month) > 0,
        }
    )
    # One pass emits the active row and, where the user is absent next month, its churn row.
    kinds = F.when(F.col("_has_next"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    rows = scored.withColumn("_churn", F.explode(kinds))
    churn = F.col("_churn")
    zero = money(F.lit(0))
    revenue = F.when(churn, zero).otherwise(F.col("_revenue"))
    prior = F.when(churn, F.col("_revenue")).otherwise(F.col("_prior"))
    movement = (
        F.when(churn, "churned")
        .when(F.col("_prior").isNull(), "new")
        .when(F.col("_revenue") > F.col("_prior"), "expansion")
        .when(F.col("_revenue") < F.col("_prior"), "contraction")
        .otherwise("retained")
    )
    out = rows.select(
        F.when(churn, F.add_months("revenue_month", 1)).otherwise(F.col("revenue_month")).alias("revenue_month"),
        "user_id",
        "customer_segment",
        "cohort_month",
        revenue.alias("_rev"),
        F.when(churn, F.lit(0)).otherwise(F.col("_orders")).cast("long").alias("orders_in_month"),
        prior.alias("_pri"),
        movement.alias("mrr_movement_type"),
    ).withColumn("_delta", F.col("_rev") - F.coalesce(F.col("_pri"), zero))
    t = F.col("mrr_movement_type")

    def part(kind: str, value: str) -> F.Column:
        return F.when(t == kind, F.col(value)).otherwise(zero).cast("double")

    return out.select(
        "revenue_month",
        "user_id",
        "customer_segment",
        "cohort_month",
        F.col("_rev").cast("double").alias("monthly_revenue"),
        "orders_in_month",
        F.col("_pri").cast("double").alias("prior_month_revenue"),
        "mrr_movement_type",
        F.col("_delta").cast("double").alias("mrr_delta"),
        part("new", "_rev").alias("new_mrr"),
        part("expansion", "_delta").alias("expansion_mrr"),
        part("contraction", "_delta").alias("contraction_mrr"),
        part("churned", "_delta").alias("churned_mrr"),
        part("retained", "_rev").alias("retained_mrr"),
    )


def d(c: str) -> F.Column:
    """A column cast to double for output."""
    return F.col(c).cast("double")


def _movement_sums(mrr: DataFrame, keys: list) -> DataFrame:
    t = F.col("mrr_movement_type")
    return mrr.groupBy(*keys).agg(
        F.count_if(t != "churned").alias("active_subscribers"),
        F.count_if(t == "new").alias("new_subscribers"),
        F.count_if(t == "churned").alias("churned_subscribers"),
        exact_sum("monthly_revenue").alias("_total"),
        exact_sum("new_mrr").alias("_new"),
        exact_sum("churned_mrr").alias("_churned"),
        exact_sum("retained_mrr").alias("_retained"),
        exact_sum("expansion_mrr").alias("_expansion"),
        exact_sum("contraction_mrr").alias("_contraction"),
    )


def churn_by_segment(mrr: DataFrame) -> DataFrame:
    """Per month and value segment: subscriber counts, movement sums, churn rates and NRR.

    Priors come from the same segment's previous month row; rates divide by
    the prior month's figures.
    """
    sums = _movement_sums(mrr, ["revenue_month", "customer_segment"])
    w = Window.partitionBy("customer_segment").orderBy("revenue_month")
    with_prior = sums.withColumns(
        {"prior_active_subscribers": F.lag("active_subscribers").over(w), "_prior_total": F.lag("_total").over(w)}
    )
    return with_prior.select(
        F.col("revenue_month").alias("cohort_month"),
        "customer_segment",
        F.col("active_subscribers").cast("long").alias("active_subscribers"),
        F.col("new_subscribers").cast("long").alias("new_subscribers"),
        F.col("churned_subscribers").cast("long").alias("churned_subscribers"),
        F.col("prior_active_subscribers").cast("long").alias("prior_active_subscribers"),
        d("_total").alias("total_mrr"),
        d("_new").alias("new_mrr"),
        d("_churned").alias("churned_mrr"),
        d("_retained").alias("retained_mrr"),
        d("_expansion").alias("expansion_mrr"),
        d("_contraction").alias("contraction_mrr"),
        safe_divide("churned_subscribers", "prior_active_subscribers").alias("subscriber_churn_rate"),
        safe_divide(F.abs(F.col("_churned")), "_prior_total").alias("revenue_churn_rate"),
        safe_divide(F.col("_retained") + F.col("_expansion"), "_prior_total").alias("net_revenue_retention_rate"),
        (F.col("new_subscribers") - F.col("churned_subscribers")).cast("long").alias("net_subscriber_change"),
    )


def cohort_retention(users_dim: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Share of each registration cohort and segment that buys in each later month.

    Cohort size counts every user of the cohort, buyers or not.  Activity is a
    distinct (user, month) with a completed order on or after the cohort month.
    """
    cohorts = users_dim.groupBy("cohort_month", "customer_segment").agg(F.count(F.lit(1)).alias("cohort_size"))
    members = users_dim.select("user_id", "cohort_month", "customer_segment")
    activity = (
        fct_orders.filter(F.col("is_completed")).select("user_id", "billing_month").distinct()
        .join(members, "user_id")
        .filter(F.col("billing_month") >= F.col("cohort_month"))
        .withColumn("period_number", month_diff("cohort_month", "billing_month"))
    )
    active = activity.groupBy("cohort_month", "customer_segment", "period_number").agg(
        F.count_distinct("user_id").alias("active_users")
    )
    joined = active.join(
        cohorts,
        (active["cohort_month"] == cohorts["cohort_month"])
        & active["customer_segment"].eqNullSafe(cohorts["customer_segment"]),
        "inner",
    ).select(active["*"], cohorts["cohort_size"])
    return joined.select(
        "cohort_month",
        "customer_segment",
        F.col("cohort_size").cast("long").alias("cohort_size"),
        "period_number",
        F.col("active_users").cast("long").alias("active_users"),
        safe_divide("active_users", "cohort_size").alias("retention_rate"),
        F.add_months("cohort_month", F.col("period_number").cast("int")).alias("activity_month"),
    )


def rfm_scores(df: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) from fixed thresholds."""
    days, orders, revenue = F.col("days_since_last_order"), F.col("completed_orders"), F.col("observed_ltv")

    def ladder(cond_values) -> F.Column:
        expr = None
        for cond, score in cond_values:
            expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
        return expr.otherwise(F.lit(1)).cast("long")

    return df.withColumns(
        {
            "rfm_recency_score": ladder([(days <= 30, 5), (days <= 60, 4), (days <= 90, 3), (days <= 180, 2)]),
            "rfm_frequency_score": ladder([(orders >= 10, 5), (orders >= 6, 4), (orders >= 4, 3), (orders >= 2, 2)]),
            "rfm_monetary_score": ladder(
                [(revenue >= 1000, 5), (revenue >= 500, 4), (revenue >= 250, 3), (revenue >= 100, 2)]
            ),
        }
    )


def order_cadence(fct_orders: DataFrame) -> DataFrame:
    """Per user: mean days between consecutive completed orders (same day counts as 0).

    The consecutive gaps of a sorted list add up to last minus first, so the
    mean is ``(max - min) / (n - 1)``: one map-side-combinable aggregation, with
    no per-user sort even for a user with millions of orders.
    """
    done = fct_orders.filter(F.col("is_completed"))
    stats = done.groupBy("user_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    return stats.select(
        "user_id",
        F.when(F.col("_n") >= 2, F.datediff("_last", "_first") / (F.col("_n") - 1)).cast("double").alias(
            "avg_days_between_orders"
        ),
    )


LTV_DIM_COLUMNS = (
    "user_id", "user_sk", "cohort_month", "customer_segment", "acquisition_channel", "is_subscriber",
    "subscriber_status", "registered_at", "total_orders", "completed_orders", "first_order_at",
    "last_order_at", "first_order_month", "last_order_month", "days_since_last_order",
)


def customer_ltv(
    users_dim: DataFrame, mrr: DataFrame, fct_orders: DataFrame, as_of: dt.date | dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Per user: observed and predicted 12-month value, order value, tenure, frequency, cadence, RFM.

    ``as_of`` is already reflected in the dimension's ``days_since_last_order``
    (recency); it is part of the signature so callers state the clock the
    report belongs to.
    """
    revenue_months = mrr.filter(F.col("mrr_movement_type") != "churned").groupBy(F.col("user_id").alias("_uid")).agg(
        F.count_distinct("revenue_month").alias("_months"),
        exact_avg("monthly_revenue").alias("_avg_month"),
        F.max("monthly_revenue").alias("_peak_month"),
    )
    cadence = order_cadence(fct_orders).withColumnRenamed("user_id", "_cid")
    base = users_dim.join(revenue_months, users_dim["user_id"] == revenue_months["_uid"], "left").join(
        cadence, users_dim["user_id"] == cadence["_cid"], "left"
    )
    tenure = month_diff(utc_date("first_order_at"), utc_date("last_order_at"))
    aov = safe_divide("lifetime_revenue", "completed_orders")
    opm = F.when(
        F.col("tenure_months").isNull(), F.lit(None).cast("double")
    ).otherwise(F.col("completed_orders") / strict_greatest(F.col("tenure_months"), F.lit(1)))
    shaped = base.select(
        *LTV_DIM_COLUMNS,
        F.col("lifetime_revenue").alias("observed_ltv"),
        F.col("lifetime_gross_margin").alias("observed_ltv_gross_margin"),
        "avg_order_item_price",
        tenure.alias("tenure_months"),
        aov.alias("avg_order_value"),
        F.coalesce(F.col("_months"), F.lit(0)).cast("long").alias("active_revenue_months"),
        F.coalesce(F.col("_avg_month"), F.lit(0.0)).alias("avg_monthly_revenue"),
        F.coalesce(F.col("_peak_month"), F.lit(0.0)).alias("peak_monthly_revenue"),
        F.coalesce(F.col("avg_days_between_orders"), F.lit(0.0)).alias("avg_days_between_orders"),
    ).withColumn("orders_per_month", opm.cast("double"))
    scored = rfm_scores(shaped).withColumn(
        "predicted_12m_ltv", F.col("avg_order_value") * F.col("orders_per_month") * F.lit(12.0)
    )
    return scored.select(
        *LTV_DIM_COLUMNS,
        "observed_ltv", "observed_ltv_gross_margin", "avg_order_item_price", "tenure_months",
        "avg_order_value", "orders_per_month", "predicted_12m_ltv", "active_revenue_months",
        "avg_monthly_revenue", "peak_monthly_revenue", "rfm_recency_score", "rfm_frequency_score",
        "rfm_monetary_score", "avg_days_between_orders",
    )


def cac_payback(ltv: DataFrame) -> DataFrame:
    """Per first-order month, channel and segment: buyers, value means, LTV ratio, payback, RFM."""
    buyers = ltv.filter(F.col("first_order_month").isNotNull())
    g = buyers.groupBy(F.col("first_order_month").alias("cohort_month"), "acquisition_channel", "customer_segment").agg(
        F.count(F.lit(1)).alias("new_subscribers"),
        F.avg("avg_order_value").alias("avg_first_order_value"),
        F.avg("predicted_12m_ltv").alias("avg_predicted_12m_ltv"),
        F.avg("observed_ltv").alias("avg_observed_ltv"),
        F.avg("avg_monthly_revenue").alias("avg_monthly_revenue_per_user"),
        F.avg("tenure_months").alias("avg_tenure_months"),
        F.avg("rfm_recency_score").alias("avg_rfm_recency"),
        F.avg("rfm_frequency_score").alias("avg_rfm_frequency"),
        F.avg("rfm_monetary_score").alias("avg_rfm_monetary"),
    )
    return g.select(
        "cohort_month", "acquisition_channel", "customer_segment",
        F.col("new_subscribers").cast("long").alias("new_subscribers"),
        "avg_first_order_value", "avg_predicted_12m_ltv", "avg_observed_ltv", "avg_monthly_revenue_per_user",
        "avg_tenure_months", "avg_rfm_recency", "avg_rfm_frequency", "avg_rfm_monetary",
        safe_divide("avg_predicted_12m_ltv", "avg_first_order_value").alias("ltv_to_first_order_ratio"),
        safe_divide("avg_first_order_value", "avg_monthly_revenue_per_user").alias("estimated_payback_months"),
        (
            F.lit(0.30) * F.col("avg_rfm_recency")
            + F.lit(0.35) * F.col("avg_rfm_frequency")
            + F.lit(0.35) * F.col("avg_rfm_monetary")
        ).alias("rfm_composite_score"),
    )


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Monthly sessions, distinct signed-in visitors, converting sessions and conversion rate."""
    g = sessions.groupBy(month_start("session_date").alias("activity_month")).agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_id").alias("unique_visitors"),
        F.count_if(F.col("converted")).alias("converting_sessions"),
    )
    return g.select(
        "activity_month",
        F.col("total_sessions").cast("long").alias("total_sessions"),
        F.col("unique_visitors").cast("long").alias("unique_visitors"),
        F.col("converting_sessions").cast("long").alias("converting_sessions"),
        safe_divide("converting_sessions", "total_sessions").alias("session_conversion_rate"),
    )


def subscription_health(mrr: DataFrame, funnel: DataFrame) -> DataFrame:
    """One row per revenue month for the whole business: MRR, ARR, ARPU, churn, NRR, growth, funnel.

    The previous-month window has no partition key; its input is one row per
    calendar month, so its size is bounded by the calendar, not by the data.
    """
    sums = _movement_sums(mrr, ["revenue_month"])
    w = Window.orderBy("revenue_month")
    s = sums.withColumns({"_prior_total": F.lag("_total").over(w), "_prior_active": F.lag("active_subscribers").over(w)})
    f = funnel.select(
        F.col("activity_month").alias("_fm"), "total_sessions", "unique_visitors", "converting_sessions",
        "session_conversion_rate",
    )
    j = s.join(f, s["revenue_month"] == f["_fm"], "left")
    zero = money(F.lit(0))
    return j.select(
        "revenue_month",
        d("_total").alias("total_mrr"),
        (F.col("_total") * 12).cast("double").alias("arr"),
        d("_new").alias("new_mrr"),
        d("_expansion").alias("expansion_mrr"),
        d("_contraction").alias("contraction_mrr"),
        d("_churned").alias("churned_mrr"),
        d("_retained").alias("retained_mrr"),
        (F.col("_total") - F.coalesce(F.col("_prior_total"), zero)).cast("double").alias("net_new_mrr"),
        F.col("active_subscribers").cast("long").alias("active_subscribers"),
        F.col("new_subscribers").cast("long").alias("new_subscribers"),
        F.col("churned_subscribers").cast("long").alias("churned_subscribers"),
        (F.col("active_subscribers") - F.coalesce(F.col("_prior_active"), F.lit(0))).cast("long").alias(
            "net_subscriber_change"
        ),
        safe_divide("churned_subscribers", "_prior_active").alias("subscriber_churn_rate"),
        safe_divide(F.abs(F.col("_churned")), "_prior_total").alias("revenue_churn_rate"),
        safe_divide(F.col("_retained") + F.col("_expansion"), "_prior_total").alias("net_revenue_retention_rate"),
        safe_divide("_total", "active_subscribers").alias("arpu"),
        F.coalesce(F.col("total_sessions"), F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce(F.col("unique_visitors"), F.lit(0)).cast("long").alias("unique_visitors"),
        F.coalesce(F.col("converting_sessions"), F.lit(0)).cast("long").alias("converting_sessions"),
        F.coalesce(F.col("session_conversion_rate"), F.lit(0.0)).alias("session_conversion_rate"),
        safe_divide(F.col("_total") - F.col("_prior_total"), "_prior_total").alias("mrr_growth_rate"),
    )


def product_performance(fct_items: DataFrame) -> DataFrame:
    """Per product: completed sales, buyers, margin and returns, with category and overall ranks.

    Ranks are competition ranks on the exact revenue.  The overall rank is
    computed by magnitude buckets (``functions.ranking``), so no single task
    sorts the whole catalogue.
    """
    done = fct_items.filter(F.col("status") == "complete")
    keys = ["product_id", "product_name", "category", "brand", "department"]
    g = done.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_units_sold"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
        exact_sum("sale_price").alias("_revenue"),
        exact_avg("sale_price").alias("avg_sale_price"),
        exact_sum("gross_margin").alias("_margin"),
        F.avg("gross_margin_pct").alias("avg_gross_margin_pct"),
        F.count_if(F.col("is_returned")).alias("total_returns"),
        F.min("created_at").alias("first_sold_at"),
        F.max("created_at").alias("last_sold_at"),
    )
    in_cat = Window.partitionBy("category")
    ranked = rank_desc(
        g.withColumns(
            {
                "revenue_rank_in_category": F.rank().over(in_cat.orderBy(F.col("_revenue").desc())),
                "units_rank_in_category": F.rank().over(in_cat.orderBy(F.col("total_units_sold").desc())),
            }
        ),
        "_revenue",
        "overall_revenue_rank",
    )
    return ranked.select(
        *keys,
        F.col("total_units_sold").cast("long").alias("total_units_sold"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("unique_buyers").cast("long").alias("unique_buyers"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        "avg_sale_price",
        F.col("_margin").cast("double").alias("total_gross_margin"),
        "avg_gross_margin_pct",
        F.col("total_returns").cast("long").alias("total_returns"),
        safe_divide("total_returns", "total_units_sold").alias("return_rate"),
        "first_sold_at",
        "last_sold_at",
        F.col("revenue_rank_in_category").cast("long").alias("revenue_rank_in_category"),
        F.col("units_rank_in_category").cast("long").alias("units_rank_in_category"),
        F.col("overall_revenue_rank").cast("long").alias("overall_revenue_rank"),
    )


REVENUE_SEGMENT_KEYS = (
    "billing_month", "customer_segment", "acquisition_channel", "age_band", "country", "category", "department",
)


def revenue_by_segment(fct_orders: DataFrame, users_dim: DataFrame, fct_items: DataFrame) -> DataFrame:
    """Completed-order revenue, margin, buyers and subscriber share over seven dimensions.

    Each order joins every distinct (category, department) of its completed
    lines, so whole-order revenue counts fully in each category it spans.
    """
    orders = fct_orders.filter(F.col("is_completed")).select(
        "order_id", "user_id", "billing_month", "customer_segment", "is_subscriber", "order_revenue",
        "order_gross_margin",
    )
    users = users_dim.select(F.col("user_id").alias("_uid"), "acquisition_channel", "age_band", "country")
    cats = (
        fct_items.filter(F.col("status") == "complete")
        .select(F.col("order_id").alias("_oid"), "category", "department")
        .distinct()
    )
    j = orders.join(users, orders["user_id"] == users["_uid"], "left").join(cats, orders["order_id"] == cats["_oid"], "left")
    sub = F.col("is_subscriber")
    g = j.groupBy(*REVENUE_SEGMENT_KEYS).agg(
        F.count_if(sub).alias("subscriber_orders"),
        F.count_if(~sub).alias("non_subscriber_orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
        # Each order meets a group once (its lines' categories are distinct pairs), so rows count orders.
        F.count(F.lit(1)).alias("total_orders"),
        exact_sum("order_revenue").alias("_revenue"),
        exact_sum("order_gross_margin").alias("_margin"),
        exact_sum(F.when(sub, F.col("order_revenue"))).alias("_sub_revenue"),
    )
    return g.select(
        *REVENUE_SEGMENT_KEYS,
        F.col("subscriber_orders").cast("long").alias("subscriber_orders"),
        F.col("non_subscriber_orders").cast("long").alias("non_subscriber_orders"),
        F.col("unique_buyers").cast("long").alias("unique_buyers"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        F.col("_margin").cast("double").alias("total_gross_margin"),
        safe_divide("_margin", "_revenue").alias("gross_margin_pct"),
        safe_divide(F.coalesce(F.col("_sub_revenue"), money(F.lit(0))), "_revenue").alias("subscriber_revenue_share"),
    )
