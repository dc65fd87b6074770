"""Dashboard analytics: the numbers behind each chart, computed on Spark.

Each function takes a report DataFrame and returns the small frame a chart
draws.  Means are unweighted across report rows, as the pages show them.
Global quantities (a percentile cap, a median) are scalar subqueries that
Spark evaluates once and inlines; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    exact_avg,
    exact_sum,
    month_start,
    pct_change,
    round_half_even,
    safe_divide,
    utc_date,
)
from ledgerline.functions.quantiles import exact_percentile

# ---------------------------------------------------------------- customer value


def ltv_population(ltv: DataFrame) -> DataFrame:
    """Customers with at least one completed order."""
    return ltv.filter(F.col("completed_orders") > 0)


def ltv_summary(ltv: DataFrame) -> DataFrame:
    """Count, mean and median observed LTV, mean predicted LTV and mean tenure of buyers."""
    pop = ltv_population(ltv)
    means = pop.agg(
        F.count(F.lit(1)).alias("customers"),
        exact_avg("observed_ltv").alias("avg_observed_ltv"),
        F.avg("predicted_12m_ltv").alias("avg_predicted_12m_ltv"),
        F.avg("tenure_months").alias("avg_tenure_months"),
    )
    median = F.lit(exact_percentile(pop, "observed_ltv", 0.5)).cast("double")
    return means.select(
        "customers", "avg_observed_ltv", median.alias("median_observed_ltv"), "avg_predicted_12m_ltv",
        "avg_tenure_months",
    )


def ltv_histogram(ltv: DataFrame, bins: int = 60, cap_quantile: float = 0.99) -> DataFrame:
    """Users per equal-width bin of observed LTV and segment, values above the cap left out.

    The cap is the interpolated ``cap_quantile`` of observed LTV; bins span
    [lowest kept value, cap] with the cap in the top bin.  Cap and lowest
    value are scalars: the cap is found by selection (three one-row jobs,
    without buffering every customer's value), the lowest kept value is a
    scalar subquery.
    """
    pop = ltv_population(ltv).select("observed_ltv", "customer_segment")
    cap = F.lit(exact_percentile(pop, "observed_ltv", cap_quantile)).cast("double")
    kept = pop.filter(F.col("observed_ltv") <= cap)
    lo = kept.agg(F.min("observed_ltv")).scalar()
    width = (cap - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("observed_ltv") - lo) / width) + 1
    binned = kept.withColumn(
        "bin_number", F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("long")
    )
    g = binned.groupBy("bin_number", "customer_segment").agg(F.count(F.lit(1)).alias("users"))
    low = lo + (F.col("bin_number") - 1) * width
    return g.select(
        "bin_number",
        low.alias("bin_low"),
        (low + width).alias("bin_high"),
        "customer_segment",
        F.col("users").cast("long").alias("users"),
    )


def ltv_sample(ltv: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` customers for the observed-versus-predicted scatter.

    Users are ordered by the MD5 of ``"<user_id>:<seed>"``: a fixed hash order
    that any engine reproduces.  ``orderBy().limit()`` runs as a per-partition
    top-n, so only ``n`` rows per task travel.  The shared plot cap is the
    larger of the two 99th percentiles over the sample.
    """
    eligible = ltv_population(ltv).filter((F.col("observed_ltv") > 0) & (F.col("predicted_12m_ltv") > 0))
    h = F.md5(F.concat(F.col("user_id").cast("string"), F.lit(f":{seed}")))
    sample = (
        eligible.select("user_id", "customer_segment", "observed_ltv", "predicted_12m_ltv", h.alias("_h"))
        .orderBy("_h", "user_id")
        .limit(n)
    )
    cap = sample.agg(F.greatest(F.percentile("observed_ltv", 0.99), F.percentile("predicted_12m_ltv", 0.99))).scalar()
    return sample.drop("_h").withColumn("plot_cap", cap)


def rfm_grid(ltv: DataFrame) -> DataFrame:
    """Users and mean observed LTV (2 dp) per recency, frequency and monetary score and segment."""
    keys = ["rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score", "customer_segment"]
    g = ltv_population(ltv).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"), exact_avg("observed_ltv").alias("_avg")
    )
    return g.select(*keys, F.col("users").cast("long").alias("users"), round_half_even("_avg", 2).alias("avg_ltv"))


def ltv_by_channel(ltv: DataFrame) -> DataFrame:
    """Mean predicted 12-month LTV (2 dp) per acquisition channel and segment."""
    pop = ltv_population(ltv).filter(F.col("acquisition_channel").isNotNull() & F.col("customer_segment").isNotNull())
    g = pop.groupBy("acquisition_channel", "customer_segment").agg(F.avg("predicted_12m_ltv").alias("_avg"))
    return g.select("acquisition_channel", "customer_segment", round_half_even("_avg", 2).alias("avg_predicted"))


def ltv_by_cohort(ltv: DataFrame) -> DataFrame:
    """Mean observed LTV (2 dp) per registration month."""
    pop = ltv_population(ltv).filter(F.col("cohort_month").isNotNull())
    g = pop.groupBy("cohort_month").agg(exact_avg("observed_ltv").alias("_avg"))
    return g.select("cohort_month", round_half_even("_avg", 2).alias("avg_ltv"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def ltv_quantiles_approx(ltv: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate observed-LTV quantiles per segment and overall, in one pass.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and returns values that occur in the group.  A rollup
    computes the segment rows and the overall row in the same aggregation.
    """
    pop = ltv_population(ltv)
    g = pop.rollup("customer_segment").agg(
        F.grouping("customer_segment").alias("_total"),
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("observed_ltv", list(quantiles), accuracy).alias("_values"),
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    pairs = F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))
    exploded = g.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("customer_segment")).alias("customer_segment"),
        F.col("users").cast("long").alias("users"),
        F.explode(pairs).alias("_p"),
    )
    return exploded.select("customer_segment", F.col("_p.q").alias("q"), "users", F.col("_p.value").cast("double").alias("value"))


# ---------------------------------------------------------------- acquisition payback


def channel_payback(cac: DataFrame) -> DataFrame:
    """Per channel: buyers, mean payback months with a speed band, LTV ratio, predicted LTV, RFM."""
    g = cac.filter(F.col("acquisition_channel").isNotNull()).groupBy("acquisition_channel").agg(
        F.sum("new_subscribers").alias("new_subscribers"),
        F.avg("estimated_payback_months").alias("_payback"),
        F.avg("ltv_to_first_order_ratio").alias("_ratio"),
        F.avg("avg_predicted_12m_ltv").alias("_pred"),
        F.avg("rfm_composite_score").alias("_rfm"),
    )
    payback = round_half_even("_payback", 1)
    out = g.select(
        "acquisition_channel",
        F.col("new_subscribers").cast("long").alias("new_subscribers"),
        payback.alias("avg_payback"),
        round_half_even("_ratio", 2).alias("avg_ltv_cac"),
        round_half_even("_pred", 2).alias("avg_predicted_ltv"),
        round_half_even("_rfm", 2).alias("avg_rfm"),
    )
    band = F.when(F.col("avg_payback") <= 6, "up_to_6").when(F.col("avg_payback") <= 12, "up_to_12").otherwise("over_12")
    return out.withColumn("payback_band", band)


def cac_summary(cac: DataFrame) -> DataFrame:
    """Overall unweighted means of LTV ratio (2 dp), payback months (1 dp) and predicted LTV."""
    return cac.agg(
        round_half_even(F.avg("ltv_to_first_order_ratio"), 2).alias("overall_ltv_cac"),
        round_half_even(F.avg("estimated_payback_months"), 1).alias("overall_payback"),
        F.avg("avg_predicted_12m_ltv").alias("overall_predicted"),
    )


def predicted_ltv_trend(cac: DataFrame) -> DataFrame:
    """Mean predicted 12-month LTV (2 dp) per first-order cohort and channel."""
    g = cac.filter(F.col("cohort_month").isNotNull() & F.col("acquisition_channel").isNotNull()).groupBy(
        "cohort_month", "acquisition_channel"
    ).agg(F.avg("avg_predicted_12m_ltv").alias("_avg"))
    return g.select("cohort_month", "acquisition_channel", round_half_even("_avg", 2).alias("avg_predicted_12m_ltv"))


def rfm_channel_matrix(cac: DataFrame) -> DataFrame:
    """Mean composite RFM score (2 dp) per channel and first-order cohort, cells with data only."""
    g = (
        cac.filter(
            F.col("acquisition_channel").isNotNull()
            & F.col("cohort_month").isNotNull()
            & F.col("rfm_composite_score").isNotNull()
        )
        .groupBy("acquisition_channel", "cohort_month")
        .agg(F.avg("rfm_composite_score").alias("_avg"))
    )
    return g.select("acquisition_channel", "cohort_month", round_half_even("_avg", 2).alias("avg_rfm_composite"))


# ---------------------------------------------------------------- recurring revenue


def latest_kpis(health: DataFrame) -> DataFrame:
    """Headline tiles for the latest month with percent change against the month before.

    A lone month is its own predecessor.  The previous-row window runs over one
    row per month, so it is bounded by the calendar.
    """
    w = Window.orderBy("revenue_month")
    tiles = ["total_mrr", "active_subscribers", "subscriber_churn_rate", "net_revenue_retention_rate", "arpu"]
    has_prev = F.lag("revenue_month").over(w).isNotNull()
    prev = {f"_prev_{c}": F.when(has_prev, F.lag(c).over(w)).otherwise(F.col(c)) for c in tiles}
    latest = health.withColumns(prev).orderBy(F.col("revenue_month").desc()).limit(1)
    return latest.select(
        "revenue_month", "total_mrr", "arr", "active_subscribers", "subscriber_churn_rate",
        "net_revenue_retention_rate", "arpu",
        *[pct_change(c, f"_prev_{c}").alias(f"{c}_delta_pct") for c in tiles],
    )


MOVEMENT_COLUMNS = ("new_mrr", "expansion_mrr", "retained_mrr", "contraction_mrr", "churned_mrr")


def mrr_components(mrr: DataFrame) -> DataFrame:
    """Monthly sums of the five movement amounts and total MRR."""
    g = mrr.groupBy("revenue_month").agg(
        *[exact_sum(c).alias(c) for c in MOVEMENT_COLUMNS], exact_sum("monthly_revenue").alias("total_mrr")
    )
    return g.select("revenue_month", *[F.col(c).cast("double").alias(c) for c in (*MOVEMENT_COLUMNS, "total_mrr")])


WATERFALL_STEPS = ("Beginning MRR", "New", "Expansion", "Contraction", "Churned", "Net New MRR")


def mrr_waterfall(mrr: DataFrame, month=None) -> DataFrame:
    """Six ordered waterfall steps per month over non-retained rows.

    Beginning MRR = total revenue of those rows minus net new MRR, so it leaves
    out retained users' revenue.
    """
    rows = mrr.filter(F.col("mrr_movement_type") != "retained")
    if month is not None:
        rows = rows.filter(F.col("revenue_month") == F.lit(month))
    g = rows.groupBy("revenue_month").agg(
        exact_sum("new_mrr").alias("n"),
        exact_sum("expansion_mrr").alias("e"),
        exact_sum("contraction_mrr").alias("c"),
        exact_sum("churned_mrr").alias("h"),
        exact_sum("monthly_revenue").alias("t"),
    )
    net = F.col("n") + F.col("e") + F.col("c") + F.col("h")
    steps = F.array(
        *[
            F.struct(F.lit(i + 1).cast("long").alias("step_order"), F.lit(name).alias("step"), amt.cast("double").alias("amount"))
            for i, (name, amt) in enumerate(
                zip(WATERFALL_STEPS, [F.col("t") - net, F.col("n"), F.col("e"), F.col("c"), F.col("h"), net])
            )
        ]
    )
    return g.select("revenue_month", F.explode(steps).alias("_s")).select("revenue_month", "_s.*")


def mrr_movement_mix(mrr: DataFrame, month=None) -> DataFrame:
    """Absolute size of each movement in a month and its share of all five."""
    if month is not None:
        mrr = mrr.filter(F.col("revenue_month") == F.lit(month))
    moving = F.col("mrr_movement_type") != "retained"

    def moving_sum(c: str) -> F.Column:
        return F.abs(F.coalesce(exact_sum(F.when(moving, F.col(c))), F.lit(0).cast("decimal(28,6)")))

    g = mrr.groupBy("revenue_month").agg(
        F.count_if(moving).alias("_moving"),
        moving_sum("new_mrr").alias("New"),
        moving_sum("expansion_mrr").alias("Expansion"),
        F.abs(exact_sum("retained_mrr")).alias("Retained"),
        moving_sum("contraction_mrr").alias("Contraction"),
        moving_sum("churned_mrr").alias("Churned"),
    ).filter(F.col("_moving") > 0)
    names = ["New", "Expansion", "Retained", "Contraction", "Churned"]
    total = F.col("New") + F.col("Expansion") + F.col("Retained") + F.col("Contraction") + F.col("Churned")
    parts = F.array(*[F.struct(F.lit(n).alias("movement"), F.col(n).alias("amount")) for n in names])
    exploded = g.withColumn("_total", total).select("revenue_month", "_total", F.explode(parts).alias("_p"))
    return exploded.select(
        "revenue_month",
        F.col("_p.movement").alias("movement"),
        F.col("_p.amount").cast("double").alias("amount"),
        safe_divide(F.col("_p.amount"), "_total").alias("share"),
    )


MIX_ORDER = ("New", "Expansion", "Retained", "Contraction", "Churned")


def mrr_month_view(mrr: DataFrame, months: dict[str, dt.date | None]) -> DataFrame:
    """Waterfall steps and movement mix of selected months, as one page shows them.

    ``months`` names each selection; None stands for the latest month with a movement.  A month without one gives no rows.
    """
    latest = mrr.filter(F.col("mrr_movement_type") != "retained").agg(F.max("revenue_month")).scalar()
    views = []
    for name, month in months.items():
        chosen = latest if month is None else month
        steps = mrr_waterfall(mrr, chosen).select(
            "revenue_month", F.lit("waterfall").alias("panel"), F.col("step_order").alias("position"), F.col("step").alias("label"),
            "amount", F.lit(None).cast("double").alias("share"),
        )
        place = F.array_position(F.array(*[F.lit(m) for m in MIX_ORDER]), F.col("movement"))
        mix = mrr_movement_mix(mrr, chosen).select(
            "revenue_month", F.lit("mix").alias("panel"), place.cast("long").alias("position"), F.col("movement").alias("label"), "amount", "share"
        )
        views.append(steps.unionByName(mix).select(F.lit(name).alias("selection"), "*"))
    return reduce(DataFrame.unionByName, views)


CHURN_SUMS = (
    "active_subscribers", "new_subscribers", "churned_subscribers", "prior_active_subscribers",
)
CHURN_MONEY = ("total_mrr", "new_mrr", "churned_mrr", "retained_mrr", "expansion_mrr", "contraction_mrr")


def churn_totals(churn: DataFrame) -> DataFrame:
    """Company-wide monthly churn summed over segments; rates against the current month's MRR."""
    zero_d = F.lit(0).cast("decimal(28,6)")
    g = churn.groupBy("cohort_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CHURN_SUMS],
        *[F.coalesce(exact_sum(c), zero_d).alias(f"_{c}") for c in CHURN_MONEY],
    )
    return g.select(
        "cohort_month",
        *CHURN_SUMS,
        *[F.col(f"_{c}").cast("double").alias(c) for c in CHURN_MONEY],
        safe_divide("churned_subscribers", "prior_active_subscribers").alias("subscriber_churn_rate"),
        safe_divide(F.abs(F.col("_churned_mrr")), "_total_mrr").alias("revenue_churn_rate"),
        safe_divide(F.col("_retained_mrr") + F.col("_expansion_mrr"), "_total_mrr").alias("net_revenue_retention_rate"),
        (F.col("new_subscribers") - F.col("churned_subscribers")).cast("long").alias("net_subscriber_change"),
    )


def latest_months(df: DataFrame, month_col: str, n: int) -> DataFrame:
    """The ``n`` latest distinct values of a month column (all if fewer)."""
    return df.select(month_col).distinct().orderBy(F.col(month_col).desc()).limit(n)


def recent_segment_churn(churn: DataFrame, n: int = 6) -> DataFrame:
    """Subscriber churn percent (2 dp) per segment for the latest ``n`` months."""
    months = latest_months(churn, "cohort_month", n)
    rows = churn.join(F.broadcast(months), "cohort_month", "left_semi")
    return rows.select(
        "cohort_month", "customer_segment", round_half_even(F.col("subscriber_churn_rate") * 100, 2).alias("churn_pct")
    )


def recent_mrr_summary(totals: DataFrame, n: int = 6) -> DataFrame:
    """Total, new, churned, retained and expansion MRR for the latest ``n`` months."""
    return totals.orderBy(F.col("cohort_month").desc()).limit(n).select(
        "cohort_month", "total_mrr", "new_mrr", "churned_mrr", "retained_mrr", "expansion_mrr"
    )


# ---------------------------------------------------------------- retention


def retention_rollup(retention: DataFrame, segment: str | None = None, max_period: int = 12) -> DataFrame:
    """Per ``yyyy-MM`` cohort and period: mean retention rate, summed cohort size and active users."""
    rows = retention.filter(F.col("period_number") <= max_period)
    if segment is not None:
        rows = rows.filter(F.col("customer_segment") == F.lit(segment))
    g = rows.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "period_number").agg(
        F.avg("retention_rate").alias("retention_rate"),
        F.sum("cohort_size").cast("long").alias("cohort_size"),
        F.sum("active_users").cast("long").alias("active_users"),
    )
    return g.select("cohort", "period_number", "retention_rate", "cohort_size", "active_users")


def retention_by_segment(retention: DataFrame, max_period: int = 12) -> DataFrame:
    """``retention_rollup`` of every value segment, in percent too (1 dp), with the cohort's size at acquisition."""
    rows = retention.filter((F.col("period_number") <= max_period) & F.col("customer_segment").isNotNull())
    g = rows.groupBy(F.col("customer_segment").alias("segment"), F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "period_number").agg(
        F.avg("retention_rate").alias("retention_rate"), F.sum("cohort_size").cast("long").alias("cohort_size"),
        F.sum("active_users").cast("long").alias("active_users"),
    )
    first = F.max(F.when(F.col("period_number") == 0, F.col("cohort_size"))).over(Window.partitionBy("segment", "cohort"))
    return g.select(
        "segment", "cohort", "period_number", "retention_rate", round_half_even(F.col("retention_rate") * 100, 1).alias("retention_pct"),
        "cohort_size", "active_users", first.alias("size_at_acquisition"),
    )


def retention_matrix(rollup: DataFrame, max_period: int = 12) -> DataFrame:
    """Cohort by period heat map in percent (1 dp), newest cohort first; empty cells stay null."""
    pct = round_half_even(F.col("retention_rate") * 100, 1)
    cells = [F.max(F.when(F.col("period_number") == k, pct)).alias(f"p{k}") for k in range(max_period + 1)]
    return rollup.groupBy("cohort").agg(*cells).orderBy(F.col("cohort").desc())


def retention_curves(rollup: DataFrame, n: int = 12) -> DataFrame:
    """Retention percent (1 dp) per period for the ``n`` newest cohorts."""
    cohorts = latest_months(rollup, "cohort", n)
    rows = rollup.join(F.broadcast(cohorts), "cohort", "left_semi")
    return rows.select("cohort", "period_number", round_half_even(F.col("retention_rate") * 100, 1).alias("retention_pct"))


def cohort_sizes(rollup: DataFrame) -> DataFrame:
    """Cohort size read from the period-0 rows."""
    return rollup.filter(F.col("period_number") == 0).select("cohort", "cohort_size")


# ---------------------------------------------------------------- revenue by segment


def filter_revenue(rev: DataFrame, segment: str | None = None, category: str | None = None) -> DataFrame:
    """Revenue rows for one segment and/or one category (exact match); all when not given."""
    if segment is not None:
        rev = rev.filter(F.col("customer_segment") == F.lit(segment))
    if category is not None:
        rev = rev.filter(F.col("category") == F.lit(category))
    return rev


def segment_revenue_trend(rev: DataFrame, segment: str | None = None, category: str | None = None) -> DataFrame:
    """Revenue per month and segment."""
    rows = filter_revenue(rev, segment, category).filter(
        F.col("billing_month").isNotNull() & F.col("customer_segment").isNotNull()
    )
    g = rows.groupBy("billing_month", "customer_segment").agg(exact_sum("total_revenue").alias("_r"))
    return g.select("billing_month", "customer_segment", F.col("_r").cast("double").alias("total_revenue"))


def category_margin(rev: DataFrame, segment: str | None = None, category: str | None = None) -> DataFrame:
    """Gross-margin percent (1 dp) per category, banded high (>40), medium (>25) or low."""
    rows = filter_revenue(rev, segment, category).filter(F.col("category").isNotNull())
    g = rows.groupBy("category").agg(exact_sum("total_revenue").alias("_r"), exact_sum("total_gross_margin").alias("_m"))
    gm = round_half_even(safe_divide(F.col("_m") * 100, "_r"), 1)
    out = g.select(
        "category",
        F.col("_r").cast("double").alias("total_revenue"),
        F.col("_m").cast("double").alias("total_gross_margin"),
        gm.alias("gm_pct"),
    )
    band = F.when(F.col("gm_pct") > 40, "high").when(F.col("gm_pct") > 25, "medium").otherwise("low")
    return out.withColumn("margin_band", band)


def top_countries(rev: DataFrame, segment: str | None = None, category: str | None = None, n: int = 40) -> DataFrame:
    """The ``n`` countries with the most revenue (ties by country name)."""
    rows = filter_revenue(rev, segment, category).filter(F.col("country").isNotNull())
    g = rows.groupBy("country").agg(exact_sum("total_revenue").alias("_r"))
    return g.orderBy(F.col("_r").desc(), F.col("country")).limit(n).select(
        "country", F.col("_r").cast("double").alias("total_revenue")
    )


def subscriber_mix(rev: DataFrame, segment: str | None = None, category: str | None = None) -> DataFrame:
    """Monthly subscriber and non-subscriber orders and mean subscriber revenue share in percent (1 dp)."""
    rows = filter_revenue(rev, segment, category).filter(F.col("billing_month").isNotNull())
    g = rows.groupBy("billing_month").agg(
        F.sum("subscriber_orders").cast("long").alias("subscriber_orders"),
        F.sum("non_subscriber_orders").cast("long").alias("non_subscriber_orders"),
        F.avg("subscriber_revenue_share").alias("_share"),
    )
    return g.select(
        "billing_month", "subscriber_orders", "non_subscriber_orders",
        round_half_even(F.col("_share") * 100, 1).alias("sub_share_pct"),
    )


def channel_revenue_matrix(rev: DataFrame, segment: str | None = None, category: str | None = None) -> DataFrame:
    """Channel by month revenue, zero-filled over every channel and month that occur, in long form.

    A pivot on the month builds the zero-filled matrix (Spark finds the months,
    at most one per calendar month); an unpivot turns it back into rows.
    """
    rows = filter_revenue(rev, segment, category).filter(
        F.col("billing_month").isNotNull() & F.col("acquisition_channel").isNotNull()
    )
    wide = (
        rows.withColumn("_m", F.date_format("billing_month", "yyyy-MM-dd"))
        .groupBy("acquisition_channel")
        .pivot("_m")
        .agg(exact_sum("total_revenue").cast("double"))
        .fillna(0.0)
    )
    months = [c for c in wide.columns if c != "acquisition_channel"]
    if not months:
        return rows.select(
            "acquisition_channel", "billing_month", F.col("total_revenue").cast("double").alias("total_revenue")
        ).limit(0)
    long = wide.unpivot(["acquisition_channel"], months, "_m", "total_revenue")
    return long.select("acquisition_channel", F.to_date("_m").alias("billing_month"), "total_revenue")


# ---------------------------------------------------------------- products


def product_population(products: DataFrame) -> DataFrame:
    """Products with at least one unit sold."""
    return products.filter(F.col("total_units_sold") > 0)


def product_summary(products: DataFrame) -> DataFrame:
    """Product count, mean margin, mean return rate and units sold over selling products."""
    return product_population(products).agg(
        F.count(F.lit(1)).alias("total_products"),
        F.avg("avg_gross_margin_pct").alias("avg_gross_margin_pct"),
        F.avg("return_rate").alias("avg_return_rate"),
        F.sum("total_units_sold").cast("long").alias("total_units_sold"),
    )


def category_department_rollup(products: DataFrame) -> DataFrame:
    """Revenue, units and mean margin (4 dp) per category and department, with the median margin."""
    rows = product_population(products).filter(F.col("category").isNotNull() & F.col("department").isNotNull())
    g = rows.groupBy("category", "department").agg(
        exact_sum("total_revenue").cast("double").alias("total_revenue"),
        F.sum("total_units_sold").cast("long").alias("total_units"),
        round_half_even(F.avg("avg_gross_margin_pct"), 4).alias("avg_margin"),
    )
    return g.withColumn("margin_midpoint", g.agg(F.median("avg_margin").cast("double")).scalar())


def category_margin_vs_returns(products: DataFrame) -> DataFrame:
    """Per category: mean margin and return percent (1 dp), revenue and units."""
    rows = product_population(products).filter(F.col("category").isNotNull())
    g = rows.groupBy("category").agg(
        F.avg("avg_gross_margin_pct").alias("_m"),
        F.avg("return_rate").alias("_r"),
        exact_sum("total_revenue").cast("double").alias("total_revenue"),
        F.sum("total_units_sold").cast("long").alias("total_units"),
    )
    return g.select(
        "category",
        round_half_even(F.col("_m") * 100, 1).alias("margin_pct"),
        round_half_even(F.col("_r") * 100, 1).alias("return_pct"),
        "total_revenue",
        "total_units",
    )


TOP_PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "department", "brand", "total_units_sold", "total_revenue",
    "avg_sale_price", "avg_gross_margin_pct", "return_rate", "revenue_rank_in_category", "overall_revenue_rank",
)


def top_products(products: DataFrame, n: int | None = 20) -> DataFrame:
    """The first ``n`` selling products by overall revenue rank (ties by id); ``None`` for all."""
    ordered = product_population(products).orderBy("overall_revenue_rank", "product_id")
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.select(*TOP_PRODUCT_COLUMNS)


# ---------------------------------------------------------------- traffic


def monthly_unique_visitors_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly events and approximate distinct visitors and sessions straight from the raw clickstream.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so each
    task ships a few kilobytes per month whatever the traffic.
    """
    g = events.groupBy(month_start(utc_date("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_visitors"),
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions"),
    )
    return g.select(
        "month",
        F.col("events").cast("long").alias("events"),
        F.col("approx_visitors").cast("long").alias("approx_visitors"),
        F.col("approx_sessions").cast("long").alias("approx_sessions"),
    )
