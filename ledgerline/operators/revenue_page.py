"""The revenue page's charts for every choice of one value segment and one product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import exact_sum, round_half_even, safe_divide

CHOICE = ("segment", "category")
VALUES = {
    "billing_month": "date", "label": "string", "total_revenue": "double", "total_gross_margin": "double", "gm_pct": "double",
    "margin_band": "string", "subscriber_orders": "long", "non_subscriber_orders": "long", "sub_share_pct": "double",
}


def _chart(name: str, **values: Column | str) -> Column:
    """One row of a chart; values that the chart lacks are null."""
    row = [F.col(v) if isinstance(v, str) else v for v in (values.get(k, F.lit(None)) for k in VALUES)]
    return F.struct(F.lit(name).alias("chart"), *(c.cast(t).alias(k) for c, (k, t) in zip(row, VALUES.items(), strict=True)))


def revenue_page_choices(rev: DataFrame, n_countries: int = 40) -> DataFrame:
    """All five charts for each pair of segment and category that occurs in the revenue table.

    One aggregation over grouping sets gives the totals per month, country and channel within each choice, so the revenue
    rows are read and shuffled once, however many choices there are. Rows without a segment or category belong to no choice.
    """
    month, country, channel = "billing_month", "country", "acquisition_channel"
    rows = rev.withColumnRenamed("customer_segment", "segment").filter("segment is not null and category is not null")
    sets = [[*CHOICE, month], [*CHOICE], [*CHOICE, country], [*CHOICE, month, channel]]
    totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], *CHOICE, month, country, channel).agg(
        F.grouping(month).alias("all_months"), F.grouping(country).alias("all_countries"), F.grouping(channel).alias("all_channels"),
        exact_sum("total_revenue").alias("revenue"), exact_sum("total_gross_margin").alias("margin"),
        F.sum("subscriber_orders").alias("subscribed"), F.sum("non_subscriber_orders").alias("others"),
        F.avg("subscriber_revenue_share").alias("share"),
    )
    by_channel = totals.filter("all_channels = 0 and billing_month is not null and acquisition_channel is not null")
    charts = totals.filter("all_channels = 1")

    place = F.row_number().over(Window.partitionBy(*CHOICE, "all_countries").orderBy(F.col("revenue").desc(), country))
    gm = round_half_even(safe_divide(F.col("margin") * 100, "revenue"), 1)
    band = F.when(gm > 40, "high").when(gm > 25, "medium").otherwise("low")
    monthly = F.array(
        _chart("segment_revenue_trend", billing_month=month, total_revenue="revenue"),
        _chart("subscriber_mix", billing_month=month, subscriber_orders="subscribed", non_subscriber_orders="others",
               sub_share_pct=round_half_even(F.col("share") * 100, 1)),
    )
    overall = F.array(_chart("category_margin", total_revenue="revenue", total_gross_margin="margin", gm_pct=gm, margin_band=band))
    top = F.array(_chart("top_countries", label=country, total_revenue="revenue"))
    countries = charts.filter("all_countries = 0 and country is not null").withColumn("place", place).filter(F.col("place") <= n_countries)
    others = charts.filter("all_countries = 1 and (all_months = 1 or billing_month is not null)")

    # Every channel and month of a choice: both are few, so the grid is built from one row per choice.
    grid = (
        by_channel.groupBy(*CHOICE).agg(F.collect_set(month).alias("months"), F.collect_set(channel).alias("channels"))
        .select(*CHOICE, F.explode("months").alias(month), "channels").select(*CHOICE, month, F.explode("channels").alias(channel))
        .join(by_channel.select(*CHOICE, month, channel, "revenue"), [*CHOICE, month, channel], "left")
    )
    filled = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    return (
        others.select(*CHOICE, F.inline(F.when(F.col("all_months") == 0, monthly).otherwise(overall)))
        .unionByName(countries.select(*CHOICE, F.inline(top)))
        .unionByName(grid.select(*CHOICE, F.inline(F.array(
            _chart("channel_revenue_matrix", billing_month=month, label=channel, total_revenue=filled)))))
    )
