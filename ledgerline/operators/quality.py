"""Data-quality checks: declared rules, freshness, contracts and business assertions.

A check returns its *violating rows*; no rows means a pass.  A rule report
evaluates many rules at once: all row-level rules of a table share one
aggregation (one scan), and each uniqueness rule is one grouped count.
Every rule is evaluated even when others fail; raising is a separate step.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.config import as_date, as_timestamp

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class QualityFailure(RuntimeError):
    """A check of error severity found violating rows."""


class ContractViolation(ValueError):
    """A table does not match its declared contract."""


@dataclasses.dataclass(frozen=True)
class Rule:
    """One declared test of a column."""

    table: str
    column: str
    test: str  # not_null, unique, accepted_values or between
    severity: str = "error"
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    where: str | None = None


def _rules(table: str, spec: Iterable[tuple]) -> list[Rule]:
    out = []
    for item in spec:
        column, test, *rest = item
        opts = rest[0] if rest else {}
        out.append(Rule(table, column, test, **opts))
    return out


WARN = {"severity": "warn"}
ORDER_STATUSES = ("complete", "cancelled", "returned", "shipped", "processing")

# Source tests: unique and not_null on every key, plus the listed column tests.
SOURCE_RULES: list[Rule] = [
    *_rules("shop_users", [("id", "unique"), ("id", "not_null"), ("email", "not_null"), ("email", "unique", WARN),
                           ("created_at", "not_null")]),
    *_rules("shop_orders", [("order_id", "unique"), ("order_id", "not_null"), ("user_id", "not_null"),
                            ("status", "not_null"),
                            ("status", "accepted_values", {"severity": "warn", "values": ORDER_STATUSES})]),
    *_rules("order_items", [("id", "unique"), ("id", "not_null"), ("order_id", "not_null"), ("user_id", "not_null"),
                            ("product_id", "not_null")]),
    *_rules("products", [("id", "unique"), ("id", "not_null"), ("name", "not_null", WARN), ("category", "not_null")]),
    *_rules("web_events", [("id", "unique"), ("id", "not_null"), ("user_id", "not_null", WARN),
                           ("session_id", "not_null"), ("event_type", "not_null")]),
    *_rules("inventory_items", [("id", "unique"), ("id", "not_null"), ("product_id", "not_null")]),
    *_rules("distribution_centers", [("id", "unique"), ("id", "not_null"), ("name", "not_null")]),
]

AGE_BANDS = ("gen_z", "millennial", "gen_x", "boomer_plus")
SUBSCRIBER_STATUSES = ("active", "churned", "never_ordered")
SEGMENTS = ("high_value", "standard", "low_value")
MOVEMENT_TYPES = ("new", "retained", "expansion", "contraction", "churned")


def _key(col: str) -> list[tuple]:
    return [(col, "unique"), (col, "not_null")]


# Declared tests of the warehouse's own bronze, silver and gold tables.
MODEL_RULES: list[Rule] = [
    *_rules("brz_users", [*_key("user_id"), ("email", "not_null"), ("email", "unique", WARN), ("created_at", "not_null")]),
    *_rules("brz_orders", [*_key("order_id"), ("user_id", "not_null"), ("status", "not_null"),
                           ("status", "accepted_values", {"severity": "warn", "values": ORDER_STATUSES}),
                           ("created_date", "not_null"), ("created_at", "not_null")]),
    *_rules("brz_order_items", [*_key("order_item_id"), ("order_id", "not_null"), ("user_id", "not_null"),
                                ("product_id", "not_null"), ("sale_price", "not_null")]),
    *_rules("brz_products", _key("product_id")),
    *_rules("brz_events", [*_key("event_id"), ("user_id", "not_null", WARN), ("session_id", "not_null"),
                           ("event_type", "not_null"), ("event_date", "not_null")]),
    *_rules("brz_inventory_items", [*_key("inventory_item_id"), ("product_id", "not_null")]),
    *_rules("brz_distribution_centers", [*_key("distribution_center_id"), ("distribution_center_name", "not_null")]),
    *_rules("slv_users", [*_key("user_id"), ("email", "not_null"), ("email", "unique", WARN), ("cohort_month", "not_null"),
                          ("acquisition_channel", "not_null"), ("age_band", "not_null"),
                          ("age_band", "accepted_values", {"values": AGE_BANDS})]),
    *_rules("slv_orders", [*_key("order_id"), ("user_id", "not_null"),
                           ("status", "accepted_values", {"values": ORDER_STATUSES}), ("order_month", "not_null")]),
    *_rules("slv_order_items", [*_key("order_item_id"), ("order_id", "not_null"), ("sale_price", "not_null"),
                                ("sale_price", "between", {"min_value": 0, "max_value": 10000})]),
    *_rules("slv_products", [*_key("product_id"), ("product_name", "not_null", WARN), ("category", "not_null")]),
    *_rules("slv_events", [*_key("event_id"), ("session_id", "not_null"), ("event_type", "not_null")]),
    *_rules("slv_inventory_aging", [*_key("inventory_item_id"), ("product_id", "not_null")]),
    *_rules("dim_users", [*_key("user_sk"), *_key("user_id"), ("email", "not_null"), ("email", "unique", WARN),
                          ("cohort_month", "not_null"), ("subscriber_status", "not_null"),
                          ("subscriber_status", "accepted_values", {"values": SUBSCRIBER_STATUSES}),
                          ("customer_segment", "not_null"),
                          ("customer_segment", "accepted_values", {"values": SEGMENTS})]),
    *_rules("dim_products", [*_key("product_sk"), *_key("product_id"), ("product_name", "not_null", WARN),
                             ("category", "not_null")]),
    *_rules("dim_date", [*_key("date_id"), *_key("date_day")]),
    *_rules("dim_distribution_centers", [*_key("distribution_center_sk"), *_key("distribution_center_id")]),
    *_rules("fct_orders", [*_key("order_sk"), *_key("order_id"), ("user_id", "not_null"), ("order_date", "not_null"),
                           ("order_revenue", "between", {"min_value": 0})]),
    *_rules("fct_order_items", [*_key("order_item_sk"), *_key("order_item_id"), ("sale_price", "not_null"),
                                ("sale_price", "between", {"min_value": 0, "max_value": 10000})]),
    *_rules("fct_user_sessions", [*_key("session_sk"), ("session_id", "not_null"),
                                  ("session_duration_sec", "between", {"min_value": 0})]),
    *_rules("rpt_mrr", [("revenue_month", "not_null"), ("user_id", "not_null"),
                        ("monthly_revenue", "between", {"min_value": 0}), ("mrr_movement_type", "not_null"),
                        ("mrr_movement_type", "accepted_values", {"values": MOVEMENT_TYPES})]),
    *_rules("rpt_churn", [("cohort_month", "not_null"), ("customer_segment", "not_null"),
                          ("subscriber_churn_rate", "between",
                           {"min_value": 0, "max_value": 1, "where": "subscriber_churn_rate is not null"})]),
    *_rules("rpt_cohort_retention", [("cohort_month", "not_null"), ("period_number", "not_null"),
                                     ("period_number", "between", {"min_value": 0}),
                                     ("retention_rate", "between", {"min_value": 0, "max_value": 1})]),
    *_rules("rpt_customer_ltv", [*_key("user_id"), ("observed_ltv", "between", {"min_value": 0})]),
    *_rules("rpt_product_analytics", _key("product_id")),
    *_rules("rpt_subscription_health", _key("revenue_month")),
    *_rules("rpt_cac_and_payback", [("cohort_month", "not_null"), ("acquisition_channel", "not_null")]),
    *_rules("rpt_revenue_by_segment", [("billing_month", "not_null")]),
]


# ---------------------------------------------------------------- single checks


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring more than once, with their counts."""
    return (
        df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Distinct non-null values outside ``values`` (case-sensitive), with counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _between_violation(col: str, lo, hi, where: str | None) -> F.Column:
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    bad = c.isNotNull() & bad
    if where:
        bad = F.expr(where) & bad
    return bad


def check_between(df: DataFrame, col: str, lo=None, hi=None, where: str | None = None) -> DataFrame:
    """Rows outside the inclusive range ``[lo, hi]`` (either bound optional); nulls pass."""
    return df.filter(_between_violation(col, lo, hi, where))


# ---------------------------------------------------------------- rule reports


def _row_level_failures(df: DataFrame, rule: Rule) -> F.Column:
    if rule.test == "not_null":
        return F.count_if(F.col(rule.column).isNull())
    if rule.test == "between":
        return F.count_if(_between_violation(rule.column, rule.min_value, rule.max_value, rule.where))
    if rule.test == "accepted_values":
        c = F.col(rule.column)
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(rule.values)), c))
    raise ValueError(f"unknown row-level test {rule.test}")


def _label(rule: Rule, failures: F.Column) -> list[F.Column]:
    return [
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.test).alias("test_name"),
        F.lit(rule.severity).alias("severity"),
        failures.cast("long").alias("failures"),
    ]


def rule_failures(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Failure count of every rule: one row per rule."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, trs in by_table.items():
        df = tables[table]
        row_rules = [r for r in trs if r.test != "unique"]
        if row_rules:
            agg = df.agg(*[_row_level_failures(df, r).alias(f"_r{i}") for i, r in enumerate(row_rules)])
            labels = F.array(
                *[F.struct(*_label(r, F.col(f"_r{i}"))) for i, r in enumerate(row_rules)]
            )
            parts.append(agg.select(F.explode(labels).alias("_x")).select("_x.*"))
        for r in trs:
            if r.test == "unique":
                dup = check_unique(df, r.column).agg(F.count(F.lit(1)).alias("_n"))
                parts.append(dup.select(*_label(r, F.col("_n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Per rule: failures and status (``pass``, or the rule's severity when it fails)."""
    f = rule_failures(tables, rules)
    return f.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))


def assert_quality(report: DataFrame) -> DataFrame:
    """Raise when any error-severity rule failed; otherwise return the report."""
    failed = report.filter(F.col("status") == "error").select("table_name", "column_name", "test_name", "failures")
    bad = failed.collect()
    if bad:
        names = ", ".join(f"{r.table_name}.{r.column_name} {r.test_name} ({r.failures})" for r in bad)
        raise QualityFailure(f"{len(bad)} error-level rule(s) failed: {names}")
    return report


# ---------------------------------------------------------------- freshness

# Hours after which the newest record of a source warns / errors.
FRESHNESS_LIMITS: dict[str, tuple[float, float]] = {
    "shop_users": (48, 168),
    "shop_orders": (24, 72),
    "order_items": (24, 72),
    "web_events": (6, 24),
    "inventory_items": (48, 168),
}


def source_freshness(
    df: DataFrame, table_name: str, as_of, warn_hours: float, error_hours: float, col: str = "created_at"
) -> DataFrame:
    """Age in hours of the newest ``col`` of one table, graded pass, warn or error."""
    ts = F.lit(as_timestamp(as_of)).cast("timestamp")
    g = df.agg(F.max(col).alias("max_created_at"))
    age = (F.unix_micros(ts) - F.unix_micros(F.col("max_created_at"))).cast("double") / F.lit(3_600_000_000.0)
    status = F.when(F.col("age_hours") > error_hours, "error").when(F.col("age_hours") > warn_hours, "warn").otherwise("pass")
    return g.select(F.lit(table_name).alias("table_name"), "max_created_at", age.alias("age_hours")).withColumn(
        "status", status
    )


def freshness_report(tables: Mapping[str, DataFrame], as_of, limits: Mapping[str, tuple[float, float]] = FRESHNESS_LIMITS) -> DataFrame:
    """Freshness of every timed source."""
    parts = [source_freshness(tables[name], name, as_of, w, e) for name, (w, e) in limits.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- contracts


def enforce_contract(df: DataFrame, schema: T.StructType, required: Iterable[str] = (), name: str = "table") -> DataFrame:
    """Insist on exact column names and types, and no nulls in ``required`` columns.

    The schema comparison needs no data; the null check is one aggregation.
    Raises ``ContractViolation``; returns ``df`` unchanged when it holds.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    declared = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if actual != declared:
        raise ContractViolation(f"{name}: columns {actual} differ from the contract {declared}")
    required = list(required)
    if required:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        nulls = {c: counts[c] for c in required if counts[c]}
        if nulls:
            raise ContractViolation(f"{name}: null values in required columns {nulls}")
    return df


def assert_same_schema(batch: DataFrame, target_schema: T.StructType, name: str = "table") -> None:
    """Schema-drift guard: a batch must have the target's exact columns and types."""
    enforce_contract(batch, target_schema, (), name)


# ---------------------------------------------------------------- business assertions


def check_mrr_non_negative(mrr: DataFrame) -> DataFrame:
    """Non-churned MRR rows with negative monthly revenue (error level)."""
    return mrr.filter((F.col("mrr_movement_type") != "churned") & (F.col("monthly_revenue") < 0)).select(
        "revenue_month", "user_id", "monthly_revenue"
    )


def check_churn_rate_bounds(churn: DataFrame) -> DataFrame:
    """Churn rows whose non-null subscriber churn rate lies outside [0, 1] (error level)."""
    r = F.col("subscriber_churn_rate")
    return churn.filter(r.isNotNull() & ((r < 0) | (r > 1))).select("cohort_month", "customer_segment", "subscriber_churn_rate")


def check_no_future_orders(fct_orders: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Orders dated after the run date (warning level: a sign of source clock faults)."""
    return fct_orders.filter(F.col("order_date") > F.lit(as_date(as_of))).select(
        "order_id", "user_id", "created_at", "order_date"
    )


def check_sale_price_range(items: DataFrame, lo: float = 0, hi: float = 10_000) -> DataFrame:
    """Order lines with a sale price outside ``[lo, hi]``; null prices pass."""
    return check_between(items, "sale_price", lo, hi).select("order_item_id", "order_id", "sale_price")
