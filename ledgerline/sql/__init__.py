"""Reference SQL (DuckDB dialect) stating what each layer and query returns.

Each ``<name>.sql`` file is one SELECT over the raw tables and earlier layers,
referred to by name.  ``reference_sql(name)`` prefixes the earlier layers as
common table expressions, in the warehouse's build order, so the statement
runs against the raw tables alone.  Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources

# Build order of the layers that later statements refer to.
LAYERS = (
    "slv_users", "slv_orders", "slv_order_items", "slv_products", "slv_events",
    "dim_users", "dim_products", "fct_orders", "fct_order_items", "fct_user_sessions",
    "rpt_mrr", "rpt_churn", "rpt_cohort_retention", "rpt_customer_ltv", "rpt_cac_and_payback",
    "session_funnel_monthly", "rpt_subscription_health", "rpt_product_analytics", "rpt_revenue_by_segment",
    "churn_totals", "retention_rollup", "mrr_waterfall", "mrr_movement_mix",
    "run_bounds", "run_steps_flatten", "step_rows", "step_job_reconcile", "run_summary",
)


def statement(name: str) -> str:
    """The SELECT of one layer or query, as written in its file."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def over_layers(select: str, layers: tuple[str, ...] = LAYERS) -> str:
    """A statement that may name the given layers, made self-contained over the raw tables."""
    ctes = ",\n".join(f"{layer} as (\n{statement(layer)}\n)" for layer in layers)
    return f"with {ctes}\n{select}"


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    if name in LAYERS:
        return over_layers(f"select * from {name}", LAYERS[: LAYERS.index(name) + 1])
    return over_layers(f"select * from (\n{statement(name)}\n)")


def available() -> list[str]:
    """Names that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
