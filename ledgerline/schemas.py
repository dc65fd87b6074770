"""Declared schemas of the raw sources, the lookups and the contracted tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "struct<reason:string>": T.StructType([T.StructField("reason", T.StringType())]),
}


def ddl(text: str) -> T.StructType:
    """A StructType from a ``name type, name type, ...`` list of the simple types above."""
    fields = []
    for part in text.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


# Raw sources, one Parquet table each.
SOURCES: dict[str, T.StructType] = {
    "shop_users": ddl(
        "id bigint, first_name string, last_name string, email string, age bigint, gender string, "
        "state string, street_address string, postal_code string, city string, country string, "
        "latitude double, longitude double, traffic_source string, created_at timestamp"
    ),
    "shop_orders": ddl(
        "order_id bigint, user_id bigint, status string, gender string, num_of_item bigint, "
        "created_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp"
    ),
    "order_items": ddl(
        "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, "
        "status string, sale_price double, created_at timestamp, shipped_at timestamp, "
        "delivered_at timestamp, returned_at timestamp"
    ),
    "products": ddl(
        "id bigint, name string, category string, brand string, department string, sku string, "
        "cost double, retail_price double, distribution_center_id bigint"
    ),
    "inventory_items": ddl(
        "id bigint, product_id bigint, product_category string, product_name string, "
        "product_brand string, product_retail_price double, product_department string, "
        "product_sku string, product_distribution_center_id bigint, cost double, "
        "created_at timestamp, sold_at timestamp"
    ),
    "web_events": ddl(
        "id bigint, user_id bigint, sequence_number bigint, session_id string, event_type string, "
        "ip_address string, city string, state string, postal_code string, browser string, "
        "traffic_source string, uri string, created_at timestamp"
    ),
    "distribution_centers": ddl("id bigint, name string, latitude double, longitude double"),
    "run_invocations": ddl(
        "ci_run_id string, project_id string, target_name string, run_started_at string, "
        "run_completed_at string, exit_code string, commit_sha string, git_ref string, run_results string"
    ),
    "warehouse_jobs": ddl(
        "job_id string, project_id string, state string, error_result struct<reason:string>, "
        "total_bytes_processed bigint"
    ),
}

# Small lookups ("seeds").
CHANNEL_MAP = ddl("raw_traffic_source string, normalized_channel string, is_paid boolean")
CHURN_THRESHOLDS = ddl("segment string, churn_days bigint, ltv_target_usd bigint")
SEEDS: dict[str, T.StructType] = {
    "traffic_source_map": CHANNEL_MAP,
    "churn_thresholds": CHURN_THRESHOLDS,
}

_AUDIT = "_loaded_at timestamp, _run_id string, _source_model string"

# Contracted tables: exact names and types, plus the columns that may never be null.
BRZ_USERS = ddl(
    "user_id bigint, first_name string, last_name string, email string, age bigint, gender string, "
    "state string, street_address string, postal_code string, city string, country string, "
    "latitude double, longitude double, traffic_source string, created_at timestamp, " + _AUDIT
)
BRZ_USERS_REQUIRED = ("user_id", "email", "created_at")

BRZ_PRODUCTS = ddl(
    "product_id bigint, product_name string, category string, brand string, department string, "
    "sku string, cost double, retail_price double, distribution_center_id bigint, " + _AUDIT
)
BRZ_PRODUCTS_REQUIRED = ("product_id", "category")

FCT_ORDERS = ddl(
    "order_sk string, order_id bigint, user_id bigint, user_sk string, status string, "
    "is_completed boolean, is_refunded boolean, created_at timestamp, shipped_at timestamp, "
    "delivered_at timestamp, returned_at timestamp, order_date date, order_month date, "
    "num_of_item bigint, hours_to_ship bigint, hours_to_deliver bigint, order_revenue double, "
    "order_gross_margin double, num_line_items bigint, num_returned_items bigint, "
    "is_subscriber boolean, customer_segment string, cohort_month date, billing_month date"
)
FCT_ORDERS_REQUIRED = ("order_sk", "order_id", "user_id", "order_date")
