"""Declared rules on the sample tables, and planted faults that the checks must catch."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.operators import quality
from ledgerline.plans import jobs
from tests.builders import table, ts
from tests.conftest import data_dir


def test_source_rules_cover_thirty(spark):
    report = jobs.quality_report(spark, data_dir("sf0.01")).collect()
    assert len(report) == 30
    by = {(r.table_name, r.column_name, r.test_name): r for r in report}
    # Repeated line ids and repeated event deliveries are real in the samples.
    assert by[("order_items", "id", "unique")].status == "error"
    assert by[("web_events", "user_id", "not_null")].status == "warn"
    assert by[("shop_users", "id", "unique")].status == "pass"
    with pytest.raises(quality.QualityFailure):
        quality.assert_quality(jobs.quality_report(spark, data_dir("sf0.01")))


def test_planted_faults_are_caught(spark):
    # Made-up rows: a repeated key, a null email, an unlisted status and an out-of-range price.
    users = table(spark, "shop_users", [{"id": 1, "email": None, "created_at": ts(2024, 1, 1)},
                                        {"id": 1, "email": "a@example.test", "created_at": ts(2024, 1, 1)}])
    orders = table(spark, "shop_orders", [{"order_id": 5, "user_id": 1, "status": "lost", "created_at": ts(2024, 1, 1)},
                                          {"order_id": 6, "user_id": 1, "status": "Complete", "created_at": ts(2024, 1, 1)}])
    rules = [r for r in quality.SOURCE_RULES if r.table in ("shop_users", "shop_orders")]
    rep = {(r.column_name, r.test_name): r for r in quality.quality_report(
        {"shop_users": users, "shop_orders": orders}, rules).collect()}
    assert rep[("id", "unique")].failures == 1 and rep[("id", "unique")].status == "error"
    assert rep[("email", "not_null")].failures == 1
    assert rep[("status", "accepted_values")].failures == 2 and rep[("status", "accepted_values")].status == "warn"
    items = spark.createDataFrame([(1, 1, -1.0), (2, 1, 10_000.0), (3, 1, 10_000.5), (4, 1, None)],
                                  "order_item_id bigint, order_id bigint, sale_price double")
    assert sorted(r.order_item_id for r in quality.check_sale_price_range(items).collect()) == [1, 3]


def test_between_with_condition(spark):
    churn = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "a", None), (dt.date(2024, 2, 1), "a", 1.5), (dt.date(2024, 3, 1), "a", 0.5)],
        "cohort_month date, customer_segment string, subscriber_churn_rate double",
    )
    assert quality.check_churn_rate_bounds(churn).count() == 1


def test_contract_enforcement(spark):
    df = table(spark, "products", [{"id": 1, "category": None}])
    from ledgerline.config import RunContext
    from ledgerline.sources import bronze

    brz = bronze.ingest_products(df, RunContext())
    with pytest.raises(quality.ContractViolation):
        quality.enforce_contract(brz, schemas.BRZ_PRODUCTS, schemas.BRZ_PRODUCTS_REQUIRED, "brz_products")
    with pytest.raises(quality.ContractViolation):
        quality.enforce_contract(brz.drop("sku"), schemas.BRZ_PRODUCTS, (), "brz_products")


def test_model_rules_run(spark):
    report = jobs.model_quality_checks(spark, data_dir("sf0.01")).collect()
    assert len(report) == len(quality.MODEL_RULES)
    by = {(r.table_name, r.column_name, r.test_name): r for r in report}
    assert by[("dim_users", "user_id", "unique")].status == "pass"
    assert by[("fct_order_items", "order_item_id", "unique")].status == "pass"


def test_freshness(spark):
    rows = {r.table_name: r for r in jobs.source_freshness(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == set(quality.FRESHNESS_LIMITS)
    for r in rows.values():
        assert r.status in ("pass", "warn", "error")


def test_lookup_with_wrong_schema_fails(spark, tmp_path):
    from ledgerline.sources.tables import SchemaMismatch, load_seed

    path = str(tmp_path / "traffic_source_map.parquet")
    # Made-up lookup whose flag column arrives as text.
    spark.createDataFrame([("Organic", "organic_search", "no")], "raw_traffic_source string, normalized_channel string, is_paid string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_seed(spark, path, schemas.CHANNEL_MAP)
    good = load_seed(spark, f"{data_dir('sf0.01')}/traffic_source_map.parquet", schemas.CHANNEL_MAP)
    assert good.count() == 7
