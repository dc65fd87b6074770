"""Shared fixtures: one local Spark session, DuckDB views over the sample tables, a comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = (
    "shop_users", "shop_orders", "order_items", "products", "inventory_items", "web_events",
    "distribution_centers", "traffic_source_map", "churn_thresholds", "run_invocations", "warehouse_jobs",
)


def data_dir(scale: str) -> str:
    """Folder of one sample scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerline-scratch-")


def duck_for(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.sql(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(data_dir("sf0.01"))


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if hasattr(v, "isoformat"):
        try:
            v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(_norm(x))) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-6):
    """Order-insensitive equality of two row lists, floats within a tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            else:
                assert _norm(x) == _norm(y), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.sql(sql).fetchall()]
