"""Hand-worked cases: versions at a point in time, stock balances, capture gaps."""

import datetime as dt

from ledgerline.operators import history, stock
from tests.builders import table, ts


def test_version_at_a_rows_time(spark):
    versions = spark.createDataFrame(
        [(1, "red", ts(2021, 1, 1), ts(2022, 1, 1)), (1, "blue", ts(2022, 1, 1), None), (2, "green", ts(2021, 1, 1), ts(2021, 6, 1)),
         (2, None, ts(2023, 1, 1), None), (None, "lost", ts(2020, 1, 1), None)],
        "item long, colour string, valid_from timestamp, valid_to timestamp",
    )
    rows = spark.createDataFrame(
        [("before", 1, ts(2020, 12, 31)), ("first", 1, ts(2021, 1, 1)), ("last", 1, ts(2021, 12, 31, 23, 59, 59)), ("turn", 1, ts(2022, 1, 1)),
         ("gap", 2, ts(2022, 1, 1)), ("null value", 2, ts(2024, 1, 1)), ("no time", 1, None), ("no key", None, ts(2024, 1, 1)),
         ("unknown", 3, ts(2024, 1, 1)), ("turn", 1, ts(2022, 1, 1))],
        "row string, item long, at timestamp",
    )
    got = history.version_at(rows, versions, "item", "at", {"colour": "colour_then", "valid_from": "since"}).collect()
    assert len(got) == 10
    assert {(r.row, r.colour_then, r.since and r.since.year) for r in got} == {
        ("before", None, None), ("first", "red", 2021), ("last", "red", 2021), ("turn", "blue", 2022), ("gap", None, None),
        ("null value", None, 2023), ("no time", None, None), ("no key", None, None), ("unknown", None, None),
    }


def test_stock_is_a_running_balance(spark):
    def unit(i, created, sold, cost=5.0, category=" Tops "):
        return {"id": i, "created_at": created, "sold_at": sold, "cost": cost, "product_category": category, "product_distribution_center_id": 1}

    units = table(spark, "inventory_items", [
        unit(1, ts(2020, 5, 1), None), unit(2, ts(2020, 5, 1), ts(2020, 6, 1)),  # opening stock, and gone before the first month
        unit(3, ts(2021, 1, 31), ts(2021, 3, 1), None), unit(4, ts(2021, 2, 1), ts(2021, 2, 2)),
        unit(5, ts(2021, 3, 5), ts(2021, 1, 5)),  # sold before it arrived
        unit(6, None, ts(2021, 1, 5)), unit(7, ts(2021, 5, 1), None), unit(8, ts(2021, 2, 1), None, 1.0, "  "),
    ])
    got = stock.monthly_stock_position(units, dt.date(2021, 1, 1), dt.date(2021, 4, 1)).collect()
    rows = sorted((r.product_category or "", r.month.month, r.units_received, r.units_sold, r.units_on_hand, r.stock_cost) for r in got)
    assert rows == [
        ("", 1, 0, 0, 0, 0), ("", 2, 1, 0, 1, 1), ("", 3, 0, 0, 1, 1), ("", 4, 0, 0, 1, 1),
        ("tops", 1, 1, 1, 2, 5), ("tops", 2, 1, 1, 2, 5), ("tops", 3, 1, 1, 1, 5), ("tops", 4, 0, 0, 1, 5),
    ]
