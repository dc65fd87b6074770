"""Type-2 slowly changing history (snapshots) of users and products.

A snapshot run compares the current rows with the open versions of the
history in one full outer join on the key and emits, per key, the versions to
keep, close or open; a single ``explode`` turns "close the old and open a new
version" into two rows without a second pass over the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import as_timestamp
from ledgerline.functions import surrogate_key

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")

USER_TRACKED = ("email", "first_name", "last_name", "state", "city", "country", "raw_traffic_source")
USER_COLUMNS = (
    "user_id", "email", "first_name", "last_name", "state", "city", "country", "raw_traffic_source",
    "acquisition_channel", "age_band", "cohort_month", "created_at",
)
PRODUCT_TRACKED = ("product_name", "category", "brand", "retail_price", "cost")
PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "brand", "department", "sku", "cost", "retail_price",
    "standard_margin", "standard_margin_pct", "distribution_center_id", "distribution_center_name",
)


def _open_versions(current: DataFrame, key: str, ts) -> DataFrame:
    return current.withColumns(
        {
            "scd_id": surrogate_key(F.col(key), ts),
            "updated_at": ts,
            "valid_from": ts,
            "valid_to": F.lit(None).cast("timestamp"),
        }
    )


def scd2_apply(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    check_cols: tuple[str, ...],
    run_ts: dt.date | dt.datetime,
) -> DataFrame:
    """The history after one snapshot of ``current`` taken at ``run_ts``.

    New keys and returning keys open a version; a key whose tracked columns
    changed (compared null-safely) closes its open version at ``run_ts`` and
    opens a new one; a key missing from ``current`` is closed; anything else
    is untouched.  Applying the same snapshot twice changes nothing.
    """
    ts = F.lit(as_timestamp(run_ts)).cast("timestamp")
    data_cols = current.columns
    if history is None:
        return _open_versions(current, key, ts)
    closed = history.filter(F.col("valid_to").isNotNull()).select(*data_cols, *VERSION_COLUMNS)
    open_ = history.filter(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"o_{c}") for c in (*data_cols, *VERSION_COLUMNS)])
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in data_cols])
    j = o.join(c, o[f"o_{key}"] == c[f"c_{key}"], "full_outer")
    in_o, in_c = F.col(f"o_{key}").isNotNull(), F.col(f"c_{key}").isNotNull()
    same = F.lit(True)
    for col in check_cols:
        same = same & F.col(f"o_{col}").eqNullSafe(F.col(f"c_{col}"))
    emit = (
        F.when(in_o & in_c & same, F.array(F.lit("keep")))
        .when(in_o & in_c, F.array(F.lit("close"), F.lit("open")))
        .when(in_o, F.array(F.lit("close")))
        .otherwise(F.array(F.lit("open")))
    )
    rows = j.withColumn("_emit", F.explode(emit))
    is_open = F.col("_emit") == "open"
    out = rows.select(
        *[F.when(is_open, F.col(f"c_{x}")).otherwise(F.col(f"o_{x}")).alias(x) for x in data_cols],
        F.when(is_open, surrogate_key(F.col(f"c_{key}"), ts)).otherwise(F.col("o_scd_id")).alias("scd_id"),
        F.when(is_open, ts).otherwise(F.col("o_updated_at")).alias("updated_at"),
        F.when(is_open, ts).otherwise(F.col("o_valid_from")).alias("valid_from"),
        F.when(F.col("_emit") == "close", ts)
        .when(is_open, F.lit(None).cast("timestamp"))
        .otherwise(F.col("o_valid_to"))
        .alias("valid_to"),
    )
    return closed.unionByName(out)


def snapshot_users(history: DataFrame | None, users: DataFrame, run_ts) -> DataFrame:
    """User history keyed on ``user_id``; versions on contact, location and raw source changes."""
    return scd2_apply(history, users.select(*USER_COLUMNS), "user_id", USER_TRACKED, run_ts)


def snapshot_products(history: DataFrame | None, products: DataFrame, run_ts) -> DataFrame:
    """Product history keyed on ``product_id``; versions on name, category, brand, price and cost."""
    return scd2_apply(history, products.select(*PRODUCT_COLUMNS), "product_id", PRODUCT_TRACKED, run_ts)


def scd2_current(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col("valid_to").isNull())


def version_at(rows: DataFrame, history: DataFrame, key: str, at: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row what its key's version said at the row's time ``at``.

    ``columns`` maps columns of the history to the names they get.  A version holds from ``valid_from`` up to, not
    including, ``valid_to``.  Where none holds, or key or time is null, the new columns are null and the row stays.

    The history is folded to one row per key first, so the join never repeats a row, and the rows of a busy key can be
    divided among tasks.  Of versions that overlap, the one that began last counts.
    """
    version = F.struct("valid_from", "valid_to", *[F.col(c).alias(f"_{c}") for c in columns if c != "valid_from"])
    folded = history.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_list(version)).alias("_versions"))
    time = F.col(at)
    holds = F.filter("_versions", lambda v: (v["valid_from"] <= time) & (v["valid_to"].isNull() | (time < v["valid_to"])))
    found = rows.join(folded, rows[key] == folded["_key"], "left").withColumn("_version", F.try_element_at(holds, F.lit(-1)))
    named = [F.col("_version")["valid_from" if c == "valid_from" else f"_{c}"].alias(name) for c, name in columns.items()]
    return found.select(*rows.columns, *named)
