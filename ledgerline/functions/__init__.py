"""Column-level helpers shared by every layer (cleaning, safe maths, dates, keys, money)."""

from ledgerline.functions.columns import (
    NULL_KEY_PLACEHOLDER,
    billing_month,
    clean_string,
    day_diff,
    exact_avg,
    exact_sum,
    money,
    month_diff,
    month_start,
    pct_change,
    round_half_even,
    safe_divide,
    strict_greatest,
    surrogate_key,
    trim_whitespace,
    utc_date,
    whole_units_between,
)

__all__ = [
    "NULL_KEY_PLACEHOLDER",
    "billing_month",
    "clean_string",
    "day_diff",
    "exact_avg",
    "exact_sum",
    "money",
    "month_diff",
    "month_start",
    "pct_change",
    "round_half_even",
    "safe_divide",
    "strict_greatest",
    "surrogate_key",
    "trim_whitespace",
    "utc_date",
    "whole_units_between",
]
