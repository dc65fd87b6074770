"""Scalar helpers returning Spark ``Column`` expressions.

All of them are built from Spark's built-in functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a null part of a surrogate key (so that a null and
# an empty string hash differently and a null never collapses the key).
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Exact type for money arithmetic: sums of doubles depend on the order rows are
# added in, which varies with partitioning; decimal sums do not.
MONEY = "decimal(28,6)"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Strip spaces, tabs and line breaks at both ends (Spark's ``trim`` strips spaces only)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_string(c: Column | str) -> Column:
    """Trimmed, lower-cased text; empty becomes null."""
    return F.nullif(F.lower(trim_whitespace(c)), F.lit(""))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``a / b`` as a double, null when ``b`` is zero or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def billing_month(ts: Column | str) -> Column:
    """The billing period of a timestamp: the first day of its UTC month."""
    return month_start(utc_date(ts))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (Jan 31 to Feb 1 is 1)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("long")


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` as a long."""
    return F.datediff(_col(end), _col(start)).cast("long")


def whole_units_between(start: Column | str, end: Column | str, unit_seconds: int) -> Column:
    """Whole units (3600 for hours, 1 for seconds) from start to end, truncated toward zero."""
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (delta.cast("double") / F.lit(float(unit_seconds) * 1_000_000)).cast("long")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', nulls written as a placeholder."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PLACEHOLDER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def money(c: Column | str) -> Column:
    """A money value in the exact decimal type."""
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a money column (null when every input is null)."""
    return F.sum(money(c))


def exact_avg(c: Column | str) -> Column:
    """Mean of a money column from its exact sum, as a double."""
    return (exact_sum(c).cast("double") / F.count(_col(c))).cast("double")


def strict_greatest(*cols: Column | str) -> Column:
    """``greatest`` that is null when any argument is null (Spark's skips nulls)."""
    cs = [_col(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cs))


def round_half_even(c: Column | str, scale: int) -> Column:
    """Round half to even at ``scale`` decimal places, as dashboards built on NumPy do.

    The value is scaled by ``10**scale``, rounded to the nearest integer with
    ties to even (``rint``) and scaled back, so a double such as 1.475 whose
    scaled form is exactly 147.5 rounds to 1.48.
    """
    factor = float(10**scale)
    return F.rint(_col(c).cast("double") * F.lit(factor)) / F.lit(factor)


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """``100 * (current - previous) / abs(previous)``, null when previous is 0 or either is null."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return safe_divide((cur - prev) * 100.0, F.abs(prev))
