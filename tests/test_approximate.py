"""Approximate queries stay inside their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.sql import statement
from tests.conftest import data_dir, duck_for


def test_monthly_visitors_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = {r.month: r for r in jobs.monthly_unique_visitors_approx(spark, root).collect()}
    exact = {r[0]: r for r in duck_for(root).sql(statement("monthly_exact_visitors")).fetchall()}
    assert set(approx) == set(exact)
    for m, (month, events, visitors, sessions) in exact.items():
        a = approx[m]
        assert a.events == events
        assert abs(a.approx_visitors - visitors) <= 0.05 * visitors
        assert abs(a.approx_sessions - sessions) <= 0.05 * sessions


def test_ltv_quantiles_rank_bound(spark):
    root = data_dir("sf0.01")
    ltv = jobs.rpt_customer_ltv(spark, root).filter(F.col("completed_orders") > 0)
    values = {}
    for r in ltv.select("customer_segment", "observed_ltv").collect():
        values.setdefault(r.customer_segment, []).append(r.observed_ltv)
        values.setdefault("all", []).append(r.observed_ltv)
    out = jobs.ltv_quantiles_approx(spark, root).collect()
    assert len(out) == 7 * len(values)
    for r in out:
        group = sorted(values[r.customer_segment])
        n = len(group)
        assert r.users == n and r.value in group
        below = sum(1 for v in group if v < r.value)
        at_most = sum(1 for v in group if v <= r.value)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_exact_percentile_matches_buffered_percentile(spark):
    import random

    from ledgerline.functions.quantiles import exact_percentile

    rng = random.Random(7)
    cases = [[1.0], [2.0, 1.0], [float(rng.randint(0, 50)) for _ in range(5000)],
             [rng.random() * 1e4 for _ in range(20000)], [None, 3.0, None, 3.0]]
    for values in cases:
        df = spark.createDataFrame([(v,) for v in values], "v double")
        for p in (0.0, 0.25, 0.5, 0.99, 1.0):
            got = exact_percentile(df, "v", p, accuracy=500)
            ref = df.agg(F.percentile("v", p)).first()[0]
            assert got == ref or abs(got - ref) <= 1e-9 * max(1.0, abs(ref)), (len(values), p, got, ref)
