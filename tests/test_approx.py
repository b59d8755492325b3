"""Approximate jobs stay within their stated error against exact computations."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerloom import jobs
from ledgerloom.functions import month_start


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_monthly_active_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(scale)
    exact = {r[0]: (r[1], r[2]) for r in jobs.monthly_active_customers(spark, folder).collect()}
    approx = {r[0]: (r[1], r[2]) for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    assert set(exact) == set(approx)
    for month, (customers, rows) in exact.items():
        est, rows2 = approx[month]
        assert rows2 == rows
        assert abs(est - customers) <= 0.05 * customers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_audit_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(scale)
    exact = jobs.subscription_audit(spark, folder).first()
    approx = jobs.approx_audit_customers(spark, folder).first()
    for name in ("null_sub_customers", "unknown_sub_customers"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]
        assert (exact[name] == 0) == (approx[name] == 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(scale)
    fct = jobs.clean_fct(spark, folder).where("date_utc IS NOT NULL AND total IS NOT NULL")
    totals = {}
    for r in fct.select(month_start("date_utc").alias("m"), F.col("total").cast("double")).collect():
        totals.setdefault(r[0], []).append(r[1])
    got = {r[0]: r[1:] for r in jobs.approx_transaction_quantiles(spark, folder).collect()}
    assert set(got) == set(totals)
    for month, values in totals.items():
        values.sort()
        n, p50, p90 = got[month]
        assert n == len(values)
        for q, v in ((0.5, float(p50)), (0.9, float(p90))):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            # Ties count in the caller's favour: any rank the value occupies will do.
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (month, q)
