"""Hand-worked answers on the small golden extracts (see conftest)."""

from datetime import datetime
from decimal import Decimal as D

from conftest import GOLDEN_AS_OF
from ledgerloom import jobs


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dim_user(spark, golden):
    got = sorted(rows(jobs.dim_user(spark, golden)))
    assert got == [
        ("c1", "Anne", "ann@example.com", D("150.00")),
        ("c2", "Bo", "bo2@example.com", D("401.00")),
        ("c3", "Cy", None, D("150.50")),
        ("c4", "Di", "di@example.com", D("0.00")),
        ("c5", "Ed", "ed@example.com", D("-10.00")),
        ("c6", "Flo", "flo@example.com", D("0.00")),
    ]


def test_dedup_counts(spark, golden):
    got = sorted(rows(jobs.dedup_counts(spark, golden)))
    assert got == [("products", 4, 0, 4), ("transactions", 12, 1, 11), ("users", 10, 1, 9)]


def test_top_users(spark, golden):
    assert rows(jobs.top_users(spark, golden)) == [
        ("c2", D("401.00")), ("c3", D("150.50")), ("c1", D("150.00")), ("c4", D("0.00")), ("c6", D("0.00"))]


def test_top_product_counts_each_plan(spark, golden):
    assert rows(jobs.top_product(spark, golden)) == [("Pro", D("400.00"), "$400.00")]


def test_monthly_avg_transaction(spark, golden):
    got = [(r[0].month, r[1]) for r in jobs.monthly_avg_transaction(spark, golden, GOLDEN_AS_OF).collect()]
    assert got == [(10, 10.0), (9, 67.0), (7, 100.5), (6, 201.0), (5, 200.0), (4, 100.0)]


def test_monthly_growth_labels(spark, golden):
    got = [(r[0].month, r[1], r[3]) for r in jobs.monthly_growth_labels(spark, golden, GOLDEN_AS_OF).collect()]
    assert got == [
        (10, D("20.00"), "-90.05 %"), (9, D("201.00"), "100.00 %"), (7, D("100.50"), "-50.00 %"),
        (6, D("201.00"), ".50 %"), (5, D("200.00"), "100.00 %"), (4, D("100.00"), "0.00 %")]


def test_monthly_revenue_growth(spark, golden):
    got = [(r["month"].month, r["revenue_growth"], r["growth_class"])
           for r in jobs.monthly_revenue_growth(spark, golden, GOLDEN_AS_OF).collect()]
    assert got == [(5, 100.0, "growth"), (6, 0.5, "growth"), (7, -50.0, "decline"),
                   (9, 100.0, "growth"), (10, -90.05, "decline")]


def test_customer_audit(spark, golden):
    assert rows(jobs.customer_audit(spark, golden)) == [(2, 2)]


def test_subscription_audit(spark, golden):
    assert rows(jobs.subscription_audit(spark, golden)) == [
        (3, 3, D("40.00"), D("201.00"), 2, 1, D("100.50"), D("10.00"))]


def test_fact_dedups_spellings_of_one_value(spark, golden):
    fct = jobs.clean_fct(spark, golden)
    t03 = rows(fct.where("transaction_id = 't03'"))
    assert t03 == [("t03", "c2", "s2", datetime(2024, 5, 2, 8, 0), D("200.00"), "usd")]
    assert fct.count() == 11


def test_first_row_per_user(spark, golden):
    got = {r[0]: r[1:] for r in rows(jobs.first_row_per_user(spark, golden))}
    # c1 has "Ann" and "Anne": the lowest name wins; c3's e-mail token is null.
    assert got["c1"] == ("Ann", "ann@example.com", D("150.00"))
    assert got["c3"] == ("Cy", None, D("150.50"))
    assert len(got) == 6


def test_user_change_history(spark, golden):
    got = sorted(rows(jobs.user_change_history(spark, golden)))
    c1 = [r for r in got if r[0] == "c1"]
    # A (line 1), B (line 2) changes the name; the repeat of A is not a new row.
    assert c1 == [("c1", 1, 2, "Ann", "ann@example.com", False), ("c1", 2, None, "Anne", "ann@example.com", True)]
