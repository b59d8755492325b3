"""Publishing: located tables, dashboard tables, ad-hoc SQL and JDBC."""

import os
import tempfile

from conftest import GOLDEN_AS_OF
from ledgerloom import jobs
from ledgerloom.plans.warehouse import read_table, replace_table


def test_replace_table_keeps_versions_and_reads_newest(spark):
    loc = tempfile.mkdtemp(prefix="wh-")
    replace_table(spark.range(3).toDF("x"), "t", loc)
    replace_table(spark.range(5).toDF("x"), "t", loc)
    assert read_table(spark, "t", loc).count() == 5
    assert spark.table("t").count() == 5
    assert len(os.listdir(os.path.join(loc, "t"))) == 2


def test_dashboard_refresh(spark, golden):
    loc = tempfile.mkdtemp(prefix="wh-")
    got = {r[0]: r[1] for r in jobs.dashboard_refresh(spark, golden, GOLDEN_AS_OF, location=loc).collect()}
    assert got == {"monthly_avg_transaction": 6, "top_product": 1, "monthly_revenue_growth": 5}
    assert read_table(spark, "report_top_product", loc).first()["product"] == "Pro"


def test_sql_over_star(spark, golden):
    df = jobs.sql_over_star(
        spark, golden, "SELECT count(*) AS n FROM fct_transaction WHERE total > :min", {"min": 100})
    assert df.first()["n"] == 4
    assert jobs.sql_over_star(spark, golden).count() > 0


def test_replacing_a_table_leaves_no_gap(spark):
    replace_table(spark.range(3).toDF("x"), "gapless")
    before = spark.table("gapless")
    spark.sql("ALTER TABLE gapless SET TBLPROPERTIES ('owner_note' = 'stays')")
    replace_table(spark.range(5).toDF("x"), "gapless")
    assert spark.table("gapless").count() == 5 and before.count() in (3, 5)
    # The catalog entry was changed, not dropped and made again.
    assert "owner_note" in {r.key for r in spark.sql("SHOW TBLPROPERTIES gapless").collect()}
    replace_table(spark.range(2).toDF("y"), "gapless")
    assert spark.table("gapless").columns == ["y"]


def test_reports_from_published_tables_equal_those_from_extracts(spark, golden):
    got = jobs.star_load_and_report(spark, golden, GOLDEN_AS_OF).collect()
    found = {(r.report, r.item, r.measure): r.value for r in got}
    assert len(found) == len(got)
    for row in jobs.top_users(spark, golden).collect():
        assert found["top_users", row.customer_id, "total_spending"] == float(row.total_spending)
    audit = jobs.customer_audit(spark, golden).first().asDict()
    assert {m: v for (report, _, m), v in found.items() if report == "customer_audit"} == {k: float(v) for k, v in audit.items()}


def test_no_reports_when_a_key_is_violated(spark):
    from conftest import GOLDEN_PRODUCTS, GOLDEN_TXN, GOLDEN_USERS, write_extracts

    folder = os.path.join(tempfile.mkdtemp(prefix="bad-key-"), "extracts")
    write_extracts(spark, folder, [*GOLDEN_TXN, ("t01", "c1", "s1", "04/15/24 11:59", "51", "usd")], GOLDEN_USERS, GOLDEN_PRODUCTS)
    assert jobs.star_load_and_report(spark, folder, GOLDEN_AS_OF).collect() == []


def test_quality_results_are_kept_run_by_run(spark, golden):
    first = jobs.data_quality_report(spark, golden).collect()
    assert len(first) == 18 and sorted(jobs.data_quality_report(spark, golden).collect()) == sorted(first)
    history = spark.table("data_quality_history")
    assert history.groupBy("run").count().where("count != 18").count() == 0 and history.select("run").distinct().count() >= 2


def test_publish_to_jdbc(spark, golden):
    url = "jdbc:derby:memory:ledgerloom_test;create=true"
    got = {r[0]: r[1] for r in jobs.publish_star_external_db(spark, golden, url=url).collect()}
    assert got == {"dim_product": 4, "fct_transaction": 11, "dim_user": 6}
    again = {r[0]: r[1] for r in jobs.publish_star_external_db(spark, golden, url=url).collect()}
    assert again == got


def test_dashboard_from_one_summary_equals_reports(spark):
    from compare import assert_same_rows
    from conftest import data_dir
    from ledgerloom.plans import reports

    folder = data_dir("sf0.01")
    fct, products = jobs.clean_fct(spark, folder), jobs.clean_dim_product(spark, folder)
    as_of = "2025-01-15 12:00:00"
    built = reports.dashboard_reports(reports.dashboard_summary(fct, as_of), products)
    plain = {
        "monthly_avg_transaction": reports.monthly_avg_transaction(fct, as_of),
        "top_product": reports.top_product(fct, products),
        "monthly_revenue_growth": reports.monthly_revenue_growth(fct, as_of),
    }
    for name, df in plain.items():
        assert built[name].schema == df.schema, name
        assert_same_rows([tuple(r) for r in built[name].collect()], [tuple(r) for r in df.collect()], name)


def test_missing_extract_is_reported_by_path(spark, caplog):
    import logging
    import shutil

    from conftest import GOLDEN_PRODUCTS, GOLDEN_TXN, GOLDEN_USERS, write_extracts
    from ledgerloom.sources import ExtractMissing

    base = tempfile.mkdtemp(prefix="partial-")
    full = os.path.join(base, "full")
    write_extracts(spark, full, GOLDEN_TXN, GOLDEN_USERS, GOLDEN_PRODUCTS)
    partial = os.path.join(base, "partial")
    os.makedirs(partial)
    for name in ("txn_extract", "product_extract"):
        shutil.copytree(os.path.join(full, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet"))
    with caplog.at_level(logging.WARNING):
        got = {r[0]: tuple(r[1:]) for r in jobs.ingest_extracts(spark, partial).collect()}
    assert got == {"products": (4, 0, 4), "transactions": (12, 0, 11)}
    assert os.path.join(partial, "user_extract.parquet") in caplog.text
    import pytest
    with pytest.raises(ExtractMissing, match="user_extract.parquet"):
        jobs.ingest_extracts(spark, partial, required=True)
