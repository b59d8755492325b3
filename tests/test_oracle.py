"""Each query against its DuckDB reference SQL over the same extract tables."""

import os

import duckdb
import pytest

from compare import assert_same_rows
from conftest import data_dir
from ledgerloom import jobs
from ledgerloom.plans import audits, incremental, reports, star

AS_OF = "2025-01-15 12:00:00"

CASES = [
    ("fct_transaction", lambda s, d: jobs.clean_fct(s, d), star.FCT_TRANSACTION_SQL),
    ("dim_product", lambda s, d: jobs.clean_dim_product(s, d), star.DIM_PRODUCT_SQL),
    ("dim_user", lambda s, d: jobs.clean_dim_user(s, d), star.DIM_USER_SQL),
    ("dedup_user_rows", jobs.dedup_user_rows, star.DEDUP_USER_ROWS_SQL),
    ("latest_user_attributes", jobs.latest_user_attributes, star.LATEST_USER_ATTRIBUTES_SQL),
    ("spending_per_user", jobs.spending_per_user, star.SPENDING_PER_USER_SQL),
    ("quarantine", lambda s, d: star.quarantined_transactions(jobs.read_txn_extract(s, d)),
     star.QUARANTINED_TRANSACTIONS_SQL),
    ("parse_mixed_timestamps", jobs.parse_mixed_timestamps, star.PARSED_DATE_TEXTS_SQL),
    ("monthly_revenue_all", jobs.monthly_revenue_all, reports.MONTHLY_REVENUE_ALL_SQL),
    ("monthly_revenue_by_currency", jobs.monthly_revenue_by_currency, reports.MONTHLY_REVENUE_BY_CURRENCY_SQL),
    ("monthly_active_customers", jobs.monthly_active_customers, reports.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    ("monthly_avg_transaction", lambda s, d: jobs.monthly_avg_transaction(s, d, AS_OF),
     reports.MONTHLY_AVG_TRANSACTION_SQL),
    ("monthly_avg_per_user", lambda s, d: jobs.monthly_avg_per_user(s, d, AS_OF), reports.MONTHLY_AVG_PER_USER_SQL),
    ("monthly_revenue_growth", lambda s, d: jobs.monthly_revenue_growth(s, d, AS_OF),
     reports.MONTHLY_REVENUE_GROWTH_SQL),
    ("monthly_growth_labels", lambda s, d: jobs.monthly_growth_labels(s, d, AS_OF),
     reports.MONTHLY_GROWTH_LABELS_SQL),
    ("top_users", jobs.top_users, reports.TOP_USERS_SQL),
    ("preview_users", jobs.preview_users, reports.PREVIEW_USERS_SQL),
    ("top_product", jobs.top_product, reports.TOP_PRODUCT_SQL),
    ("product_sales_ranking", jobs.product_sales_ranking, reports.PRODUCT_SALES_RANKING_SQL),
    ("product_sales_no_fanout", jobs.product_sales_no_fanout, reports.PRODUCT_SALES_NO_FANOUT_SQL),
    ("product_revenue_monthly", jobs.product_revenue_monthly, reports.PRODUCT_REVENUE_MONTHLY_SQL),
    ("product_fanout_audit", jobs.product_fanout_audit, reports.PRODUCT_FANOUT_AUDIT_SQL),
    ("spending_per_user_currency", jobs.spending_per_user_currency, reports.SPENDING_PER_USER_CURRENCY_SQL),
    ("customer_audit", jobs.customer_audit, audits.CUSTOMER_AUDIT_SQL),
    ("subscription_audit", jobs.subscription_audit, audits.SUBSCRIPTION_AUDIT_SQL),
    ("transactions_without_user", jobs.transactions_without_user, audits.TRANSACTIONS_WITHOUT_USER_SQL),
    ("idle_users", jobs.idle_users, audits.IDLE_USERS_SQL),
    ("unknown_subscription_transactions", jobs.unknown_subscription_transactions,
     audits.UNKNOWN_SUBSCRIPTION_TRANSACTIONS_SQL),
    ("future_dated_transactions", lambda s, d: jobs.future_dated_transactions(s, d, AS_OF),
     audits.FUTURE_DATED_TRANSACTIONS_SQL),
    ("spending_reconciliation", jobs.spending_reconciliation, audits.SPENDING_RECONCILIATION_SQL),
    ("user_attribute_conflicts", jobs.user_attribute_conflicts, audits.USER_ATTRIBUTE_CONFLICTS_SQL),
    ("late_arrivals", jobs.late_arrivals, audits.LATE_ARRIVALS_SQL),
    ("extract_file_accounting", jobs.extract_file_accounting, audits.EXTRACT_FILE_ACCOUNTING_SQL),
    ("dedup_counts", jobs.dedup_counts, audits.DEDUP_COUNTS_SQL),
    ("ingest_extracts", jobs.ingest_extracts, audits.INGEST_EXTRACTS_SQL),
    ("primary_key_violations", jobs.primary_key_violations, audits.PRIMARY_KEY_VIOLATIONS_SQL),
    ("column_null_profile", jobs.column_null_profile, audits.COLUMN_NULL_PROFILE_SQL),
    ("latest_versions", lambda s, d: incremental.latest_versions(incremental.typed_versions(
        [jobs.read_txn_extract(s, d), jobs.read_txn_late_extract(s, d)])),
     incremental.LATEST_TRANSACTION_VERSIONS_SQL),
    ("merged_monthly_revenue", jobs.merged_monthly_revenue, incremental.MERGED_MONTHLY_REVENUE_SQL),
    ("customer_cohort_retention", jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    ("revenue_by_plan", jobs.revenue_by_plan, reports.REVENUE_BY_PLAN_SQL),
    ("monthly_refunds", jobs.monthly_refunds, reports.MONTHLY_REFUNDS_SQL),
    ("monthly_revenue_bridge", jobs.monthly_revenue_bridge, reports.MONTHLY_REVENUE_BRIDGE_SQL),
    ("sales_reporting_table", jobs.sales_reporting_table, reports.SALES_REPORTING_TABLE_SQL),
    ("data_quality_report", jobs.data_quality_report, audits.DATA_QUALITY_REPORT_SQL),
    ("incremental_star_refresh", jobs.incremental_star_refresh, incremental.REFRESHED_CUSTOMERS_SQL),
    ("currency_spelling_audit", jobs.currency_spelling_audit, audits.CURRENCY_SPELLING_AUDIT_SQL),
]

SCALES = ["sf0.01", "odd"]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("txn_extract", "txn_late_extract", "txn_plan_extract", "user_extract", "product_extract"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql.replace(":as_of", AS_OF)).fetchall()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    actual = [tuple(r) for r in query(spark, folder).collect()]
    expected = _duck(folder, sql)
    assert_same_rows(actual, expected, f"{name}@{scale}")
