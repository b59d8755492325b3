"""Data-quality audits: key checks, row accounting and reference checks.

Audits that return counts pre-aggregate the fact per key before any join, so the
join sees one row per key instead of every transaction of a hot customer. Audits
that list fact rows use :func:`ledgerloom.operators.flag_membership`, a salted
lookup that spreads a hot key over many tasks.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import NULL_TOKENS, month_start, with_parsed_timestamp
from ledgerloom.operators import flag_membership, key_violations
from ledgerloom.operators.components import component_sizes, min_label_components
from ledgerloom.plans.reports import APPROX_RSD, as_of_column
from ledgerloom.plans.star import (
    FACT_COLUMNS,
    NULL_TOKEN_LIST_SQL,
    STAR_SCHEMA_CTES_SQL,
    PRODUCT_COLUMNS,
    USER_COLUMNS,
    classify_transactions,
    user_rows,
)

AMOUNT_TYPE = "decimal(28,2)"
TOTAL_TYPE = "decimal(38,2)"

# Primary keys of the published star tables.
STAR_KEYS = {
    "dim_product": ("subscription_id", "plan"),
    "fct_transaction": ("transaction_id",),
    "dim_user": ("customer_id",),
}


def _zero(type_: str = "bigint"):
    return F.lit(0).cast(type_)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating key values of each star table: ``table_name, key_1, key_2, rows``."""
    parts = []
    for name, keys in STAR_KEYS.items():
        v = key_violations(tables[name], keys)
        parts.append(
            v.select(
                F.lit(name).alias("table_name"),
                F.col(keys[0]).cast("string").alias("key_1"),
                (F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")).alias("key_2"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check of the star tables: ``table_name, column_name, check_name,
    rows_checked, failed_rows``.

    ``not_null`` for each column, ``unique`` for each primary key (all rows of a repeated
    key fail) and ``known_reference`` for the fact's customers and subscriptions. Keys are
    counted before they are compared, so one very frequent key is one row by then.
    """
    def total(value) -> Column:
        return F.coalesce(F.sum(value), _zero())

    def checked(df: DataFrame, name: str, column: str, check: str, failed: Column) -> DataFrame:
        sums = df.agg(total("n").alias("rows_checked"), total(F.when(failed, F.col("n"))).alias("failed_rows"))
        return sums.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), "*")

    parts = []
    for name, keys in STAR_KEYS.items():
        table = tables[name]
        nulls = table.agg(F.count("*").alias("rows_checked"), *(F.count_if(F.col(c).isNull()).alias(c) for c in table.columns))
        each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failed_rows")) for c in table.columns)))
        parts.append(nulls.select("rows_checked", each.alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", F.lit("not_null").alias("check_name"), "rows_checked", "c.failed_rows"
        ))
        whole = functools.reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))
        counts = table.groupBy(*keys).agg(F.count("*").alias("n"))
        parts.append(checked(counts, name, ", ".join(keys), "unique", whole & (F.col("n") > 1)))
    for key, name in (("customer_id", "dim_user"), ("subscription_id", "dim_product")):
        known = tables[name].select(key).distinct().withColumn("known", F.lit(True))
        counts = tables["fct_transaction"].groupBy(key).agg(F.count("*").alias("n")).join(known, key, "left")
        parts.append(checked(counts, "fct_transaction", key, "known_reference", F.col(key).isNotNull() & F.col("known").isNull()))
    return functools.reduce(DataFrame.unionByName, parts)


def customer_audit(fct: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Two counts over a full match of customers and transactions on customer_id.

    ``rows_without_user``: fact rows whose customer is null or not in the dimension.
    ``rows_without_transaction``: dimension rows without a fact row, plus fact rows
    with a null customer (such a row counts in both, by definition of the audit).
    """
    per_cust = fct.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    users = dim_user.select("customer_id", F.lit(True).alias("in_dim"))
    joined = users.join(per_cust, "customer_id", "full")
    no_user = F.col("in_dim").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(no_user, F.col("n"))), _zero()).alias("rows_without_user"),
        (
            F.count_if(F.col("in_dim") & F.col("n").isNull())
            + F.coalesce(F.sum(F.when(no_user & F.col("customer_id").isNull(), F.col("n"))), _zero())
        ).alias("rows_without_transaction"),
    )


def _unlisted_sales_per_customer(fct: DataFrame, dim_user: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rows, dollars and euros of each known customer's transactions whose subscription is
    null (``null_sub_*``) or not in the catalog (``unknown_sub_*``).

    Listed subscriptions go first, so that few transactions are left to shuffle. Keys are
    not replicated for that: a catalog stays small enough to broadcast for longer, and
    adaptive execution splits a frequent subscription once it isn't.
    """
    unlisted = flag_membership(fct.where(F.col("customer_id").isNotNull()), dim_product, "subscription_id", "subscription_id",
                               "in_catalog", salt_by=("transaction_id",), salt_buckets=1, keep_members=False)
    missing = F.col("subscription_id").isNull()

    def measures(prefix, cls):
        return [
            F.count_if(cls).alias(f"{prefix}_transactions"),
            *(F.sum(F.when(cls & (F.col("currency") == c), F.col("total"))).alias(f"{prefix}_{c}") for c in ("usd", "eur")),
        ]

    per_customer = unlisted.groupBy("customer_id").agg(*measures("null_sub", missing), *measures("unknown_sub", ~missing))
    return per_customer.join(dim_user.select("customer_id"), "customer_id", "left_semi")


def subscription_audit(fct: DataFrame, dim_user: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rows, customers, dollars and euros of known customers' transactions whose
    subscription is null (``null_sub_*``) or not in the catalog (``unknown_sub_*``).

    Currency match is exact: ``USD`` counts as a row but in neither amount.
    """
    def measures(prefix):
        rows = F.col(f"{prefix}_transactions")
        return [
            F.coalesce(F.sum(rows), _zero()).alias(f"{prefix}_transactions"),
            F.count_if(rows > 0).alias(f"{prefix}_customers"),
            *(F.coalesce(F.sum(f"{prefix}_{c}"), _zero()).cast(AMOUNT_TYPE).alias(f"{prefix}_{c}") for c in ("usd", "eur")),
        ]

    return _unlisted_sales_per_customer(fct, dim_user, dim_product).agg(*measures("null_sub"), *measures("unknown_sub"))


def approx_audit_customers(
    fct: DataFrame, dim_user: DataFrame, dim_product: DataFrame, rsd: float = APPROX_RSD
) -> DataFrame:
    """HyperLogLog++ estimates of the two distinct-customer measures of the audit."""
    def customers(prefix):
        having = F.when(F.col(f"{prefix}_transactions") > 0, F.col("customer_id"))
        return F.approx_count_distinct(having, rsd).cast("double").alias(f"{prefix}_customers")

    return _unlisted_sales_per_customer(fct, dim_user, dim_product).agg(customers("null_sub"), customers("unknown_sub"))


def transactions_without_user(fct: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Fact rows whose customer is null (``null_customer``) or unknown (``unknown_customer``)."""
    flagged = flag_membership(fct, dim_user, "customer_id", "customer_id", "known")
    return flagged.where(~F.col("known")).select(
        *FACT_COLUMNS,
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .otherwise(F.lit("unknown_customer"))
        .alias("reason"),
    )


def unknown_subscription_transactions(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows whose subscription is null or not in the catalog, with the reason."""
    flagged = flag_membership(fct, dim_product, "subscription_id", "subscription_id", "known")
    return flagged.where(~F.col("known")).select(
        *FACT_COLUMNS,
        F.when(F.col("subscription_id").isNull(), F.lit("null_subscription"))
        .otherwise(F.lit("unknown_subscription"))
        .alias("reason"),
    )


def idle_users(fct: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Customers of the dimension with no fact row at all."""
    buyers = fct.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return dim_user.join(buyers, "customer_id", "left_anti").select(*USER_COLUMNS)


def future_dated_transactions(fct: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Fact rows dated strictly after ``as_of`` (default: now)."""
    return fct.where(F.col("date_utc") > as_of_column(as_of)).select(*FACT_COLUMNS)


def spending_reconciliation(fct: DataFrame, dim_user: DataFrame) -> DataFrame:
    """One row: dimension spending against fact amounts of known and unknown customers."""
    per_cust = fct.groupBy("customer_id").agg(F.sum("total").alias("amount"))
    users = dim_user.select("customer_id", "total_spending", F.lit(True).alias("in_dim"))
    joined = users.join(per_cust, "customer_id", "full")
    dim_total = F.coalesce(F.sum("total_spending"), _zero(TOTAL_TYPE)).cast(TOTAL_TYPE)
    known = F.coalesce(F.sum(F.when(F.col("in_dim"), F.col("amount"))), _zero(TOTAL_TYPE)).cast(TOTAL_TYPE)
    unknown = F.coalesce(F.sum(F.when(F.col("in_dim").isNull(), F.col("amount"))), _zero(TOTAL_TYPE)).cast(TOTAL_TYPE)
    return joined.agg(
        dim_total.alias("dim_total"), known.alias("known_total"), unknown.alias("unknown_total")
    ).withColumn("difference", (F.col("dim_total") - F.col("known_total")).cast(TOTAL_TYPE))


def user_attribute_conflicts(raw_users: DataFrame) -> DataFrame:
    """Customers whose rows disagree on name or e-mail (exact text)."""
    return (
        user_rows(raw_users)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("customer_name").alias("names"),
            F.count_distinct("customer_email").alias("emails"),
        )
        .where((F.col("names") > 1) | (F.col("emails") > 1))
    )


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and text column: rows, real nulls and null-token values."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
            aggs.append(F.count_if(F.col(c).isin(*NULL_TOKENS)).alias(f"__t{i}"))
        one = df.agg(*aggs)
        entries = ", ".join(f"'{c}', __n{i}, __t{i}" for i, c in enumerate(cols))
        parts.append(
            one.selectExpr(
                f"'{name}' AS table_name",
                "__rows AS rows",
                f"stack({len(cols)}, {entries}) AS (column_name, null_rows, token_rows)",
            ).select("table_name", "column_name", "rows", "null_rows", "token_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(raw_frames: list[DataFrame], lag_days: int = 7) -> DataFrame:
    """Rows, late rows and the largest lag in whole days per event month.

    Counts every raw row (repeats included) whose date is readable. A row is late
    when it was delivered more than ``lag_days`` days after its event.
    """
    day_us = 86_400_000_000
    rows = None
    for df in raw_frames:
        part = with_parsed_timestamp(df.select("date_utc", "extracted_at"), "date_utc", "ts").drop("date_utc")
        rows = part if rows is None else rows.unionByName(part)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("extracted_at"))
    return (
        rows.where(F.col("ts").isNotNull())
        .select(month_start("ts").alias("month"), lag_us.alias("lag_us"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_us") > F.lit(lag_days * day_us)).alias("late_rows"),
            F.floor(F.max("lag_us") / F.lit(float(day_us))).cast("bigint").alias("max_lag_days"),
        )
    )


def extract_file_accounting(raw_txn: DataFrame) -> DataFrame:
    """Per delivered transaction file: rows, quarantined, in-file duplicates, missing
    references and first delivery time."""
    c = classify_transactions(raw_txn)
    typed = [F.col(f"t_{n}").alias(n) for n in FACT_COLUMNS]
    per_tuple = (
        c.select("extract_file", "extracted_at", F.col("reason").isNotNull().alias("q"), *typed)
        .groupBy("extract_file", "q", *FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"), F.min("extracted_at").alias("first_at"))
    )
    ok = ~F.col("q")
    return per_tuple.groupBy("extract_file").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("q"), F.col("n"))), _zero()).alias("quarantined"),
        (
            F.coalesce(F.sum(F.when(ok, F.col("n"))), _zero()) - F.count_if(ok)
        ).alias("duplicates"),
        F.coalesce(F.sum(F.when(ok & F.col("customer_id").isNull(), F.col("n"))), _zero()).alias("null_customer"),
        F.coalesce(F.sum(F.when(ok & F.col("subscription_id").isNull(), F.col("n"))), _zero()).alias("null_subscription"),
        F.min("first_at").alias("delivered_first"),
    )


def _count_row(name: str, df: DataFrame, **cols) -> DataFrame:
    return df.agg(*[v.alias(k) for k, v in cols.items()]).select(F.lit(name).alias("table_name"), *cols)


def dedup_counts(raw_txn: DataFrame, raw_users: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Rows loaded, duplicates removed and rows remaining after whole-row dedup."""
    c = classify_transactions(raw_txn).where(F.col("reason").isNull())
    txn_tuples = c.groupBy(*[f"t_{n}" for n in FACT_COLUMNS]).agg(F.count(F.lit(1)).alias("n"))
    users = user_rows(raw_users).groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    prods = raw_products.select(
        *[F.when(~F.col(x).isin(*NULL_TOKENS), F.col(x)).alias(x) for x in PRODUCT_COLUMNS]
    ).groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        _count_row(name, df, rows_loaded=F.coalesce(F.sum("n"), _zero()), rows_remaining=F.count(F.lit(1)))
        for name, df in (("products", prods), ("transactions", txn_tuples), ("users", users))
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "table_name",
        "rows_loaded",
        (F.col("rows_loaded") - F.col("rows_remaining")).alias("duplicates_removed"),
        "rows_remaining",
    )


def customer_email_clusters(raw_users: DataFrame) -> DataFrame:
    """Customers linked, directly or through chains, by a shared e-mail address.

    An e-mail key is the address trimmed of surrounding white space and
    lower-cased. ``cluster_id`` is the smallest customer_id of the cluster and
    ``cluster_size`` its number of customers; unlinked customers are clusters of one.
    """
    rows = user_rows(raw_users).where(F.col("customer_id").isNotNull())
    nodes = rows.select(F.col("customer_id").alias("node")).distinct()
    key = F.lower(F.trim(F.col("customer_email"), F.lit(" \t\n\r\f\u000b")))
    edges = rows.where(F.col("customer_email").isNotNull()).select(
        F.col("customer_id").alias("node"), key.alias("value")
    )
    labels = min_label_components(nodes, edges)
    return component_sizes(labels).select(
        F.col("node").alias("customer_id"),
        F.col("label").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )


def currency_spelling_audit(fct: DataFrame) -> DataFrame:
    """Currency texts that differ from their lower-case, trimmed code ('USD', 'Eur').

    Amount reports that match currencies exactly leave these rows out. One row per
    such spelling: its canonical code, rows, distinct customers and summed amount.
    """
    canonical = F.lower(F.trim(F.col("currency")))
    return (
        fct.where(F.col("currency").isNotNull() & (F.col("currency") != canonical))
        .groupBy("currency")
        .agg(
            F.first(canonical).alias("canonical"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum("total"), F.lit(0).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("amount"),
        )
    )


# ---- reference SQL ---------------------------------------------------------------
# DuckDB statements of the audits over the star CTEs of ``star``.


CUSTOMER_AUDIT_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT
  CAST(count(*) FILTER (WHERE u.customer_id IS NULL AND t.transaction_id IS NOT NULL) AS BIGINT)
    AS rows_without_user,
  CAST(count(*) FILTER (WHERE t.transaction_id IS NULL OR t.customer_id IS NULL) AS BIGINT)
    AS rows_without_transaction
FROM dim_user u FULL JOIN fct_transaction t ON u.customer_id = t.customer_id"""

SUBSCRIPTION_AUDIT_SQL = STAR_SCHEMA_CTES_SQL + """
, known AS (
  SELECT f.*, f.subscription_id IS NULL AS null_cls,
    f.subscription_id IS NOT NULL AND f.subscription_id NOT IN (
      SELECT subscription_id FROM dim_product WHERE subscription_id IS NOT NULL) AS unknown_cls
  FROM fct_transaction f WHERE f.customer_id IN (SELECT customer_id FROM dim_user)
)
SELECT
  CAST(count(*) FILTER (WHERE null_cls) AS BIGINT) AS null_sub_transactions,
  CAST(count(DISTINCT customer_id) FILTER (WHERE null_cls) AS BIGINT) AS null_sub_customers,
  CAST(coalesce(sum(total) FILTER (WHERE null_cls AND currency = 'usd'), 0) AS DECIMAL(28,2)) AS null_sub_usd,
  CAST(coalesce(sum(total) FILTER (WHERE null_cls AND currency = 'eur'), 0) AS DECIMAL(28,2)) AS null_sub_eur,
  CAST(count(*) FILTER (WHERE unknown_cls) AS BIGINT) AS unknown_sub_transactions,
  CAST(count(DISTINCT customer_id) FILTER (WHERE unknown_cls) AS BIGINT) AS unknown_sub_customers,
  CAST(coalesce(sum(total) FILTER (WHERE unknown_cls AND currency = 'usd'), 0) AS DECIMAL(28,2)) AS unknown_sub_usd,
  CAST(coalesce(sum(total) FILTER (WHERE unknown_cls AND currency = 'eur'), 0) AS DECIMAL(28,2)) AS unknown_sub_eur
FROM known"""

TRANSACTIONS_WITHOUT_USER_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT f.*, CASE WHEN f.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM fct_transaction f
WHERE f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM dim_user)"""

IDLE_USERS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT customer_id, customer_name, customer_email FROM dim_user
WHERE customer_id NOT IN (SELECT customer_id FROM fct_transaction WHERE customer_id IS NOT NULL)"""

UNKNOWN_SUBSCRIPTION_TRANSACTIONS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT f.*, CASE WHEN f.subscription_id IS NULL THEN 'null_subscription' ELSE 'unknown_subscription' END AS reason
FROM fct_transaction f
WHERE f.subscription_id IS NULL
   OR f.subscription_id NOT IN (SELECT subscription_id FROM dim_product WHERE subscription_id IS NOT NULL)"""

FUTURE_DATED_TRANSACTIONS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT * FROM fct_transaction WHERE date_utc > TIMESTAMP ':as_of'"""

SPENDING_RECONCILIATION_SQL = STAR_SCHEMA_CTES_SQL + """
, s AS (
  SELECT
    (SELECT coalesce(sum(total_spending), 0) FROM dim_user) AS dim_total,
    (SELECT coalesce(sum(total), 0) FROM fct_transaction WHERE customer_id IN (SELECT customer_id FROM dim_user))
      AS known_total,
    (SELECT coalesce(sum(total), 0) FROM fct_transaction
      WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_user)) AS unknown_total
)
SELECT CAST(dim_total AS DECIMAL(38,2)) AS dim_total, CAST(known_total AS DECIMAL(38,2)) AS known_total,
  CAST(unknown_total AS DECIMAL(38,2)) AS unknown_total,
  CAST(dim_total - known_total AS DECIMAL(38,2)) AS difference
FROM s"""

USER_ATTRIBUTE_CONFLICTS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT customer_id, count(DISTINCT customer_name) AS names, count(DISTINCT customer_email) AS emails
FROM user_tok WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT customer_email) > 1"""

LATE_ARRIVALS_SQL = STAR_SCHEMA_CTES_SQL.replace("FROM txn_extract", "FROM (SELECT * FROM txn_extract UNION ALL SELECT * FROM txn_late_extract)") + """
SELECT date_trunc('month', t_date_utc) AS month, count(*) AS rows,
  count(*) FILTER (WHERE extracted_at > t_date_utc + INTERVAL 7 DAY) AS late_rows,
  CAST(floor(max(epoch_us(extracted_at) - epoch_us(t_date_utc)) / 86400000000.0) AS BIGINT) AS max_lag_days
FROM txn_class WHERE t_date_utc IS NOT NULL GROUP BY 1"""

EXTRACT_FILE_ACCOUNTING_SQL = STAR_SCHEMA_CTES_SQL + """
, ok AS (
  SELECT extract_file, count(*) AS remaining,
    count(DISTINCT (t_transaction_id, t_customer_id, t_subscription_id, t_date_utc, t_total, t_currency)) AS tuples,
    count(*) FILTER (WHERE t_customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE t_subscription_id IS NULL) AS null_subscription
  FROM txn_class WHERE reason IS NULL GROUP BY 1
), allr AS (
  SELECT extract_file, count(*) AS rows, count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
    min(extracted_at) AS delivered_first
  FROM txn_class GROUP BY 1
)
SELECT a.extract_file, a.rows, a.quarantined, coalesce(o.remaining - o.tuples, 0) AS duplicates,
  coalesce(o.null_customer, 0) AS null_customer, coalesce(o.null_subscription, 0) AS null_subscription,
  a.delivered_first
FROM allr a LEFT JOIN ok o USING (extract_file)"""

DEDUP_COUNTS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT 'products' AS table_name, (SELECT count(*) FROM product_extract) AS rows_loaded,
  (SELECT count(*) FROM product_extract) - (SELECT count(*) FROM dim_product) AS duplicates_removed,
  (SELECT count(*) FROM dim_product) AS rows_remaining
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM txn_class WHERE reason IS NULL),
  (SELECT count(*) FROM txn_class WHERE reason IS NULL) - (SELECT count(*) FROM fct_transaction),
  (SELECT count(*) FROM fct_transaction)
UNION ALL
SELECT 'users', (SELECT count(*) FROM user_tok),
  (SELECT count(*) FROM user_tok) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, customer_email FROM user_tok)),
  (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, customer_email FROM user_tok))"""

INGEST_EXTRACTS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT 'products' AS table_name, (SELECT count(*) FROM product_extract) AS rows_read,
  CAST(0 AS BIGINT) AS rows_quarantined, (SELECT count(*) FROM dim_product) AS rows_out
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM txn_class), (SELECT count(*) FROM txn_class WHERE reason IS NOT NULL),
  (SELECT count(*) FROM fct_transaction)
UNION ALL
SELECT 'users', (SELECT count(*) FROM user_extract), 0,
  (SELECT count(DISTINCT customer_id) FROM user_tok)"""

PRIMARY_KEY_VIOLATIONS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT 'dim_product' AS table_name, subscription_id AS key_1, plan AS key_2, count(*) AS rows
FROM dim_product GROUP BY 2, 3 HAVING count(*) > 1 OR subscription_id IS NULL OR plan IS NULL
UNION ALL
SELECT 'fct_transaction', transaction_id, NULL, count(*) FROM fct_transaction GROUP BY 2
HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL
SELECT 'dim_user', customer_id, NULL, count(*) FROM dim_user GROUP BY 2 HAVING count(*) > 1 OR customer_id IS NULL"""

COLUMN_NULL_PROFILE_SQL = """
SELECT table_name, column_name, rows, null_rows, token_rows FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IN {NULL_TOKEN_LIST_SQL}) AS token_rows FROM {t}"
    for t, cols in (
        ("txn_extract", ("transaction_id", "customer_id", "subscription_id", "date_utc", "total", "currency", "extract_file")),
        ("user_extract", ("customer_id", "customer_name", "customer_email", "extract_file")),
        ("product_extract", ("subscription_id", "plan", "product")),
    )
    for c in cols
) + ")"

APPROX_AUDIT_CUSTOMERS_SQL = STAR_SCHEMA_CTES_SQL + """
, known AS (
  SELECT f.*, f.subscription_id IS NULL AS null_cls,
    f.subscription_id IS NOT NULL AND f.subscription_id NOT IN (
      SELECT subscription_id FROM dim_product WHERE subscription_id IS NOT NULL) AS unknown_cls
  FROM fct_transaction f WHERE f.customer_id IN (SELECT customer_id FROM dim_user)
)
SELECT CAST(count(DISTINCT customer_id) FILTER (WHERE null_cls) AS DOUBLE) AS null_sub_customers,
  CAST(count(DISTINCT customer_id) FILTER (WHERE unknown_cls) AS DOUBLE) AS unknown_sub_customers
FROM known"""

CURRENCY_SPELLING_AUDIT_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT currency, lower(trim(currency)) AS canonical, count(*) AS rows, count(DISTINCT customer_id) AS customers,
  CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS amount
FROM fct_transaction WHERE currency IS NOT NULL AND currency <> lower(trim(currency)) GROUP BY 1, 2"""

DATA_QUALITY_REPORT_SQL = STAR_SCHEMA_CTES_SQL + """
, nulls AS (
  SELECT 'fct_transaction' AS t, unnest(['transaction_id', 'customer_id', 'subscription_id', 'date_utc', 'total', 'currency']) AS c, count(*) AS n,
    unnest([count(*) - count(transaction_id), count(*) - count(customer_id), count(*) - count(subscription_id),
            count(*) - count(date_utc), count(*) - count(total), count(*) - count(currency)]) AS failed FROM fct_transaction
  UNION ALL
  SELECT 'dim_user', unnest(['customer_id', 'customer_name', 'customer_email', 'total_spending']), count(*),
    unnest([count(*) - count(customer_id), count(*) - count(customer_name), count(*) - count(customer_email),
            count(*) - count(total_spending)]) FROM dim_user
  UNION ALL
  SELECT 'dim_product', unnest(['subscription_id', 'plan', 'product']), count(*),
    unnest([count(*) - count(subscription_id), count(*) - count(plan), count(*) - count(product)]) FROM dim_product)
SELECT t, c, 'not_null', n, failed FROM nulls
UNION ALL
SELECT 'fct_transaction', 'transaction_id', 'unique', (SELECT count(*) FROM fct_transaction), count(*) FROM fct_transaction
WHERE transaction_id IN (SELECT transaction_id FROM fct_transaction GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'dim_user', 'customer_id', 'unique', (SELECT count(*) FROM dim_user), count(*) FROM dim_user
WHERE customer_id IN (SELECT customer_id FROM dim_user GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product', 'subscription_id, plan', 'unique', (SELECT count(*) FROM dim_product), coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM dim_product WHERE subscription_id IS NOT NULL AND plan IS NOT NULL
      GROUP BY subscription_id, plan HAVING count(*) > 1)
UNION ALL
SELECT 'fct_transaction', 'customer_id', 'known_reference', (SELECT count(*) FROM fct_transaction), count(*) FROM fct_transaction f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.customer_id = f.customer_id)
UNION ALL
SELECT 'fct_transaction', 'subscription_id', 'known_reference', (SELECT count(*) FROM fct_transaction), count(*) FROM fct_transaction f
WHERE subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.subscription_id = f.subscription_id)
"""
