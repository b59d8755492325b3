"""Cleaning the raw extracts into the star schema.

- ``fct_transaction``: one row per distinct typed transaction record.
- ``dim_product``: one row per distinct catalog record, keyed by
  (``subscription_id``, ``plan``).
- ``dim_user``: one row per customer with the latest known name and e-mail and
  the lifetime spending.

Typing rules (shared by every plan that reads transactions):

- null tokens (see :data:`ledgerloom.functions.NULL_TOKENS`) are null in every text
  column;
- ``date_utc`` is parsed by :func:`ledgerloom.functions.with_parsed_timestamp`;
- ``total`` is decimal text, kept to cents as ``decimal(18,2)``;
- a row whose date or total text is present but unreadable is quarantined with
  reason ``bad_date`` (checked first) or ``bad_total``, and left out of the fact.

Spending adds all currencies together without conversion; reports that need
currencies apart group by ``currency`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import null_if_token, parse_amount, with_parsed_timestamp
from ledgerloom.functions.cache import cached_expressions
from ledgerloom.operators import first_occurrence, latest_non_null

FACT_COLUMNS = ("transaction_id", "customer_id", "subscription_id", "date_utc", "total", "currency")
RAW_TXN_COLUMNS = FACT_COLUMNS + ("extract_file", "extracted_at")
USER_COLUMNS = ("customer_id", "customer_name", "customer_email")
PRODUCT_COLUMNS = ("subscription_id", "plan", "product")
SPENDING_TYPE = "decimal(28,2)"

BAD_DATE = "bad_date"
BAD_TOTAL = "bad_total"


def classify_transactions(raw: DataFrame) -> DataFrame:
    """Raw transaction rows with typed values and a quarantine reason.

    Keeps the eight raw columns and adds ``t_customer_id``, ``t_subscription_id``,
    ``t_transaction_id``, ``t_currency`` (null tokens nulled), ``t_date_utc``
    (timestamp), ``t_total`` (decimal) and ``reason`` (null for a readable row).
    """
    amount, columns = cached_expressions("classify-transactions", _classify_columns)
    typed = with_parsed_timestamp(raw, "date_utc", "t_date_utc").withColumn("t_total", amount)
    return typed.select(*columns)


def _classify_columns():
    date_text = null_if_token("date_utc")
    total_text = null_if_token("total")
    columns = [
        *[F.col(c) for c in RAW_TXN_COLUMNS],
        null_if_token("transaction_id").alias("t_transaction_id"),
        null_if_token("customer_id").alias("t_customer_id"),
        null_if_token("subscription_id").alias("t_subscription_id"),
        F.col("t_date_utc"),
        F.col("t_total"),
        null_if_token("currency").alias("t_currency"),
        F.when(date_text.isNotNull() & F.col("t_date_utc").isNull(), F.lit(BAD_DATE))
        .when(total_text.isNotNull() & F.col("t_total").isNull(), F.lit(BAD_TOTAL))
        .alias("reason"),
    ]
    return parse_amount("total"), columns


def typed_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable transaction rows with the six typed fact columns (repeats kept).

    ``keep`` names raw columns to carry along, e.g. ``extract_file``.
    """
    c = classify_transactions(raw)
    return c.where(F.col("reason").isNull()).select(
        *[F.col(f"t_{name}").alias(name) for name in FACT_COLUMNS], *keep
    )


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be typed: the eight raw columns unchanged plus ``reason``."""
    c = classify_transactions(raw)
    return c.where(F.col("reason").isNotNull()).select(*RAW_TXN_COLUMNS, "reason")


def fct_transaction(raw: DataFrame) -> DataFrame:
    """The cleaned fact: one row per distinct typed six-column record.

    Different spellings of one value (another date format, ``19`` and ``19.00``)
    type to the same value and so collapse; nulls compare equal.
    """
    return typed_transactions(raw).distinct()


def dim_product(raw_products: DataFrame) -> DataFrame:
    """One row per distinct (subscription_id, plan, product), text kept exactly."""
    return raw_products.select(*[null_if_token(c).alias(c) for c in PRODUCT_COLUMNS]).distinct()


def user_rows(raw_users: DataFrame) -> DataFrame:
    """Customer extract rows with null tokens nulled: three attributes and ``line_no``."""
    return raw_users.select(
        *[null_if_token(c).alias(c) for c in USER_COLUMNS], "line_no", "extract_file"
    )


def dedup_user_rows(raw_users: DataFrame) -> DataFrame:
    """Drop repeated customer rows, keeping the first in file order (smallest line_no).

    Null customer ids are kept.
    """
    return first_occurrence(user_rows(raw_users), USER_COLUMNS, "line_no")


def latest_user_attributes(raw_users: DataFrame) -> DataFrame:
    """One row per non-null customer_id with its latest non-null name and e-mail.

    Repeats are removed first, so rows A, B, A in line order give B. Name and
    e-mail are chosen independently and may come from different rows.
    """
    return latest_non_null(
        dedup_user_rows(raw_users), "customer_id", ("customer_name", "customer_email"), "line_no"
    )


def spending_per_user(fct: DataFrame) -> DataFrame:
    """Lifetime spending per non-null customer_id in the fact (all currencies added).

    Null totals are ignored; a customer whose totals are all null gets 0.
    """
    return (
        fct.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("total"), F.lit(0).cast(SPENDING_TYPE)).alias("total_spending"))
    )


def dim_user(raw_users: DataFrame, fct: DataFrame) -> DataFrame:
    """Customer dimension: latest attributes plus lifetime spending (0 when none).

    Customers seen only in transactions are not added.
    """
    return with_spending(latest_user_attributes(raw_users), spending_per_user(fct))


def with_spending(users: DataFrame, spending: DataFrame) -> DataFrame:
    """Customers (one row each) with their ``total_spending``, 0 where there is none."""
    joined = users.join(spending, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "customer_email",
        F.coalesce("total_spending", F.lit(0).cast(SPENDING_TYPE)).alias("total_spending"),
    )


# ---- reference SQL ---------------------------------------------------------------
# DuckDB statements of the same rules over the raw extracts registered as views
# (txn_extract, user_extract, product_extract, ...), used to test the plans above.
# They parse dates differently on purpose: named regex groups, then a validating
# strptime on a canonical text.

NULL_TOKEN_LIST_SQL = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None')"

STAR_SCHEMA_CTES_SQL = f"""
WITH txn_tok AS (
  SELECT
    CASE WHEN transaction_id IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE transaction_id END AS t_transaction_id,
    CASE WHEN customer_id IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE customer_id END AS t_customer_id,
    CASE WHEN subscription_id IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE subscription_id END AS t_subscription_id,
    CASE WHEN date_utc IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE date_utc END AS date_text,
    CASE WHEN total IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE total END AS total_text,
    CASE WHEN currency IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE currency END AS t_currency,
    *
  FROM txn_extract
),
txn_groups AS (
  SELECT *,
    regexp_extract(date_text,
      '^(\\d{{4}})-(\\d{{2}})-(\\d{{2}})(?:[ T](\\d{{2}}):(\\d{{2}})(?::(\\d{{2}}))?(Z|([+-])(\\d{{2}}):(\\d{{2}}))?)?$',
      ['y', 'm', 'd', 'h', 'mi', 's', 'zone', 'sign', 'oh', 'om']) AS iso,
    regexp_extract(date_text,
      '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{2}}|\\d{{4}})(?: (\\d{{1,2}}):(\\d{{2}})(?::(\\d{{2}}))?)?$',
      ['a', 'b', 'y', 'h', 'mi', 's']) AS sl,
    regexp_extract(date_text,
      '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\\d{{1,2}}), (\\d{{4}})$',
      ['mon', 'd', 'y']) AS nm
  FROM txn_tok
),
txn_canon AS (
  SELECT *,
    CASE
      WHEN iso.y <> '' THEN printf('%s-%s-%s %s:%s:%s', iso.y, iso.m, iso.d,
        coalesce(nullif(iso.h, ''), '00'), coalesce(nullif(iso.mi, ''), '00'), coalesce(nullif(iso.s, ''), '00'))
      WHEN sl.a <> '' THEN printf('%04d-%02d-%02d %02d:%02d:%02d',
        CASE WHEN length(sl.y) = 2 THEN 2000 + TRY_CAST(sl.y AS INT) ELSE TRY_CAST(sl.y AS INT) END,
        CASE WHEN TRY_CAST(sl.a AS INT) > 12 THEN TRY_CAST(sl.b AS INT) ELSE TRY_CAST(sl.a AS INT) END,
        CASE WHEN TRY_CAST(sl.a AS INT) > 12 THEN TRY_CAST(sl.a AS INT) ELSE TRY_CAST(sl.b AS INT) END,
        TRY_CAST(coalesce(nullif(sl.h, ''), '0') AS INT), TRY_CAST(coalesce(nullif(sl.mi, ''), '0') AS INT),
        TRY_CAST(coalesce(nullif(sl.s, ''), '0') AS INT))
      WHEN nm.mon <> '' THEN printf('%s-%02d-%02d 00:00:00', nm.y,
        list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], nm.mon),
        TRY_CAST(nm.d AS INT))
    END AS canon,
    CASE WHEN iso.oh <> '' THEN (CASE WHEN iso.sign = '-' THEN -1 ELSE 1 END)
      * (TRY_CAST(iso.oh AS INT) * 60 + TRY_CAST(iso.om AS INT)) ELSE 0 END AS offset_minutes
  FROM txn_groups
),
txn_typed AS (
  SELECT *,
    CAST(try_strptime(canon, '%Y-%m-%d %H:%M:%S') - to_minutes(CAST(offset_minutes AS BIGINT)) AS TIMESTAMP) AS t_date_utc,
    CASE WHEN regexp_full_match(total_text, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
      THEN TRY_CAST(total_text AS DECIMAL(18,2)) END AS t_total
  FROM txn_canon
),
txn_class AS (
  SELECT *,
    CASE WHEN date_text IS NOT NULL AND t_date_utc IS NULL THEN 'bad_date'
         WHEN total_text IS NOT NULL AND t_total IS NULL THEN 'bad_total' END AS reason
  FROM txn_typed
),
fct_transaction AS (
  SELECT DISTINCT t_transaction_id AS transaction_id, t_customer_id AS customer_id,
    t_subscription_id AS subscription_id, t_date_utc AS date_utc, t_total AS total, t_currency AS currency
  FROM txn_class WHERE reason IS NULL
),
dim_product AS (
  SELECT DISTINCT
    CASE WHEN subscription_id IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE subscription_id END AS subscription_id,
    CASE WHEN plan IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE plan END AS plan,
    CASE WHEN product IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE product END AS product
  FROM product_extract
),
user_tok AS (
  SELECT
    CASE WHEN customer_id IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN customer_name IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE customer_name END AS customer_name,
    CASE WHEN customer_email IN {NULL_TOKEN_LIST_SQL} THEN NULL ELSE customer_email END AS customer_email,
    line_no, extract_file
  FROM user_extract
),
user_dedup AS (
  SELECT customer_id, customer_name, customer_email, min(line_no) AS line_no
  FROM user_tok GROUP BY ALL
),
user_latest AS (
  SELECT customer_id,
    arg_max(customer_name, line_no) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
    arg_max(customer_email, line_no) FILTER (WHERE customer_email IS NOT NULL) AS customer_email
  FROM user_dedup WHERE customer_id IS NOT NULL GROUP BY customer_id
),
spending AS (
  SELECT customer_id, coalesce(sum(total), 0) AS total_spending
  FROM fct_transaction WHERE customer_id IS NOT NULL GROUP BY customer_id
),
dim_user AS (
  SELECT u.customer_id, u.customer_name, u.customer_email,
    CAST(coalesce(s.total_spending, 0) AS DECIMAL(28,2)) AS total_spending
  FROM user_latest u LEFT JOIN spending s USING (customer_id)
)
"""

FCT_TRANSACTION_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM fct_transaction"
DIM_PRODUCT_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM dim_product"
DIM_USER_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM dim_user"
DEDUP_USER_ROWS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM user_dedup"
LATEST_USER_ATTRIBUTES_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM user_latest"
SPENDING_PER_USER_SQL = STAR_SCHEMA_CTES_SQL + "SELECT customer_id, CAST(total_spending AS DECIMAL(28,2)) AS total_spending FROM spending"
QUARANTINED_TRANSACTIONS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT transaction_id, customer_id, subscription_id, date_utc, total, currency, extract_file, extracted_at, reason
FROM txn_class WHERE reason IS NOT NULL"""
PARSED_DATE_TEXTS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT DISTINCT date_utc AS date_text, t_date_utc AS date_utc, t_date_utc IS NOT NULL AS readable
FROM txn_class WHERE date_utc IS NOT NULL"""
