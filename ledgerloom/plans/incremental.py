"""Incremental loads: latest-version merges, customer history and change tracking.

Merges here are order-independent aggregates (an arg-max per key), so applying
correction files in any order, once or twice, gives the same table, and every
step is a partial aggregate that tolerates a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import month_start
from ledgerloom.plans.star import STAR_SCHEMA_CTES_SQL, FACT_COLUMNS, classify_transactions, dedup_user_rows

# Default width, in extract lines, of the blocks the customer history is cut into.
HISTORY_BLOCK_LINES = 1 << 20


def typed_versions(raw_frames: list[DataFrame]) -> DataFrame:
    """Readable transaction rows of all frames with their delivery time."""
    out = None
    for raw in raw_frames:
        c = classify_transactions(raw).where(F.col("reason").isNull())
        part = c.select(*[F.col(f"t_{n}").alias(n) for n in FACT_COLUMNS], "extracted_at")
        out = part if out is None else out.unionByName(part)
    return out


def _ranked(c: str) -> list[Column]:
    # Nulls rank lowest: a present value beats a null one.
    return [F.col(c).isNotNull().alias(f"{c}_present"), F.col(c).alias(c)]


def latest_versions(versions: DataFrame, *within: str) -> DataFrame:
    """One row per transaction_id: the version delivered last.

    Ties on delivery time go to the largest total, then the latest date, then the
    largest subscription_id, customer_id and currency (binary order), nulls lowest.
    ``within`` names columns that follow from the transaction_id; they are kept, and rows
    that are already dealt out by them are not dealt out again.
    """
    order = F.struct(
        F.col("extracted_at").alias("extracted_at"),
        *_ranked("total"),
        *_ranked("date_utc"),
        *_ranked("subscription_id"),
        *_ranked("customer_id"),
        *_ranked("currency"),
    )
    best = versions.groupBy(*within, "transaction_id").agg(F.max(order).alias("v"))
    return best.select(
        *within,
        "transaction_id",
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.subscription_id").alias("subscription_id"),
        F.col("v.date_utc").alias("date_utc"),
        F.col("v.total").alias("total"),
        F.col("v.currency").alias("currency"),
        F.col("v.extracted_at").alias("extracted_at"),
    )


def merged_monthly_revenue(merged: DataFrame, fct: DataFrame) -> DataFrame:
    """Monthly revenue after corrections next to the revenue first loaded."""
    after = (
        merged.where(F.col("date_utc").isNotNull())
        .groupBy(month_start("date_utc").alias("month"))
        .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )
    before = (
        fct.where(F.col("date_utc").isNotNull())
        .groupBy(month_start("date_utc").alias("month"))
        .agg(F.sum("total").alias("first_revenue"))
    )
    return after.join(before, "month", "full").select(
        "month",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.col("first_revenue").cast("decimal(28,2)").alias("first_revenue"),
        F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
    )


def user_change_history(raw_users: DataFrame, block_lines: int = HISTORY_BLOCK_LINES) -> DataFrame:
    """Versions of each customer's (name, e-mail) state, valid between extract lines.

    The state after a row holds the latest non-null name and e-mail so far, each on
    its own. A version starts at each row whose state differs from the previous
    one. ``valid_to_line`` is the next version's start (null for the current one).

    To keep a customer with very many rows from landing in one task, lines are cut
    into blocks of ``block_lines``: running values are computed inside each
    (customer, block) and the carry-in from earlier blocks comes from a small
    per-block summary, so no window ever spans more than one block of one customer.
    """
    rows = dedup_user_rows(raw_users).where(F.col("customer_id").isNotNull())
    rows = rows.withColumn("block", F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint"))
    name, email = F.col("customer_name"), F.col("customer_email")

    summary = rows.groupBy("customer_id", "block").agg(
        F.max_by(name, F.when(name.isNotNull(), F.col("line_no"))).alias("blk_name"),
        F.max_by(email, F.when(email.isNotNull(), F.col("line_no"))).alias("blk_email"),
        F.min("line_no").alias("blk_first"),
    )
    earlier = Window.partitionBy("customer_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "customer_id",
        "block",
        F.last("blk_name", ignorenulls=True).over(earlier).alias("carry_name"),
        F.last("blk_email", ignorenulls=True).over(earlier).alias("carry_email"),
        (F.count(F.lit(1)).over(earlier) > 0).alias("has_earlier"),
    )

    in_block = Window.partitionBy("customer_id", "block").orderBy("line_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    state = rows.join(summary, ["customer_id", "block"]).select(
        "customer_id",
        "block",
        "line_no",
        F.coalesce(F.last(name, ignorenulls=True).over(upto), F.col("carry_name")).alias("customer_name"),
        F.coalesce(F.last(email, ignorenulls=True).over(upto), F.col("carry_email")).alias("customer_email"),
        "carry_name",
        "carry_email",
        "has_earlier",
    )
    prev_name = F.lag("customer_name").over(in_block)
    prev_email = F.lag("customer_email").over(in_block)
    first_in_block = F.row_number().over(in_block) == 1
    changed = F.when(
        first_in_block,
        ~F.col("has_earlier")
        | ~F.col("customer_name").eqNullSafe(F.col("carry_name"))
        | ~F.col("customer_email").eqNullSafe(F.col("carry_email")),
    ).otherwise(~F.col("customer_name").eqNullSafe(prev_name) | ~F.col("customer_email").eqNullSafe(prev_email))
    versions = state.withColumn("changed", changed).where("changed").drop("changed", "carry_name", "carry_email", "has_earlier")

    # End of each version: the next version start in the same block, else the
    # first version start of a later block.
    next_in_block = F.lead("line_no").over(in_block)
    firsts = versions.groupBy("customer_id", "block").agg(F.min("line_no").alias("first_start"))
    later = Window.partitionBy("customer_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select("customer_id", "block", F.first("first_start", ignorenulls=True).over(later).alias("next_block_start"))
    out = versions.withColumn("next_in_block", next_in_block).join(firsts, ["customer_id", "block"])
    valid_to = F.coalesce("next_in_block", "next_block_start")
    return out.select(
        "customer_id",
        F.col("line_no").alias("valid_from_line"),
        valid_to.alias("valid_to_line"),
        "customer_name",
        "customer_email",
        valid_to.isNull().alias("is_current"),
    )


# ---- reference SQL ---------------------------------------------------------------


_VERSIONS_CTES_SQL = STAR_SCHEMA_CTES_SQL.replace(
    "FROM txn_extract",
    "FROM (SELECT *, 1 AS src FROM txn_extract UNION ALL SELECT *, 2 AS src FROM txn_late_extract)",
) + """
, versions AS (
  SELECT t_transaction_id AS transaction_id, t_customer_id AS customer_id, t_subscription_id AS subscription_id,
    t_date_utc AS date_utc, t_total AS total, t_currency AS currency, extracted_at
  FROM txn_class WHERE reason IS NULL
), merged AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC, total DESC NULLS LAST,
    date_utc DESC NULLS LAST, subscription_id DESC NULLS LAST, customer_id DESC NULLS LAST,
    currency DESC NULLS LAST) = 1
)
"""

LATEST_TRANSACTION_VERSIONS_SQL = _VERSIONS_CTES_SQL + "SELECT * FROM merged"

MERGED_MONTHLY_REVENUE_SQL = (
    _VERSIONS_CTES_SQL
    + """
, first_load AS (
  SELECT DISTINCT t_transaction_id, t_customer_id, t_subscription_id, t_date_utc AS date_utc, t_total AS total,
    t_currency
  FROM txn_class WHERE reason IS NULL AND src = 1
), after AS (
  SELECT date_trunc('month', date_utc) AS month, sum(total) AS revenue, count(*) AS transactions
  FROM merged WHERE date_utc IS NOT NULL GROUP BY 1
)
SELECT month, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(first_revenue AS DECIMAL(28,2)) AS first_revenue,
  coalesce(transactions, 0) AS transactions
FROM after FULL JOIN (
  SELECT date_trunc('month', date_utc) AS month, sum(total) AS first_revenue FROM first_load
  WHERE date_utc IS NOT NULL GROUP BY 1) b USING (month)"""
)

REFRESHED_CUSTOMERS_SQL = _VERSIONS_CTES_SQL + """
SELECT d.customer_id, d.customer_name, d.customer_email, coalesce(sum(m.total), 0)
FROM dim_user d LEFT JOIN merged m USING (customer_id) GROUP BY 1, 2, 3"""
