"""Revenue, customer and product reports over the star schema.

Trailing-window reports take ``as_of`` (a ``timestamp_ntz`` literal or text such
as ``'2025-01-15 12:00:00'``); ``None`` means the current local time. The window
keeps rows dated on or after ``as_of`` minus ``months`` calendar months, time of
day kept, with no upper bound, so future-dated rows count. Months without rows are
absent: "previous month" is the latest earlier month that has rows.

Amounts of all currencies are added together, as the reports have always done;
:func:`monthly_revenue_by_currency` keeps them apart.

Month-level windows (``lag`` over months) run unpartitioned by design: by then the
data is one row per month, a few hundred rows at most.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerloom.functions import growth_class, money_label, month_start, null_if_token, percent_label
from ledgerloom.functions.labels import percent_change
from ledgerloom.operators import attach_by_key
from ledgerloom.plans.star import FACT_COLUMNS, STAR_SCHEMA_CTES_SQL

REVENUE_TYPE = "decimal(28,2)"

# Relative standard deviation of the distinct-count sketches: a 5% error bound is
# then four standard errors away. Lower values cost noticeably more per group.
APPROX_RSD = 0.0125


def as_of_column(as_of: str | datetime | None) -> Column:
    """The report time as a ``timestamp_ntz`` column; ``None`` is the current time."""
    if as_of is None:
        return F.localtimestamp().cast("timestamp_ntz")
    if isinstance(as_of, datetime):
        return F.lit(as_of).cast("timestamp_ntz")
    return F.to_timestamp_ntz(F.lit(as_of))


def trailing_window(fct: DataFrame, as_of: str | datetime | None, months: int = 6) -> DataFrame:
    """Fact rows dated on or after ``as_of`` minus ``months`` calendar months."""
    cutoff = as_of_column(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))
    return fct.where(F.col("date_utc") >= cutoff)


def _with_month(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("date_utc").isNotNull()).withColumn("month", month_start("date_utc"))


def monthly_revenue_all(fct: DataFrame) -> DataFrame:
    """Revenue (null if all totals are null) and row count per calendar month."""
    return (
        _with_month(fct)
        .groupBy("month")
        .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def monthly_revenue_by_currency(fct: DataFrame) -> DataFrame:
    """Revenue and rows per month and exact currency text (null currency is a group)."""
    return (
        _with_month(fct)
        .groupBy("month", "currency")
        .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def monthly_active_customers(fct: DataFrame) -> DataFrame:
    """Exact distinct non-null customer ids and row count per month."""
    return (
        _with_month(fct)
        .groupBy("month")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def approx_monthly_active_customers(fct: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative std. dev. ``rsd``).

    Memory per month is fixed by ``rsd``, however many customers there are.
    """
    return (
        _with_month(fct)
        .groupBy("month")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def customer_cohort_retention(fct: DataFrame) -> DataFrame:
    """Share of the customers first seen in a month who buy in each later month.

    A customer's months fit one small array, so one pass over the fact gives the first
    month and all others; the rest works on one row per cohort.
    """
    months = _with_month(fct).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    cohorts = active.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "customers"))).alias("active"))
    every_month = F.array_distinct(F.flatten(F.collect_list(F.map_keys("active")).over(Window.partitionBy())))
    grid = cohorts.withColumn("month", every_month).withColumn("month", F.explode("month")).where("month >= cohort_month")
    size, here = F.col("active")[F.col("cohort_month")], F.coalesce(F.col("active")[F.col("month")], F.lit(0).cast("long"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return grid.select(
        "cohort_month", "month", since.cast("long").alias("months_since"), size.alias("cohort_customers"),
        here.alias("active_customers"), (here / size).alias("retention"),
    )


def revenue_by_plan(fct: DataFrame, plans: DataFrame) -> DataFrame:
    """Revenue and transactions per plan, each transaction under the plan it was last billed on."""
    billed = (
        plans.select("transaction_id", null_if_token("plan").alias("plan"), "extracted_at").where(F.col("plan").isNotNull())
        .groupBy("transaction_id").agg(F.max(F.struct("extracted_at", "plan"))["plan"].alias("plan"))
    )
    return fct.join(billed, "transaction_id", "left").groupBy("plan").agg(F.sum("total").alias("revenue"), F.count("*").alias("transactions"))


def approx_transaction_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of totals per month.

    Uses Spark's Greenwald-Khanna summaries: rank error at most ``1/accuracy`` of n.
    Each returned value is one of the month's totals.
    """
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (
        _with_month(fct)
        .where(F.col("total").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def monthly_avg_transaction(
    fct: DataFrame, as_of: str | datetime | None = None, months: int = 6, limit: int = 6
) -> DataFrame:
    """Mean total per transaction per month, for the ``limit`` newest window months."""
    return avg_from_monthly(window_monthly_sums(fct, as_of, months), limit)


def window_monthly_sums(fct: DataFrame, as_of: str | datetime | None = None, months: int = 6) -> DataFrame:
    """Per window month: ``total_sum`` and ``total_count`` of the non-null totals."""
    return (
        _with_month(trailing_window(fct, as_of, months))
        .groupBy("month")
        .agg(F.sum("total").alias("total_sum"), F.count("total").alias("total_count"))
    )


def avg_from_monthly(monthly: DataFrame, limit: int = 6) -> DataFrame:
    """Average transaction from per-month ``total_sum`` and ``total_count``."""
    return (
        monthly.select("month", (F.col("total_sum").cast("double") / F.col("total_count")).alias("avg_transaction"))
        .orderBy(F.desc("month"))
        .limit(limit)
    )


def monthly_avg_per_user(
    fct: DataFrame, as_of: str | datetime | None = None, months: int = 6, limit: int = 6
) -> DataFrame:
    """Revenue per distinct paying customer per month, newest ``limit`` window months."""
    rows = _with_month(trailing_window(fct, as_of, months)).where(F.col("customer_id").isNotNull())
    agg = rows.groupBy("month").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total").alias("revenue"),
    )
    return (
        agg.select(
            "month",
            "customers",
            "revenue",
            (F.col("revenue").cast("double") / F.col("customers")).alias("avg_per_customer"),
        )
        .orderBy(F.desc("month"))
        .limit(limit)
    )


def _window_monthly_revenue(fct: DataFrame, as_of, months: int) -> DataFrame:
    return _with_lag(window_monthly_sums(fct, as_of, months))


def _with_lag(monthly: DataFrame) -> DataFrame:
    by_month = Window.orderBy("month")
    return (
        monthly.select("month", F.col("total_sum").alias("monthly_revenue"))
        .withColumn("prev_month", F.lag("month").over(by_month))
        .withColumn("prev_month_revenue", F.lag("monthly_revenue").over(by_month))
    )


def monthly_revenue_growth(
    fct: DataFrame, as_of: str | datetime | None = None, months: int = 6
) -> DataFrame:
    """Month-over-month revenue growth in the trailing window, as the dashboard charts it.

    The earliest window month has no predecessor and is dropped, but still serves as
    the next month's base. Growth is rounded half to even at two decimals; it is null
    when the previous revenue is 0 or either revenue is null.
    """
    return growth_from_monthly(window_monthly_sums(fct, as_of, months))


def growth_from_monthly(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth from per-month ``total_sum`` (see ``monthly_revenue_growth``)."""
    growth = F.bround(percent_change(F.col("monthly_revenue"), F.col("prev_month_revenue")), 2)
    return (
        _with_lag(monthly)
        .where(F.col("prev_month").isNotNull())
        .withColumn("revenue_growth", growth.cast("double"))
        .select(
            "month",
            "monthly_revenue",
            "prev_month_revenue",
            "revenue_growth",
            F.date_format("month", "yyyy-MM").alias("month_label"),
            growth_class(F.col("revenue_growth")).alias("growth_class"),
        )
        .orderBy("month")
    )


def monthly_growth_labels(
    fct: DataFrame, as_of: str | datetime | None = None, months: int = 6, limit: int = 6
) -> DataFrame:
    """Growth as the SQL report prints it, for the ``limit`` newest window months.

    The previous revenue is taken over all window months before the limit; a month
    without a predecessor prints ``0.00 %``.
    """
    change = percent_change(F.col("monthly_revenue"), F.col("prev_month_revenue"))
    label = F.when(F.col("prev_month").isNull(), F.lit("0.00 %")).otherwise(percent_label(change))
    return (
        _window_monthly_revenue(fct, as_of, months)
        .select("month", "monthly_revenue", "prev_month_revenue", label.alias("revenue_growth"))
        .orderBy(F.desc("month"))
        .limit(limit)
    )


def top_users(dim_user: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest lifetime spending; ties to the smaller id."""
    return (
        dim_user.select("customer_id", "total_spending")
        .orderBy(F.desc_nulls_first("total_spending"), F.asc("customer_id"))
        .limit(k)
    )


def preview_users(dim_user: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the customer dimension in customer_id order."""
    return dim_user.orderBy("customer_id").limit(n)


def product_sales(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales per exact product text with the dashboard's matching rule.

    Each fact row matches every catalog row with its subscription_id, whatever the
    plan, so a subscription on two plans counts twice. The fact is first reduced
    to one row per subscription_id (a partial aggregate, so a hot subscription is
    combined before the shuffle); the catalog is one row per (subscription, plan).
    """
    per_sub = (
        fct.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.sum("total").alias("sales"), F.count(F.lit(1)).alias("transactions"))
    )
    return sales_from_subscriptions(per_sub, dim_product)


def sales_from_subscriptions(per_sub: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Product sales from per-subscription ``sales`` and ``transactions``."""
    matched = per_sub.join(dim_product.select("subscription_id", "product"), "subscription_id")
    return matched.groupBy("product").agg(
        F.sum("sales").alias("total_sales"), F.sum("transactions").alias("transactions")
    )


def top_product(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The best-selling product with a dollar label; a null total ranks first.

    Ties go to the smaller product text. No row when nothing matches.
    """
    return top_from_sales(product_sales(fct, dim_product))


def top_from_sales(sales: DataFrame) -> DataFrame:
    """The top row of a product sales table, with its money label."""
    return (
        sales.orderBy(F.desc_nulls_first("total_sales"), F.asc("product"))
        .limit(1)
        .select(
            "product",
            F.col("total_sales").cast(REVENUE_TYPE).alias("total_sales"),
            money_label(F.col("total_sales")).alias("total_sales_label"),
        )
    )


def dashboard_summary(fct: DataFrame, as_of: str | datetime | None = None, months: int = 6) -> DataFrame:
    """One pass over the fact for the three dashboard reports.

    One row per (month, in_window, subscription_id) with ``total_sum``,
    ``total_count`` and ``rows``; its size is bounded by months times catalog
    subscriptions, not by the number of transactions.
    """
    cutoff = as_of_column(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))
    return fct.groupBy(
        month_start("date_utc").alias("month"),
        F.coalesce(F.col("date_utc") >= cutoff, F.lit(False)).alias("in_window"),
        "subscription_id",
    ).agg(
        F.sum("total").alias("total_sum"),
        F.count("total").alias("total_count"),
        F.count(F.lit(1)).alias("rows"),
    )


def dashboard_reports(summary: DataFrame, dim_product: DataFrame, limit: int = 6) -> dict[str, DataFrame]:
    """The three dashboard reports from :func:`dashboard_summary`."""
    monthly = (
        summary.where("in_window")
        .groupBy("month")
        .agg(F.sum("total_sum").cast(REVENUE_TYPE).alias("total_sum"), F.sum("total_count").alias("total_count"))
    )
    per_sub = (
        summary.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.sum("total_sum").alias("sales"), F.sum("rows").alias("transactions"))
    )
    return {
        "monthly_avg_transaction": avg_from_monthly(monthly, limit),
        "top_product": top_from_sales(sales_from_subscriptions(per_sub, dim_product)),
        "monthly_revenue_growth": growth_from_monthly(monthly),
    }


def product_sales_ranking(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every product with sales, numbered by total sales (null first, then descending)."""
    rank = Window.orderBy(F.desc_nulls_first("total_sales"), F.asc("product"))
    return product_sales(fct, dim_product).select(
        "product",
        F.col("total_sales").cast(REVENUE_TYPE).alias("total_sales"),
        F.row_number().over(rank).cast("int").alias("position"),
    )


def product_sales_no_fanout(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales per product counting each transaction once per product.

    Matching uses distinct (subscription_id, product) pairs, so two plans of one
    product no longer double a sale.
    """
    pairs = dim_product.select("subscription_id", "product").distinct()
    per_sub = (
        fct.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.sum("total").alias("sales"), F.count(F.lit(1)).alias("transactions"))
    )
    return (
        per_sub.join(pairs, "subscription_id")
        .groupBy("product")
        .agg(
            F.sum("sales").cast(REVENUE_TYPE).alias("total_sales"),
            F.sum("transactions").alias("transactions"),
        )
    )


def product_revenue_monthly(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales and matched rows per month and product, with the plan fan-out kept."""
    per_sub_month = (
        _with_month(fct)
        .where(F.col("subscription_id").isNotNull())
        .groupBy("month", "subscription_id")
        .agg(F.sum("total").alias("sales"), F.count(F.lit(1)).alias("transactions"))
    )
    return (
        per_sub_month.join(dim_product.select("subscription_id", "product"), "subscription_id")
        .groupBy("month", "product")
        .agg(
            F.sum("sales").cast(REVENUE_TYPE).alias("total_sales"),
            F.sum("transactions").alias("transactions"),
        )
    )


def product_fanout_audit(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Subscriptions on several catalog rows and the sales the product report overcounts."""
    multi = (
        dim_product.groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("plans"))
        .where(F.col("plans") > 1)
    )
    per_sub = (
        fct.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total").alias("sales"))
    )
    joined = multi.join(per_sub, "subscription_id", "left")
    sales = F.coalesce(F.col("sales"), F.lit(0)).cast(REVENUE_TYPE)
    return joined.select(
        "subscription_id",
        "plans",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        sales.alias("sales"),
        ((F.col("plans") - 1).cast("decimal(20,0)") * sales).cast("decimal(38,2)").alias("overcount"),
    )


def spending_per_user_currency(fct: DataFrame) -> DataFrame:
    """Lifetime spending per customer and exact currency; 0 when all totals are null."""
    return (
        fct.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "currency")
        .agg(
            F.coalesce(F.sum("total"), F.lit(0).cast(REVENUE_TYPE)).alias("spending"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def monthly_refunds(fct: DataFrame) -> DataFrame:
    """Refunds and voids per month and exact currency text.

    ``refund_rows`` counts negative totals, ``void_rows`` zero totals;
    ``refund_amount`` sums the negative totals and ``gross_sales`` the positive ones;
    ``refund_share`` is ``-refund_amount / gross_sales`` (null without sales).
    """
    total = F.col("total")
    zero = F.lit(0).cast(REVENUE_TYPE)
    agg = (
        _with_month(fct)
        .groupBy("month", "currency")
        .agg(
            F.count_if(total < 0).alias("refund_rows"),
            F.count_if(total == 0).alias("void_rows"),
            F.coalesce(F.sum(F.when(total < 0, total)), zero).alias("refund_amount"),
            F.coalesce(F.sum(F.when(total > 0, total)), zero).alias("gross_sales"),
        )
    )
    share = F.when(F.col("gross_sales") != 0, -F.col("refund_amount").cast("double") / F.col("gross_sales").cast("double"))
    return agg.withColumn("refund_share", share)


def monthly_revenue_bridge(fct: DataFrame) -> DataFrame:
    """Each month's revenue change, split by what customers did since the month before.

    The month before is the latest earlier one with any known customer's row. The fact is
    reduced to one row per customer and month first, so a window holds no more than the
    months of one customer. What leaving customers spent is summed under their last month
    and counts as lost in the next.
    """
    zero = F.lit(0).cast(REVENUE_TYPE)
    spent = (
        _with_month(fct).where(F.col("customer_id").isNotNull()).groupBy("customer_id", "month")
        .agg(F.coalesce(F.sum("total"), zero).alias("spent"))
    )
    by_month = Window.orderBy("month")
    calendar = spent.select("month").distinct().select(
        "month", F.lag("month").over(by_month).alias("month_before"), F.lead("month").over(by_month).alias("month_after")
    )
    own = Window.partitionBy("customer_id").orderBy("month")
    steps = spent.select(
        "month", "spent", F.lag("month").over(own).alias("last_month"), F.lag("spent").over(own).alias("last_spent"),
        F.lead("month").over(own).alias("next_month"),
    ).join(F.broadcast(calendar), "month")  # one row per calendar month
    change = F.col("spent") - F.col("last_spent")
    stayed = F.col("last_month") == F.col("month_before")

    def part(when: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast(REVENUE_TYPE)

    parts = steps.groupBy("month").agg(
        F.sum("spent").cast(REVENUE_TYPE).alias("revenue"),
        part(F.col("last_month").isNull(), F.col("spent")).alias("new_revenue"),
        part(~stayed, F.col("spent")).alias("returned_revenue"),
        part(stayed & (change > 0), change).alias("grown_revenue"),
        part(stayed & (change < 0), change).alias("shrunk_revenue"),
        part(~F.col("next_month").eqNullSafe(F.col("month_after")), -F.col("spent")).alias("leaving"),
    )
    return parts.select(
        "month", "revenue", F.lag("revenue", 1).over(by_month).alias("before"), "new_revenue", "returned_revenue",
        "grown_revenue", "shrunk_revenue", F.lag("leaving", 1).over(by_month).alias("lost"),
    ).select(
        "month", "revenue", F.coalesce("before", zero).alias("prev_revenue"), "new_revenue", "returned_revenue",
        "grown_revenue", "shrunk_revenue", F.coalesce("lost", zero).alias("lost_revenue"),
    )


def sales_reporting_table(fct: DataFrame, dim_user: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every fact row once, with its month, its customer and what the catalog sells under
    its subscription.

    The catalog is folded to one row per subscription before the join, so several plans
    repeat no transaction. Both joins are salted, as one customer may hold many rows.
    """
    def listed(column: str) -> Column:
        return F.sort_array(F.collect_set(column)).alias(f"{column}s")

    users = dim_user.select("customer_id", "customer_name", "customer_email", F.lit(True).alias("known_customer"))
    catalog = dim_product.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").agg(
        listed("product"), listed("plan"), F.lit(True).alias("known_subscription")
    )
    linked = attach_by_key(fct, users, "customer_id", salt_by=FACT_COLUMNS, how="left")
    linked = attach_by_key(linked, catalog, "subscription_id", salt_by=FACT_COLUMNS, how="left")
    none = F.array().cast("array<string>")
    return linked.select(
        *FACT_COLUMNS,
        month_start("date_utc").alias("month"),
        F.coalesce("known_customer", F.lit(False)).alias("known_customer"), "customer_name", "customer_email",
        F.coalesce("known_subscription", F.lit(False)).alias("known_subscription"),
        F.coalesce("products", none).alias("products"), F.coalesce("plans", none).alias("plans"),
    )


def as_measures(report: str, rows: DataFrame, item: Column) -> DataFrame:
    """A report in long form: one row for each of its rows and numeric columns."""
    numbers = [f.name for f in rows.schema if isinstance(f.dataType, NumericType)]
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers)))
    return rows.select(F.lit(report).alias("report"), item.cast("string").alias("item"), each.alias("m")).select("report", "item", "m.*")


# ---- reference SQL ---------------------------------------------------------------
# DuckDB statements of the reports over the star CTEs of ``star``; ``:as_of`` is
# the report time as a timestamp literal text.


_WINDOW_SQL = """, win AS (
  SELECT *, date_trunc('month', date_utc) AS month FROM fct_transaction
  WHERE date_utc >= TIMESTAMP ':as_of' - INTERVAL 6 MONTH
), wm AS (
  SELECT month, sum(total) AS monthly_revenue FROM win GROUP BY month
), wl AS (
  SELECT month, monthly_revenue,
    lag(month) OVER (ORDER BY month) AS prev_month,
    lag(monthly_revenue) OVER (ORDER BY month) AS prev_month_revenue
  FROM wm
)
"""

MONTHLY_REVENUE_ALL_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT date_trunc('month', date_utc) AS month, CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
  count(*) AS transactions
FROM fct_transaction WHERE date_utc IS NOT NULL GROUP BY 1"""

MONTHLY_REVENUE_BY_CURRENCY_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT date_trunc('month', date_utc) AS month, currency, CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
  count(*) AS transactions
FROM fct_transaction WHERE date_utc IS NOT NULL GROUP BY 1, 2"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT date_trunc('month', date_utc) AS month, count(DISTINCT customer_id) AS customers, count(*) AS transactions
FROM fct_transaction WHERE date_utc IS NOT NULL GROUP BY 1"""

MONTHLY_AVG_TRANSACTION_SQL = STAR_SCHEMA_CTES_SQL + _WINDOW_SQL + """
SELECT month, CAST(sum(total) AS DOUBLE) / count(total) AS avg_transaction
FROM win GROUP BY month ORDER BY month DESC LIMIT 6"""

MONTHLY_AVG_PER_USER_SQL = STAR_SCHEMA_CTES_SQL + _WINDOW_SQL + """
SELECT month, count(DISTINCT customer_id) AS customers, CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
  CAST(sum(total) AS DOUBLE) / count(DISTINCT customer_id) AS avg_per_customer
FROM win WHERE customer_id IS NOT NULL GROUP BY month ORDER BY month DESC LIMIT 6"""

MONTHLY_REVENUE_GROWTH_SQL = STAR_SCHEMA_CTES_SQL + _WINDOW_SQL + """
SELECT month, CAST(monthly_revenue AS DECIMAL(28,2)) AS monthly_revenue,
  CAST(prev_month_revenue AS DECIMAL(28,2)) AS prev_month_revenue,
  round_even(CAST((monthly_revenue - prev_month_revenue) * 100 AS DOUBLE) / NULLIF(prev_month_revenue, 0), 2)
    AS revenue_growth,
  strftime(month, '%Y-%m') AS month_label,
  CASE WHEN round_even(CAST((monthly_revenue - prev_month_revenue) * 100 AS DOUBLE) / NULLIF(prev_month_revenue, 0), 2) >= 0
       THEN 'growth'
       WHEN round_even(CAST((monthly_revenue - prev_month_revenue) * 100 AS DOUBLE) / NULLIF(prev_month_revenue, 0), 2) < 0
       THEN 'decline' END AS growth_class
FROM wl WHERE prev_month IS NOT NULL"""

MONTHLY_GROWTH_LABELS_SQL = STAR_SCHEMA_CTES_SQL + _WINDOW_SQL + """
SELECT month, CAST(monthly_revenue AS DECIMAL(28,2)) AS monthly_revenue,
  CAST(prev_month_revenue AS DECIMAL(28,2)) AS prev_month_revenue,
  CASE WHEN prev_month IS NULL THEN '0.00 %'
       WHEN prev_month_revenue = 0 OR monthly_revenue IS NULL OR prev_month_revenue IS NULL THEN NULL
       ELSE regexp_replace(CAST(round(CAST((monthly_revenue - prev_month_revenue) * 100 AS DECIMAL(38,10))
              / CAST(prev_month_revenue AS DECIMAL(38,10)), 2) AS VARCHAR), '^(-?)0\\.', '\\1.') || ' %'
  END AS revenue_growth
FROM wl ORDER BY month DESC LIMIT 6"""

TOP_USERS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT customer_id, total_spending FROM dim_user
ORDER BY total_spending DESC NULLS FIRST, customer_id LIMIT 5"""

PREVIEW_USERS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM dim_user ORDER BY customer_id LIMIT 5"

_PRODUCT_SALES_SQL = """, ps AS (
  SELECT p.product, sum(f.total) AS total_sales
  FROM fct_transaction f JOIN dim_product p ON f.subscription_id = p.subscription_id
  GROUP BY p.product
)
"""

TOP_PRODUCT_SQL = STAR_SCHEMA_CTES_SQL + _PRODUCT_SALES_SQL + """
SELECT product, CAST(total_sales AS DECIMAL(28,2)) AS total_sales,
  CASE WHEN total_sales IS NOT NULL THEN '$' || format('{:,.2f}', CAST(total_sales AS DECIMAL(28,2))) END
    AS total_sales_label
FROM ps ORDER BY total_sales DESC NULLS FIRST, product LIMIT 1"""

PRODUCT_SALES_RANKING_SQL = STAR_SCHEMA_CTES_SQL + _PRODUCT_SALES_SQL + """
SELECT product, CAST(total_sales AS DECIMAL(28,2)) AS total_sales,
  CAST(row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, product) AS INT) AS position
FROM ps"""

PRODUCT_SALES_NO_FANOUT_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT p.product, CAST(sum(f.total) AS DECIMAL(28,2)) AS total_sales, count(*) AS transactions
FROM fct_transaction f JOIN (SELECT DISTINCT subscription_id, product FROM dim_product) p
  ON f.subscription_id = p.subscription_id
GROUP BY p.product"""

PRODUCT_REVENUE_MONTHLY_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT date_trunc('month', f.date_utc) AS month, p.product, CAST(sum(f.total) AS DECIMAL(28,2)) AS total_sales,
  count(*) AS transactions
FROM fct_transaction f JOIN dim_product p ON f.subscription_id = p.subscription_id
WHERE f.date_utc IS NOT NULL GROUP BY 1, 2"""

PRODUCT_FANOUT_AUDIT_SQL = STAR_SCHEMA_CTES_SQL + """
, multi AS (SELECT subscription_id, count(*) AS plans FROM dim_product GROUP BY 1 HAVING count(*) > 1)
SELECT m.subscription_id, m.plans,
  (SELECT count(*) FROM fct_transaction f WHERE f.subscription_id = m.subscription_id) AS transactions,
  CAST(coalesce((SELECT sum(total) FROM fct_transaction f WHERE f.subscription_id = m.subscription_id), 0)
    AS DECIMAL(28,2)) AS sales,
  CAST((m.plans - 1) * coalesce((SELECT sum(total) FROM fct_transaction f
    WHERE f.subscription_id = m.subscription_id), 0) AS DECIMAL(38,2)) AS overcount
FROM multi m"""

SPENDING_PER_USER_CURRENCY_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT customer_id, currency, CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS spending, count(*) AS transactions
FROM fct_transaction WHERE customer_id IS NOT NULL GROUP BY 1, 2"""

APPROX_MONTHLY_ACTIVE_CUSTOMERS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT date_trunc('month', date_utc) AS month, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers,
  count(*) AS transactions
FROM fct_transaction WHERE date_utc IS NOT NULL GROUP BY 1"""

MONTHLY_REFUNDS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT date_trunc('month', date_utc) AS month, currency,
  count(*) FILTER (WHERE total < 0) AS refund_rows, count(*) FILTER (WHERE total = 0) AS void_rows,
  CAST(coalesce(sum(total) FILTER (WHERE total < 0), 0) AS DECIMAL(28,2)) AS refund_amount,
  CAST(coalesce(sum(total) FILTER (WHERE total > 0), 0) AS DECIMAL(28,2)) AS gross_sales,
  CASE WHEN coalesce(sum(total) FILTER (WHERE total > 0), 0) <> 0
    THEN -CAST(coalesce(sum(total) FILTER (WHERE total < 0), 0) AS DOUBLE)
         / CAST(sum(total) FILTER (WHERE total > 0) AS DOUBLE) END AS refund_share
FROM fct_transaction WHERE date_utc IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION_SQL = STAR_SCHEMA_CTES_SQL + """
, active AS (
  SELECT DISTINCT customer_id, date_trunc('month', date_utc)::TIMESTAMP AS month
  FROM fct_transaction WHERE customer_id IS NOT NULL AND date_utc IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS n FROM first GROUP BY 1),
hit AS (SELECT cohort_month, month, count(*) AS n FROM active JOIN first USING (customer_id) GROUP BY 1, 2)
SELECT s.cohort_month, m.month, date_diff('month', s.cohort_month, m.month), s.n, coalesce(h.n, 0), coalesce(h.n, 0) / s.n
FROM size s JOIN (SELECT DISTINCT month FROM active) m ON m.month >= s.cohort_month
LEFT JOIN hit h ON h.cohort_month = s.cohort_month AND h.month = m.month
"""

REVENUE_BY_PLAN_SQL = STAR_SCHEMA_CTES_SQL + """
, billed AS (
  SELECT transaction_id, arg_max(plan, (extracted_at, plan)) AS plan FROM txn_plan_extract
  WHERE plan IS NOT NULL AND plan NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') GROUP BY 1)
SELECT plan, sum(total), count(*) FROM fct_transaction LEFT JOIN billed USING (transaction_id) GROUP BY 1
"""

MONTHLY_REVENUE_BRIDGE_SQL = STAR_SCHEMA_CTES_SQL + """
, spent AS (
  SELECT customer_id, date_trunc('month', date_utc)::TIMESTAMP AS month, coalesce(sum(total), 0) AS spent
  FROM fct_transaction WHERE customer_id IS NOT NULL AND date_utc IS NOT NULL GROUP BY 1, 2),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM spent)),
since AS (SELECT customer_id, min(month) AS since FROM spent GROUP BY 1),
moves AS (
  SELECT s.month, s.spent AS now, p.spent AS earlier, since = s.month AS is_new
  FROM spent s JOIN months m USING (month) JOIN since USING (customer_id)
  LEFT JOIN spent p ON p.customer_id = s.customer_id AND p.month = m.before
  UNION ALL
  SELECT m.month, NULL, p.spent, false FROM spent p JOIN months m ON m.before = p.month
  WHERE NOT EXISTS (SELECT 1 FROM spent s WHERE s.customer_id = p.customer_id AND s.month = m.month))
SELECT month, coalesce(sum(now), 0), coalesce(sum(earlier), 0), coalesce(sum(now) FILTER (is_new), 0),
  coalesce(sum(now) FILTER (NOT is_new AND earlier IS NULL), 0),
  coalesce(sum(now - earlier) FILTER (now > earlier), 0), coalesce(sum(now - earlier) FILTER (now < earlier), 0),
  coalesce(-sum(earlier) FILTER (now IS NULL), 0)
FROM moves GROUP BY 1
"""

SALES_REPORTING_TABLE_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT f.transaction_id, f.customer_id, f.subscription_id, f.date_utc, f.total, f.currency,
  date_trunc('month', f.date_utc)::TIMESTAMP, u.customer_id IS NOT NULL, u.customer_name, u.customer_email,
  c.subscription_id IS NOT NULL, coalesce(c.products, []), coalesce(c.plans, [])
FROM fct_transaction f LEFT JOIN dim_user u ON u.customer_id = f.customer_id
LEFT JOIN (
  SELECT subscription_id, list_sort(list(DISTINCT product) FILTER (product IS NOT NULL)) AS products,
    list_sort(list(DISTINCT plan) FILTER (plan IS NOT NULL)) AS plans
  FROM dim_product GROUP BY 1) c ON c.subscription_id = f.subscription_id
"""
