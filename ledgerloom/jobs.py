"""Jobs over a folder of extracts: one function per question, each ``(spark, folder)``.

``folder`` holds the raw extracts as ``<name>.parquet`` (``txn_extract``,
``txn_late_extract``, ``user_extract``, ``product_extract``, ``raw_lines``).
Each job reads what it needs with declared schemas, builds the star tables it
needs from the raw text, and returns a DataFrame. Jobs that publish tables do so
before returning and return the published result.

Report jobs take ``as_of`` (default: now), the report time of the trailing windows.
Reports and audits of the star tables alone read the published tables if ``folder`` is
None.
"""

from __future__ import annotations

import functools
import hashlib
import logging
import os
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerloom.functions import null_if_token, with_parsed_timestamp
from ledgerloom.plans import audits, delimited, incremental, loads, merges, reports, star, typed_files
from ledgerloom.plans.warehouse import (
    JDBC_PRIMARY_KEYS,
    append_table,
    move_version,
    new_version_id,
    publish,
    read_table,
    replace_jdbc_table,
    replace_table,
    run_sql,
    tables_root,
)
from ledgerloom.session import state_path, work_dir
from ledgerloom.sources import (
    ExtractMissing,
    read_product_extract,
    read_extract_files,
    read_raw_lines,
    read_txn_extract,
    read_txn_late_extract,
    read_txn_plan_extract,
    read_user_extract,
)
from ledgerloom.sources.extracts import read_extract

log = logging.getLogger(__name__)

AsOf = str | datetime | None

#: Tables of :func:`load_typed_lines` that are written or published at the same time.
FILES_AT_ONCE = 8


# ---- star tables -----------------------------------------------------------------

def clean_fct(spark: SparkSession, folder: str | None) -> DataFrame:
    """The cleaned transaction fact built from the folder's raw extract (not published),
    or the published one without a folder."""
    if folder is None:
        return read_table(spark, "fct_transaction")
    return star.fct_transaction(read_txn_extract(spark, folder))


def clean_dim_product(spark: SparkSession, folder: str | None) -> DataFrame:
    """The product dimension built from the catalog extract (not published), or the
    published one without a folder."""
    if folder is None:
        return read_table(spark, "dim_product")
    return star.dim_product(read_product_extract(spark, folder))


def clean_dim_user(spark: SparkSession, folder: str | None, fct: DataFrame | None = None) -> DataFrame:
    """The customer dimension built from the extracts (not published), or the published
    one without a folder."""
    if folder is None:
        return read_table(spark, "dim_user")
    fct = clean_fct(spark, folder) if fct is None else fct
    return star.dim_user(read_user_extract(spark, folder), fct)


def fct_transaction(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build and publish the transaction fact; unreadable rows go to the
    ``quarantine_transactions`` table with their reason."""
    raw = read_txn_extract(spark, folder)
    replace_table(star.quarantined_transactions(raw), "quarantine_transactions", location)
    replace_table(star.fct_transaction(raw), "fct_transaction", location)
    return read_table(spark, "fct_transaction", location)


def dim_product(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build and publish the product dimension."""
    replace_table(clean_dim_product(spark, folder), "dim_product", location)
    return read_table(spark, "dim_product", location)


def dim_user(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build and publish the customer dimension."""
    replace_table(clean_dim_user(spark, folder), "dim_user", location)
    return read_table(spark, "dim_user", location)


def quarantine_bad_transactions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write unreadable raw transaction rows with their reason to ``quarantine_transactions``."""
    replace_table(star.quarantined_transactions(read_txn_extract(spark, folder)),
                  "quarantine_transactions", location)
    return read_table(spark, "quarantine_transactions", location)


def parse_mixed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null date text with its UTC instant and whether it is readable."""
    texts = read_txn_extract(spark, folder).select(F.col("date_utc").alias("date_text"))
    texts = texts.where(F.col("date_text").isNotNull()).distinct()
    parsed = with_parsed_timestamp(texts, "date_text", "date_utc")
    return parsed.select("date_text", "date_utc", F.col("date_utc").isNotNull().alias("readable"))


def dedup_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.dedup_user_rows(read_user_extract(spark, folder))


def latest_user_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return star.latest_user_attributes(read_user_extract(spark, folder))


def spending_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return star.spending_per_user(clean_fct(spark, folder))


def spending_per_user_currency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spending_per_user_currency(clean_fct(spark, folder))


def preview_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_users(clean_dim_user(spark, folder))


def first_row_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer from uncollapsed rows: lowest name (nulls last), then
    highest spending, then smallest line_no.

    An arg-min aggregate over a struct rather than a ranked window, so a customer
    with very many rows is reduced map-side instead of sorted in one task. Spending is
    the same on all rows of a customer: it is joined to the chosen row only.
    """
    users = star.dedup_user_rows(read_user_extract(spark, folder)).where(F.col("customer_id").isNotNull())
    best = F.min(
        F.struct(
            F.col("customer_name").isNull().alias("name_missing"),
            F.col("customer_name").alias("name"),
            F.col("line_no").alias("line_no"),
            F.col("customer_email").alias("email"),
        )
    )
    first = users.groupBy("customer_id").agg(best.alias("b"))
    return first.join(star.spending_per_user(clean_fct(spark, folder)), "customer_id", "left").select(
        "customer_id",
        F.col("b.name").alias("customer_name"),
        F.col("b.email").alias("customer_email"),
        F.coalesce("total_spending", F.lit(0).cast(star.SPENDING_TYPE)).alias("total_spending"),
    )


# ---- reports ---------------------------------------------------------------------

def monthly_revenue_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_all(clean_fct(spark, folder))


def monthly_revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_currency(clean_fct(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_active_customers(clean_fct(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_retention(clean_fct(spark, folder))


def revenue_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_plan(clean_fct(spark, folder), read_txn_plan_extract(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_monthly_active_customers(clean_fct(spark, folder))


def approx_transaction_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_transaction_quantiles(clean_fct(spark, folder))


def monthly_avg_transaction(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.monthly_avg_transaction(clean_fct(spark, folder), as_of)


def monthly_avg_per_user(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.monthly_avg_per_user(clean_fct(spark, folder), as_of)


def monthly_revenue_growth(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.monthly_revenue_growth(clean_fct(spark, folder), as_of)


def monthly_growth_labels(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reports.monthly_growth_labels(clean_fct(spark, folder), as_of)


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_users(clean_dim_user(spark, folder))


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_product(clean_fct(spark, folder), clean_dim_product(spark, folder))


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales_ranking(clean_fct(spark, folder), clean_dim_product(spark, folder))


def product_sales_no_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales_no_fanout(clean_fct(spark, folder), clean_dim_product(spark, folder))


def product_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_revenue_monthly(clean_fct(spark, folder), clean_dim_product(spark, folder))


def product_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_fanout_audit(clean_fct(spark, folder), clean_dim_product(spark, folder))


def monthly_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_refunds(clean_fct(spark, folder))


def monthly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_bridge(clean_fct(spark, folder))


def sales_reporting_table(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Publish every transaction once with its customer and catalog products, as ``sales_reporting``."""
    fct = clean_fct(spark, folder)
    wide = reports.sales_reporting_table(fct, clean_dim_user(spark, folder, fct), clean_dim_product(spark, folder))
    replace_table(wide, "sales_reporting", location)
    return read_table(spark, "sales_reporting", location)


# ---- audits ----------------------------------------------------------------------

def customer_audit(spark: SparkSession, folder: str) -> DataFrame:
    fct = clean_fct(spark, folder)
    return audits.customer_audit(fct, clean_dim_user(spark, folder, fct))


def subscription_audit(spark: SparkSession, folder: str) -> DataFrame:
    fct = clean_fct(spark, folder)
    return audits.subscription_audit(fct, clean_dim_user(spark, folder, fct), clean_dim_product(spark, folder))


def approx_audit_customers(spark: SparkSession, folder: str) -> DataFrame:
    fct = clean_fct(spark, folder)
    return audits.approx_audit_customers(fct, clean_dim_user(spark, folder, fct), clean_dim_product(spark, folder))


def transactions_without_user(spark: SparkSession, folder: str) -> DataFrame:
    fct = clean_fct(spark, folder)
    return audits.transactions_without_user(fct, clean_dim_user(spark, folder, fct))


def idle_users(spark: SparkSession, folder: str) -> DataFrame:
    fct = clean_fct(spark, folder)
    return audits.idle_users(fct, clean_dim_user(spark, folder, fct))


def unknown_subscription_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_subscription_transactions(clean_fct(spark, folder), clean_dim_product(spark, folder))


def future_dated_transactions(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return audits.future_dated_transactions(clean_fct(spark, folder), as_of)


def spending_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    fct = clean_fct(spark, folder)
    return audits.spending_reconciliation(fct, clean_dim_user(spark, folder, fct))


def currency_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.currency_spelling_audit(clean_fct(spark, folder))


def user_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.user_attribute_conflicts(read_user_extract(spark, folder))


def customer_email_clusters(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return audits.customer_email_clusters(read_user_extract(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    tables = {n: read_extract(spark, folder, n) for n in ("txn_extract", "user_extract", "product_extract")}
    return audits.column_null_profile(tables)


def late_arrivals(spark: SparkSession, folder: str, lag_days: int = 7) -> DataFrame:
    frames = [read_txn_extract(spark, folder), read_txn_late_extract(spark, folder)]
    return audits.late_arrivals(frames, lag_days)


def extract_file_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return audits.extract_file_accounting(read_txn_extract(spark, folder))


def dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dedup_counts(
        read_txn_extract(spark, folder), read_user_extract(spark, folder), read_product_extract(spark, folder)
    )


def _star_tables(spark: SparkSession, folder: str | None) -> dict[str, DataFrame]:
    fct = clean_fct(spark, folder)
    return {
        "dim_product": clean_dim_product(spark, folder),
        "fct_transaction": fct,
        "dim_user": clean_dim_user(spark, folder, fct),
    }


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.primary_key_violations(_star_tables(spark, folder))


def data_quality_report(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Check the star tables and add the results, with the time of the run, to the table
    ``data_quality_history``. Returns this run's results."""
    run = new_version_id()
    results = audits.data_quality_report(_star_tables(spark, folder))
    stamped = results.withColumn("run", F.lit(run)).withColumn("checked_at", F.current_timestamp())
    append_table(stamped.coalesce(1), "data_quality_history", location)
    history = spark.table("data_quality_history")
    return history.where(F.col("run") == run).select(*results.columns)


# ---- ingest ----------------------------------------------------------------------

_EXTRACT_TABLES = (("products", "product_extract"), ("transactions", "txn_extract"), ("users", "user_extract"))


def ingest_extracts(
    spark: SparkSession, folder: str, required: bool = False, location: str | None = None
) -> DataFrame:
    """Type, quarantine, deduplicate and collapse the three extracts and report
    rows read, quarantined and kept per extract.

    The cleaned rows are written to ``clean_transactions``, ``clean_users`` and
    ``clean_products``, unreadable transaction rows to ``quarantine_transactions``.

    A missing extract is logged by path and gives no row (or raises when
    ``required``); the others are still ingested.
    """
    parts = []
    for label, name in _EXTRACT_TABLES:
        try:
            raw = read_extract(spark, folder, name)
        except ExtractMissing as exc:
            if required:
                raise
            log.warning("%s", exc)
            continue
        # Each extract is reduced once to its distinct output rows with their
        # multiplicity; read, quarantined and kept counts follow in one aggregate.
        if label == "transactions":
            replace_table(star.quarantined_transactions(raw), "quarantine_transactions", location)
            replace_table(star.fct_transaction(raw), "clean_transactions", location)
            c = star.classify_transactions(raw)
            per_row = c.groupBy(
                F.col("reason").isNotNull().alias("q"), *[f"t_{n}" for n in star.FACT_COLUMNS]
            ).agg(F.count(F.lit(1)).alias("n"))
            kept = ~F.col("q")
        elif label == "products":
            replace_table(star.dim_product(raw), "clean_products", location)
            per_row = raw.select(*[null_if_token(c).alias(c) for c in star.PRODUCT_COLUMNS]).groupBy(
                *star.PRODUCT_COLUMNS
            ).agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("q"))
            kept = F.lit(True)
        else:
            replace_table(star.latest_user_attributes(raw), "clean_users", location)
            per_row = raw.select(null_if_token("customer_id").alias("c")).groupBy("c").agg(
                F.count(F.lit(1)).alias("n"), F.lit(False).alias("q")
            )
            kept = F.col("c").isNotNull()
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("rows_read"),
                F.coalesce(F.sum(F.when(F.col("q"), F.col("n"))), F.lit(0).cast("bigint")).alias("rows_quarantined"),
                F.count_if(kept).alias("rows_out"),
            ).select(F.lit(label).alias("table_name"), "rows_read", "rows_quarantined", "rows_out")
        )
    if not parts:
        raise ExtractMissing(f"no extract found under {folder}")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---- delimited files -------------------------------------------------------------

def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.normalize_headers(read_raw_lines(spark, folder))


def extract_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.extract_schema_check(read_raw_lines(spark, folder))


def parse_delimited_extracts(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Named field values of every accepted line; rejected lines go to
    ``rejected_extract_lines`` with their reason."""
    raw = read_raw_lines(spark, folder)
    replace_table(delimited.malformed_extract_lines(raw), "rejected_extract_lines", location)
    return delimited.parse_delimited_extracts(raw)


def malformed_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.malformed_extract_lines(read_raw_lines(spark, folder))


def ingest_raw_extract_files(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load delivered delimited files end to end and report counts per file kind.

    Headers are checked first and rejected files are held back whole. Rejected
    lines go to ``rejected_extract_lines``, unreadable transaction rows to
    ``quarantine_file_transactions``; the cleaned rows are written to
    ``file_transactions``, ``file_users`` and ``file_products``.
    """
    return load_extract_lines(spark, read_raw_lines(spark, folder), location)


def ingest_delimited_files(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """:func:`ingest_raw_extract_files` over delimited files on disk (file, folder or
    glob); each file's name tells its kind (``transactions_…``, ``users_…``,
    ``products_…``)."""
    return load_extract_lines(spark, read_extract_files(spark, path), location)


def load_extract_lines(spark: SparkSession, raw: DataFrame, location: str | None = None) -> DataFrame:
    """Check headers, decode, type, quarantine and deduplicate numbered extract lines
    (``extract_file, line_no, line``), write the cleaned tables and report counts."""
    work_dir(spark)
    checks = delimited.extract_schema_check(raw).checkpoint()
    accepted = checks.where("accepted").select("extract_file", "kind")
    lines = delimited.decoded_lines(raw, accepted).checkpoint()
    replace_table(lines.where(F.col("reason").isNotNull()).select("extract_file", "line_no", "reason"),
                  "rejected_extract_lines", location)

    as_map = F.map_from_entries(F.arrays_zip("names", "fields"))
    good = lines.where(F.col("reason").isNull())

    def rows_of(kind):
        return good.where(F.col("kind") == kind).select(
            "extract_file", *[as_map[c].alias(c) for c in delimited.EXPECTED_COLUMNS[kind]]
        )

    txn = rows_of("transactions").withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    replace_table(star.quarantined_transactions(txn), "quarantine_file_transactions", location)
    replace_table(star.fct_transaction(txn), "file_transactions", location)
    users = rows_of("users").select(*[null_if_token(c).alias(c) for c in star.USER_COLUMNS]).distinct()
    replace_table(users, "file_users", location)
    replace_table(star.dim_product(rows_of("products")), "file_products", location)

    line_counts = lines.groupBy("kind").agg(
        F.count_distinct("extract_file").alias("files_with_lines"),
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_rejected"),
    )
    files = accepted.groupBy("kind").agg(F.count(F.lit(1)).alias("files_accepted"))
    quarantined = read_table(spark, "quarantine_file_transactions", location).agg(
        F.lit("transactions").alias("kind"), F.count(F.lit(1)).alias("rows_quarantined"))
    outs = None
    for kind, table in (("transactions", "file_transactions"), ("users", "file_users"), ("products", "file_products")):
        part = read_table(spark, table, location).agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows_out"))
        outs = part if outs is None else outs.unionByName(part)
    kinds = spark.createDataFrame([(k,) for k in delimited.EXPECTED_COLUMNS], "kind string")
    zero = F.lit(0).cast("bigint")
    return (
        kinds.join(files, "kind", "left")
        .join(line_counts, "kind", "left")
        .join(quarantined, "kind", "left")
        .join(outs, "kind", "left")
        .select(
            "kind",
            F.coalesce("files_accepted", zero).alias("files_accepted"),
            F.coalesce("lines_read", zero).alias("lines_read"),
            F.coalesce("lines_rejected", zero).alias("lines_rejected"),
            F.coalesce("rows_quarantined", zero).alias("rows_quarantined"),
            F.coalesce("rows_out", zero).alias("rows_out"),
        )
    )


def load_any_delimited_file(
    spark: SparkSession, folder: str, delimiter: str = "\t", location: str | None = None
) -> DataFrame:
    """:func:`load_typed_lines` over the delivered lines of ``folder``."""
    return load_typed_lines(spark, read_raw_lines(spark, folder), delimiter, location)


def load_typed_files(spark: SparkSession, path: str, delimiter: str = "\t", location: str | None = None) -> DataFrame:
    """:func:`load_typed_lines` over delimited files on disk (file, folder or glob)."""
    return load_typed_lines(spark, read_extract_files(spark, path), delimiter, location)


def load_typed_lines(spark: SparkSession, lines: DataFrame, delimiter: str = "\t", location: str | None = None) -> DataFrame:
    """Load delimited files with any columns, each as a table with the types of its values.

    The file ``Some-name.csv`` becomes the table ``file_some_name_csv``. Rejected records go to
    ``rejected_file_records`` with their reason, as does the header (line 1) of a rejected file.
    Returns one row per loaded file and column: its type, the file's rows and the filled values.
    """
    root = location or tables_root(spark)
    folder = os.path.join(root, "typed_files", new_version_id())

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    decoded = kept(typed_files.decoded_records(typed_files.records(lines, delimiter), delimiter), "_records")
    rejected = decoded.where(F.col("reason").isNotNull()).select("extract_file", "line_no", "reason")
    replace_table(rejected, "rejected_file_records", location)
    columns = kept(typed_files.column_types(decoded), "_columns")

    # What comes to the driver is a row per file. Files with the same columns are written together.
    layout = F.array_sort(F.collect_list(F.struct("position", "column_name", "column_type")))
    files = columns.groupBy("extract_file").agg(layout.alias("layout"), F.max("rows").alias("rows")).orderBy("extract_file").collect()
    alike: dict[tuple, list[int]] = {}
    for i, file in enumerate(files):
        alike.setdefault(tuple((c["column_name"], c["column_type"]) for c in file["layout"]), []).append(i)
    names: dict[str, int] = {}
    for i in (i for members in alike.values() for i in members):
        name = "file_" + re.sub(r"\W", "_", files[i]["extract_file"].lower(), flags=re.ASCII)
        names[name if name not in names else f"{name}_{i}"] = i
    name_of = {i: name for name, i in names.items()}

    # Records are first dealt out by columns, so that each write reads its own files only.
    numbers = [(files[i]["extract_file"], i, n) for n, members in enumerate(alike.values()) for i in members]
    numbered = spark.createDataFrame(numbers, "extract_file string, file_number int, layout int")
    good = decoded.where((F.col("line_no") > 1) & F.col("reason").isNull()).join(F.broadcast(numbered), "extract_file")
    dealt = os.path.join(folder, "_layouts")
    good.select("layout", "file_number", "fields").hint("rebalance", "layout").write.partitionBy("layout").parquet(dealt)

    def load(n: int, kinds: tuple, members: list[int]) -> list[tuple[int, str, StructType]]:
        """Write the files with the columns ``kinds``; returns each one's number, folder and schema."""
        record = "file_number int, fields array<string>"
        filled = any(files[i]["rows"] for i in members)
        rows = spark.read.schema(record).parquet(os.path.join(dealt, f"layout={n}")) if filled else spark.createDataFrame([], record)
        part = rows.select("file_number", *typed_files.typed_columns(list(kinds)))
        path = os.path.join(folder, f"columns_{n}")
        # Few tasks write each file's rows, however many files there are.
        part.hint("rebalance", "file_number").write.partitionBy("file_number").parquet(path)
        own = {i: os.path.join(path, f"file_number={i}") for i in members}
        for i in members:
            if not files[i]["rows"]:
                part.drop("file_number").limit(0).write.parquet(own[i])
        schema = StructType([StructField(c.name, c.dataType) for c in part.drop("file_number").schema])
        return [(i, own[i], schema) for i in members]

    def at_once(pool: ThreadPoolExecutor, step: Callable, *items: Iterable) -> list:
        # Each call gets its own copy of the thread's properties, such as the job group.
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step), *item) for item in zip(*items, strict=True)]]

    # Many files are small: several at a time keep the cluster busy.
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        written = at_once(pool, load, range(len(alike)), alike.keys(), alike.values())
        tables = [table for part in written for table in part]
        at_once(pool, lambda t: publish(spark, name_of[t[0]], t[1], location, t[2]), tables)
    return columns


# ---- publishing ------------------------------------------------------------------

def build_star_schema(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Read the three extracts, build the star tables, check every primary key and,
    only if all hold, replace the three tables and the quarantine table.

    Each table is written once, to a staging folder that no reader looks into; the key
    checks run there, and only when all pass are the tables moved into place. Otherwise
    nothing changes, and the staged tables stay for a look at the violations.
    Returns one row per table: ``table_name``, ``rows_written`` (0 when nothing was
    published) and ``key_violations`` (distinct violating key values).
    """
    root = location or tables_root(spark)
    stage = os.path.join(root, "_staged", new_version_id())
    raw = read_txn_extract(spark, folder)

    def staged(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(os.path.join(stage, name))
        return spark.read.parquet(os.path.join(stage, name))

    fct = staged("fct_transaction", star.fct_transaction(raw))
    tables = {
        "dim_product": staged("dim_product", star.dim_product(read_product_extract(spark, folder))),
        "fct_transaction": fct,
        "dim_user": staged("dim_user", star.dim_user(read_user_extract(spark, folder), fct)),
    }
    violations = {
        r["table_name"]: r["n"]
        for r in audits.primary_key_violations(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    order = tuple(tables)
    written = dict.fromkeys(order, 0)
    if not any(violations.values()):
        staged("quarantine_transactions", star.quarantined_transactions(raw))
        written = {name: df.count() for name, df in tables.items()}
        for name in ("quarantine_transactions", *order):
            publish(spark, name, move_version(spark, os.path.join(stage, name), os.path.join(root, name)), location)
    rows = [(name, written[name], violations.get(name, 0)) for name in order]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, key_violations bigint")


def star_load_and_report(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Build and publish the star schema, then answer the main reports and audits from the
    published tables alone: ``report, item, measure, value``.

    Without rows if a primary key is violated; nothing is published then.
    """
    as_of = as_of or datetime.now(UTC).replace(tzinfo=None)
    built = build_star_schema(spark, folder)
    month = F.date_format("month", "yyyy-MM")
    answers = [
        reports.as_measures("top_users", top_users(spark, None), F.col("customer_id")),
        reports.as_measures("top_product", top_product(spark, None), F.col("product")),
        reports.as_measures("monthly_avg_transaction", monthly_avg_transaction(spark, None, as_of), month),
        reports.as_measures("monthly_revenue_growth", monthly_revenue_growth(spark, None, as_of), month),
        reports.as_measures("customer_audit", customer_audit(spark, None), F.lit(None)),
        reports.as_measures("subscription_audit", subscription_audit(spark, None), F.lit(None)),
    ] if not built.where("key_violations > 0").head(1) else [
        spark.createDataFrame([], "report string, item string, measure string, value double")
    ]
    return functools.reduce(DataFrame.unionByName, answers)


def sql_over_star(
    spark: SparkSession, folder: str, query: str | None = None, args: dict | None = None
) -> DataFrame:
    """Publish the star tables of ``folder`` and run ad-hoc Spark SQL over them.

    The default question is revenue and customers per product and currency. To ask more
    of tables that are already published, use :func:`query_published`.
    """
    fct = fct_transaction(spark, folder)
    dim_product(spark, folder)
    replace_table(clean_dim_user(spark, folder, fct), "dim_user")
    return query_published(spark, query or DEFAULT_STAR_QUESTION, args)


def query_published(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run ad-hoc Spark SQL over the published tables, with named parameters."""
    return run_sql(spark, query, args)


# Default question for sql_over_star: sales per product and currency with the
# number of known buying customers (each sale counted once per catalog plan).
DEFAULT_STAR_QUESTION = """
SELECT p.product, f.currency,
       SUM(f.total) AS total_sales,
       COUNT(*) AS transactions,
       COUNT(DISTINCT u.customer_id) AS known_customers
FROM fct_transaction f
JOIN dim_product p ON f.subscription_id = p.subscription_id
LEFT JOIN dim_user u ON f.customer_id = u.customer_id
GROUP BY p.product, f.currency
"""


def dashboard_refresh(
    spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None
) -> DataFrame:
    """Recompute the three dashboard reports with one ``as_of`` and replace a table
    for each (``report_monthly_avg_transaction``, ``report_top_product``,
    ``report_monthly_revenue_growth``). Returns each report's row count."""
    work_dir(spark)
    now = spark.range(1).select(reports.as_of_column(as_of).alias("t")).first()["t"] if as_of is None else as_of
    # One pass over the fact; the small summary is checkpointed and feeds all three.
    summary = reports.dashboard_summary(clean_fct(spark, folder), now).checkpoint()
    built = reports.dashboard_reports(summary, clean_dim_product(spark, folder))
    rows = []
    for name, df in built.items():
        replace_table(df, f"report_{name}", location)
        rows.append((name, read_table(spark, f"report_{name}", location).count()))
    return spark.createDataFrame(rows, "report_name string, rows bigint")


def publish_star_external_db(
    spark: SparkSession, folder: str, url: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Build the star tables, check keys, and replace them in a JDBC database with
    their primary keys. ``url`` defaults to an in-process Derby memory database
    (no server) when not given. Returns ``table_name`` and ``rows_written``."""
    url = url or "jdbc:derby:memory:ledgerloom_star;create=true"
    fct = clean_fct(spark, folder)
    tables = {
        "dim_product": clean_dim_product(spark, folder),
        "fct_transaction": fct,
        "dim_user": clean_dim_user(spark, folder, fct),
    }
    bad = audits.primary_key_violations(tables).limit(1).count()
    if bad:
        raise ValueError("primary key violations; nothing published")
    rows = []
    for name, df in tables.items():
        keys = JDBC_PRIMARY_KEYS[name]
        # Key columns need a comparable type (some databases map text to CLOB).
        key_types = ", ".join(f"{k} VARCHAR(255)" for k in keys)
        replace_jdbc_table(df, url, name, properties, keys, key_types)
        back = spark.read.jdbc(url, name, properties=dict(properties or {}))
        rows.append((name, back.count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


# ---- incremental loads -----------------------------------------------------------

def _state_for(spark: SparkSession, job: str, folder: str) -> str:
    """Per-job, per-source state folder under the shared work folder.

    ``folder`` counts as written, so that a restart from elsewhere finds the same state.
    """
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return state_path(spark, job, digest)


def incremental_fact_merge(
    spark: SparkSession, folder: str, location: str | None = None, state: str | None = None
) -> DataFrame:
    """Merge new files of the main and the late extract into the published fact.

    Per transaction the version delivered last wins, so reruns and any order of files
    give the same table. Only the buckets of the fact that the files' transactions fall
    into are written again (:mod:`ledgerloom.plans.merges`). ``fct_transaction`` is then the
    merged rows, ``quarantine_merged_transactions`` the unreadable ones of both extracts.
    Returns the merged rows with their delivery time, one per transaction_id.
    """
    return merge_deliveries(spark, folder, location, state).rows()


def merge_deliveries(
    spark: SparkSession, folder: str, location: str | None = None, state: str | None = None
) -> merges.MergedFact:
    """The work of :func:`incremental_fact_merge`; returns the merged fact with its spending."""
    work_dir(spark)
    fact = merges.MergedFact(spark, state or _state_for(spark, "merged_fact", folder))
    fact.merge({"main": read_txn_extract(spark, folder), "late": read_txn_late_extract(spark, folder)})
    fact.publish("fct_transaction", "quarantine_merged_transactions", location)
    return fact


def merged_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    versions = incremental.typed_versions([read_txn_extract(spark, folder), read_txn_late_extract(spark, folder)])
    return incremental.merged_monthly_revenue(incremental.latest_versions(versions), clean_fct(spark, folder))


def incremental_file_load(
    spark: SparkSession, folder: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Load the transaction files not yet in the ledger, in name order, and return
    the ledger: ``extract_file, rows_read, rows_quarantined, rows_added``."""
    work_dir(spark)
    state = state or _state_for(spark, "file_load", folder)
    return loads.load_transaction_files(spark, read_txn_extract(spark, folder), state, files_per_batch)


def incremental_user_merge(
    spark: SparkSession, folder: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Apply customer files not yet applied and return the customer table."""
    work_dir(spark)
    state = state or _state_for(spark, "user_merge", folder)
    return loads.merge_user_files(spark, read_user_extract(spark, folder), state, files_per_batch)


def user_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.user_change_history(read_user_extract(spark, folder))


def incremental_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the published star schema up to date from files not loaded before.

    Transactions and customers are merged as in :func:`incremental_fact_merge` and
    :func:`incremental_user_merge`, whose state it shares. Spending follows the merged
    transactions, so a corrected one counts only as last delivered; it is kept up by what
    each delivery changes, not summed again. Returns ``dim_user``.
    """
    fact = merge_deliveries(spark, folder)
    dim_product(spark, folder)
    users = incremental_user_merge(spark, folder)
    replace_table(star.with_spending(users, fact.spending()), "dim_user")
    return read_table(spark, "dim_user")
