"""File-by-file loads with a ledger, safe to rerun and to restart.

State lives under a folder the caller names (normally under the cluster's shared
checkpoint folder). Each load batch writes its rows to fresh sub-folders
``<table>/batch=<id>`` and records its files in the ledger last. Readers take only the
batches whose ledger entry was written completely, so a batch is visible exactly once
or not at all. Nothing is ever overwritten or deleted, and a rerun skips every file the
ledger already holds. Batch ids rise with time: files count in the order in which they
were loaded, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.star import FACT_COLUMNS, USER_COLUMNS, classify_transactions, quarantined_transactions, user_rows
from ledgerloom.plans.warehouse import committed_folders, new_version_id
from ledgerloom.sources.extracts import TXN_EXTRACT_SCHEMA

LEDGER_SCHEMA = "extract_file string, rows_read bigint, rows_quarantined bigint, rows_added bigint"

#: A partitioned batch without rows has no file that tells its columns.
SCHEMAS = {
    "fact": "transaction_id string, customer_id string, subscription_id string, date_utc timestamp_ntz, "
            "total decimal(18,2), currency string, batch string, event_month int",
}


def _batches(spark: SparkSession, state: str) -> list[str]:
    """Ids of the batches the ledger holds completely, oldest first."""
    return [os.path.basename(p) for p in committed_folders(spark, os.path.join(state, "ledger"), "batch=*")]


def _committed(spark: SparkSession, state: str, name: str) -> DataFrame | None:
    """Rows of table ``name`` with their ``batch``, from committed batches only."""
    batches = _batches(spark, state)
    if not batches:
        return None
    table = os.path.join(state, name)
    reader = spark.read.option("basePath", table)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(*(os.path.join(table, b) for b in batches))


def read_ledger(spark: SparkSession, state: str) -> DataFrame:
    """One row per loaded file."""
    ledger = _committed(spark, state, "ledger")
    return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger.drop("batch")


def _pending_files(spark: SparkSession, raw: DataFrame, state: str, files_per_batch: int | None) -> list[DataFrame]:
    """The rows of files not loaded yet, in batches of whole files by name."""
    done = read_ledger(spark, state).select("extract_file")
    pending = raw.select("extract_file").distinct().join(done, "extract_file", "left_anti")
    names = sorted(r["extract_file"] for r in pending.collect())
    size = files_per_batch or max(1, len(names))
    batches = [names[i:i + size] for i in range(0, len(names), size)]
    return [
        raw.join(F.broadcast(spark.createDataFrame([(n,) for n in batch], "extract_file string")), "extract_file", "left_semi")
        for batch in batches
    ]


def _write(df: DataFrame, state: str, name: str, batch: str, *partitions: str) -> None:
    df.write.mode("errorifexists").partitionBy(*partitions).parquet(os.path.join(state, name, f"batch={batch}"))


def _event_month() -> Column:
    """Month of ``date_utc`` as a number such as 202406; 0 without a date."""
    return F.coalesce(F.year("date_utc") * 100 + F.month("date_utc"), F.lit(0)).alias("event_month")


def load_transaction_files(
    spark: SparkSession, raw: DataFrame, state: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each pending transaction file's new typed tuples to the fact under
    ``state`` and record the file in the ledger; returns the whole ledger.

    ``rows_added`` counts the file's distinct typed tuples that no earlier file held.
    The fact is stored by event month, and a batch is compared only with its own months.
    Unreadable rows are kept with their reason (:func:`quarantined_rows`).
    """
    for rows in _pending_files(spark, raw, state, files_per_batch):
        batch = new_version_id()
        c = classify_transactions(rows)
        per_file = c.groupBy("extract_file").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
        )
        tuples = (
            c.where(F.col("reason").isNull())
            .select(*[F.col(f"t_{n}").alias(n) for n in FACT_COLUMNS], "extract_file")
            .groupBy(*FACT_COLUMNS)
            .agg(F.min("extract_file").alias("first_file"))
            .withColumn("event_month", _event_month())
        )
        existing = _committed(spark, state, "fact")
        if existing is not None:
            months = [r["event_month"] for r in tuples.select("event_month").distinct().collect()]
            existing = existing.where(F.col("event_month").isin(months))
            tuples = tuples.join(existing, [tuples[n].eqNullSafe(existing[n]) for n in FACT_COLUMNS], "left_anti")
        tuples = tuples.checkpoint()
        # Rebalancing keeps a month in few files and still splits a month that is large.
        _write(tuples.drop("first_file").hint("rebalance", "event_month"), state, "fact", batch, "event_month")
        _write(quarantined_transactions(rows), state, "quarantine", batch)
        added = tuples.groupBy(F.col("first_file").alias("extract_file")).agg(F.count(F.lit(1)).alias("rows_added"))
        ledger = per_file.join(added, "extract_file", "left").select(
            "extract_file",
            "rows_read",
            "rows_quarantined",
            F.coalesce("rows_added", F.lit(0).cast("bigint")).alias("rows_added"),
        )
        _write(ledger, state, "ledger", batch)
    return read_ledger(spark, state)


def _loaded(spark: SparkSession, state: str, name: str) -> DataFrame:
    df = _committed(spark, state, name)
    if df is None:
        raise FileNotFoundError(f"nothing loaded under {state}")
    return df


def loaded_fact(spark: SparkSession, state: str) -> DataFrame:
    """The fact table as loaded so far (committed batches only)."""
    return _loaded(spark, state, "fact").select(*FACT_COLUMNS)


def quarantined_rows(spark: SparkSession, state: str) -> DataFrame:
    """Raw transaction rows of all loaded files that could not be read, with the reason."""
    bad = _committed(spark, state, "quarantine")
    if bad is None:
        return spark.createDataFrame([], T.StructType([*TXN_EXTRACT_SCHEMA.fields, T.StructField("reason", T.StringType())]))
    return bad.drop("batch")


def merge_user_files(
    spark: SparkSession, raw_users: DataFrame, state: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply pending customer files to the customer table under ``state``; returns the
    current customer table, the same for any order of delivery.

    Rows count in file name, then ``line_no`` order. A row repeating an earlier
    (customer_id, name, e-mail) is ignored; otherwise its non-null name and e-mail
    replace the earlier ones. ``last_file`` names the file of the customer's last row
    that was not ignored. Every distinct row is kept with its first position, and only
    customers named in the new files are worked out again.
    """
    for rows in _pending_files(spark, raw_users, state, files_per_batch):
        batch = new_version_id()
        new = user_rows(rows).where(F.col("customer_id").isNotNull()).select(
            *USER_COLUMNS, F.struct("extract_file", "line_no").alias("new_pos"))
        both = new.withColumn("old_pos", F.lit(None).cast(new.schema["new_pos"].dataType))
        seen = _committed(spark, state, "seen")
        if seen is not None:
            old = seen.join(new.select("customer_id").distinct(), "customer_id", "left_semi")
            both = both.unionByName(old.select(*USER_COLUMNS, F.col("pos").alias("old_pos")), allowMissingColumns=True)
        firsts = both.groupBy(*USER_COLUMNS).agg(F.min("new_pos").alias("new_pos"), F.min("old_pos").alias("old_pos"))
        firsts = firsts.withColumn("pos", F.least("new_pos", "old_pos")).checkpoint()
        moved = F.col("old_pos").isNull() | (F.col("new_pos") < F.col("old_pos"))
        _write(firsts.where(moved).select(*USER_COLUMNS, "pos"), state, "seen", batch)
        name, email, pos = F.col("customer_name"), F.col("customer_email"), F.col("pos")
        customers = firsts.groupBy("customer_id").agg(
            F.max_by(name, F.when(name.isNotNull(), pos)).alias("customer_name"),
            F.max_by(email, F.when(email.isNotNull(), pos)).alias("customer_email"),
            F.max(pos).getField("extract_file").alias("last_file"),
        )
        _write(customers, state, "customers", batch)
        _write(rows.select("extract_file").distinct(), state, "ledger", batch)
    return current_customers(spark, state)


def current_customers(spark: SparkSession, state: str) -> DataFrame:
    """Each customer as the latest batch that names them left them."""
    columns = ("customer_name", "customer_email", "last_file")
    customers = _committed(spark, state, "customers")
    if customers is None:
        return spark.createDataFrame([], "customer_id string, customer_name string, customer_email string, last_file string")
    newest = customers.groupBy("customer_id").agg(
        F.max_by(F.struct(*columns), "batch").alias("c"))
    return newest.select("customer_id", *[F.col(f"c.{n}").alias(n) for n in columns])
