"""Streaming transaction loads over a landing folder of extract files.

Delivered files (Parquet with the raw transaction extract schema) land in a
folder; each job reads them as a stream with the schema declared, types and
quarantines rows exactly as the batch fact build does, and keeps its output
current. Every job has its own checkpoint folder: a stopped job restarts from
its saved offsets and state, and its results are exactly-once. Spark's file sink
commits each batch through its log; ``foreachBatch`` sinks write each batch to a
fresh ``batch_id=<n>/attempt=<id>`` folder and readers use one complete attempt per
batch (a batch replayed after a crash writes the same rows again), so nothing is ever
overwritten or deleted. Unreadable rows are written with their reason: by
:func:`fact_ingest` where it is told, by the other jobs to ``<target>_quarantine``.

Jobs run with an ``availableNow`` trigger by default: they process everything
that has landed, in batches of at most ``max_files_per_trigger`` files, and stop.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import month_start
from ledgerloom.plans.incremental import latest_versions
from ledgerloom.plans.star import FACT_COLUMNS, RAW_TXN_COLUMNS, SPENDING_TYPE, classify_transactions
from ledgerloom.plans.warehouse import committed_folders, new_version_id
from ledgerloom.sources.extracts import TXN_EXTRACT_SCHEMA


def transaction_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw transaction rows from files arriving in ``landing``."""
    reader = spark.readStream.schema(TXN_EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _typed(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    c = classify_transactions(raw).where(F.col("reason").isNull())
    return c.select(*[F.col(f"t_{n}").alias(n) for n in FACT_COLUMNS], *keep)


def _run(writer, path: str | None = None) -> None:
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _quarantine(raw: DataFrame, path: str, checkpoint: str) -> None:
    c = classify_transactions(raw)
    bad = c.where(F.col("reason").isNotNull()).select(*RAW_TXN_COLUMNS, "reason")
    _run(bad.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint), path)


def fact_ingest(
    spark: SparkSession,
    landing: str,
    fact_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the distinct typed rows of all landed files to the fact at ``fact_path``.

    Duplicates are removed across the whole stream however late a copy arrives
    (the state store keeps every distinct record seen). Unreadable rows go to
    ``quarantine_path`` with their reason. Returns the fact as read back.
    """
    raw = transaction_stream(spark, landing, max_files_per_trigger)
    facts = _typed(raw).dropDuplicates(list(FACT_COLUMNS))
    _quarantine(raw, quarantine_path, os.path.join(checkpoint, "quarantine"))
    _run(facts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(checkpoint, "fact")), fact_path)
    return spark.read.parquet(fact_path)


def _batch_writer(target: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(target, f"batch_id={batch_id}", f"attempt={new_version_id()}")
        prepare(batch).write.mode("errorifexists").parquet(path)
    return write


def _written_batches(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the first complete attempt of every batch (replays repeat the same rows)."""
    attempts: dict[str, str] = {}
    for path in committed_folders(spark, target, "batch_id=*/attempt=*"):
        attempts.setdefault(os.path.dirname(path), path)
    return spark.read.option("basePath", target).parquet(*attempts.values())


def fact_upsert(
    spark: SparkSession,
    landings: list[str],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the fact upserted by latest delivery while files land in ``landings``.

    Each batch writes the latest version of its transactions under ``target`` by batch
    id, in the same ordering as the batch merge; the current table is the latest version
    over all batches. So the stream needs no state, however many transactions it has seen.
    """
    raw = reduce(DataFrame.unionByName, (transaction_stream(spark, path, max_files_per_trigger) for path in landings))
    _quarantine(raw, f"{target}_quarantine", f"{checkpoint}_quarantine")
    facts = _typed(raw, keep=("extracted_at",))
    _run(facts.writeStream.foreachBatch(_batch_writer(target, latest_versions))
         .option("checkpointLocation", checkpoint))
    return latest_versions(_written_batches(spark, target).drop("batch_id", "attempt"))


def running_monthly_revenue(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly revenue and row count over the deduplicated stream, late rows included.

    The result (one row per month, small) is rewritten whole after every batch.
    """
    raw = transaction_stream(spark, landing, max_files_per_trigger)
    _quarantine(raw, f"{target}_quarantine", f"{checkpoint}_quarantine")
    facts = _typed(raw).dropDuplicates(list(FACT_COLUMNS))
    monthly = (
        facts.where(F.col("date_utc").isNotNull())
        .groupBy(month_start("date_utc").alias("month"))
        .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )

    _run(monthly.writeStream.outputMode("complete").foreachBatch(_batch_writer(target))
         .option("checkpointLocation", checkpoint))
    # Complete mode: the newest batch holds the whole result.
    snapshots = _written_batches(spark, target)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(newest, "batch_id", "left_semi").drop("batch_id", "attempt")


def running_spending_per_user(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lifetime spending per customer over the deduplicated stream.

    Each batch writes only the customers it changed; the current table keeps each
    customer's row from the latest batch.
    """
    raw = transaction_stream(spark, landing, max_files_per_trigger)
    _quarantine(raw, f"{target}_quarantine", f"{checkpoint}_quarantine")
    facts = _typed(raw).dropDuplicates(list(FACT_COLUMNS))
    spend = (
        facts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("total"), F.lit(0).cast(SPENDING_TYPE)).alias("total_spending"))
    )
    _run(spend.writeStream.outputMode("update").foreachBatch(_batch_writer(target))
         .option("checkpointLocation", checkpoint))
    updates = _written_batches(spark, target)
    return updates.groupBy("customer_id").agg(
        F.max_by("total_spending", "batch_id").alias("total_spending")
    )


def watermarked_monthly_revenue(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    delay: str = "45 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly revenue with an event-time watermark on the month.

    A month is closed, written once and its state dropped when the stream has seen
    a month at least ``delay`` later; rows for a closed month arriving afterwards
    are dropped. Rows dated after their delivery are left out. Duplicate rows are removed within the watermark.
    """
    raw = transaction_stream(spark, landing, max_files_per_trigger)
    _quarantine(raw, f"{target}_quarantine", f"{checkpoint}_quarantine")
    facts = _typed(raw, keep=("extracted_at",))
    # One mistyped year must not close the months before it.
    facts = facts.where("extracted_at is null or date_utc <= extracted_at").drop("extracted_at")
    monthly = (
        facts.where(F.col("date_utc").isNotNull())
        # Watermarks need a zoned timestamp; the month is read back as UTC.
        .withColumn("event_month", month_start("date_utc").cast("timestamp"))
        .withWatermark("event_month", delay)
        .dropDuplicates([*FACT_COLUMNS, "event_month"])
        .groupBy("event_month")
        .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
        .select(F.col("event_month").cast("timestamp_ntz").alias("month"), "revenue", "transactions")
    )
    _run(monthly.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint), target)
    return spark.read.parquet(target)
