"""A transaction fact that deliveries are merged into, at a cost in proportion to them.

The fact is kept in buckets by a hash of the transaction, each in a folder of its own. A
delivery reads and writes only the buckets that its transactions fall into, and a small list
names the folder that holds each bucket now. What a delivery changes in a customer's spending
is kept as a signed amount, so that spending never needs the whole fact.

Every merge has fresh folders and names its files in a ledger last. Readers go by the newest
complete ledger entry: a merge counts wholly or not at all, and files are taken once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.incremental import latest_versions
from ledgerloom.plans.star import FACT_COLUMNS, RAW_TXN_COLUMNS, SPENDING_TYPE, classify_transactions
from ledgerloom.plans.warehouse import committed_folders, new_version_id, publish_folders, replace_table

#: Buckets of a new fact: enough that a delivery leaves most alone, few enough to fill files.
BUCKETS = 256

MERGED_SCHEMA = (
    "transaction_id string, customer_id string, subscription_id string, date_utc timestamp_ntz, "
    "total decimal(18,2), currency string, extracted_at timestamp_ntz"
)
QUARANTINE_SCHEMA = ", ".join(f"{c} string" for c in RAW_TXN_COLUMNS[:-1]) + ", extracted_at timestamp_ntz, reason string"


class MergedFact:
    """The fact under ``state``, a folder for this alone."""

    def __init__(self, spark: SparkSession, state: str, buckets: int = BUCKETS):
        self.spark, self.state, self.buckets = spark, state, buckets

    def _merges(self) -> list[str]:
        """Ids of complete merges, oldest first."""
        return [os.path.basename(p) for p in committed_folders(self.spark, os.path.join(self.state, "ledger"), "merge=*")]

    def _read(self, name: str, schema: str, merges: list[str]) -> DataFrame:
        folders = [os.path.join(self.state, name, m) for m in merges]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _buckets(self) -> dict[int, str]:
        """Where each bucket that has rows is, below ``state``."""
        return {r["bucket"]: r["folder"] for r in self._read("buckets", "bucket int, folder string", self._merges()[-1:]).collect()}

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        paths = [os.path.join(self.state, f) for f in folders]
        return self.spark.read.schema(MERGED_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], MERGED_SCHEMA)

    def rows(self) -> DataFrame:
        """Every transaction as last delivered, with its delivery time."""
        return self._rows(self._buckets().values())

    def publish(self, fact: str, quarantine: str, location: str | None = None) -> None:
        """Make the fact's buckets and the unreadable rows of all merges the current tables of these names."""
        bad = [r["folder"] for r in self._read("quarantine", "folder string", self._merges()).collect()]
        for name, folders, columns, schema in (
            (fact, self._buckets().values(), FACT_COLUMNS, MERGED_SCHEMA), (quarantine, bad, (*RAW_TXN_COLUMNS, "reason"), QUARANTINE_SCHEMA),
        ):
            if folders:
                publish_folders(self.spark, name, [os.path.join(self.state, f) for f in folders], columns, location)
            else:
                replace_table(self.spark.createDataFrame([], schema).select(*columns), name, location)

    def spending(self) -> DataFrame:
        """``customer_id, total_spending`` from the changes that all merges made."""
        changes = self._read("spending", f"customer_id string, amount {SPENDING_TYPE}", self._merges())
        return changes.groupBy("customer_id").agg(F.sum("amount").cast(SPENDING_TYPE).alias("total_spending"))

    def merge(self, deliveries: dict[str, DataFrame]) -> None:
        """Merge the files of raw transaction tables that no earlier merge took.

        Files are told apart by the table's name in ``deliveries`` and their own. The version
        delivered last wins, whatever the order of merges.
        """
        raw = reduce(DataFrame.unionByName, (df.select(*RAW_TXN_COLUMNS).withColumn("source", F.lit(n)) for n, df in deliveries.items()))
        files = ["source", "extract_file"]
        done = self._read("ledger", "source string, extract_file string", self._merges())
        pending = raw.select(*files).distinct().join(done, files, "left_anti").collect()
        if not pending:
            return
        merge = f"merge={new_version_id()}"
        taken = self.spark.createDataFrame(pending, "source string, extract_file string")

        def write(df: DataFrame, name: str, *partitions: str) -> str:
            path = os.path.join(self.state, name, merge)
            df.write.partitionBy(*partitions).parquet(path)
            return path

        # Each row is parsed once; readable and unreadable ones are then told apart by folder.
        typed = classify_transactions(raw.join(F.broadcast(taken), files, "left_semi")).withColumn("readable", F.col("reason").isNull())
        # The raw text is needed of unreadable rows only.
        typed = typed.select(*(
            F.when(~F.col("readable"), F.col(c)).alias(c) if c in RAW_TXN_COLUMNS and c != "extracted_at" else c for c in typed.columns
        ))
        delivered = self.spark.read.schema(typed.schema).parquet(write(typed, "delivered", "readable"))
        readable = delivered.where("readable").select(*(F.col(f"t_{c}").alias(c) for c in FACT_COLUMNS), "extracted_at")
        bad = [(f"delivered/{merge}/readable=false",)] if delivered.where("not readable").head(1) else []
        write(self.spark.createDataFrame(bad, "folder string").coalesce(1), "quarantine")

        bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        touched = [r["bucket"] for r in readable.select(bucket).distinct().collect()]
        folders = self._buckets()
        before = self._rows([folders[b] for b in touched if b in folders])
        # Dealt out by bucket once, for the merge and for the files.
        versions = before.unionByName(readable).withColumn("bucket", bucket).repartition("bucket")
        write(latest_versions(versions, "bucket"), "fact", "bucket")
        after = self._rows(f"fact/{merge}/bucket={b}" for b in touched)
        amounts = after.select("customer_id", "total").unionByName(before.select("customer_id", (-F.col("total")).cast("decimal(18,2)").alias("total")))
        changes = amounts.where("customer_id is not null").groupBy("customer_id").agg(F.sum("total").cast(SPENDING_TYPE).alias("amount"))
        write(changes.where("amount <> 0"), "spending")

        folders |= {b: f"fact/{merge}/bucket={b}" for b in touched}
        write(self.spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1), "buckets")
        write(taken.coalesce(1), "ledger")
