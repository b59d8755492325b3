"""Declared-schema readers for the raw extract tables.

Every extract is read with its schema declared up front, never inferred, so a
changed upstream type fails at the scan instead of silently retyping a column.
Text columns stay text: typing happens in the cleaning plans, where unreadable
values can be quarantined with a reason.

An extract lives at ``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

TXN_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", _S),
        T.StructField("customer_id", _S),
        T.StructField("subscription_id", _S),
        T.StructField("date_utc", _S),
        T.StructField("total", _S),
        T.StructField("currency", _S),
        T.StructField("extract_file", _S),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

USER_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", _S),
        T.StructField("customer_name", _S),
        T.StructField("customer_email", _S),
        T.StructField("extract_file", _S),
        T.StructField("line_no", T.LongType()),
    ]
)

PRODUCT_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("subscription_id", _S),
        T.StructField("plan", _S),
        T.StructField("product", _S),
    ]
)

TXN_PLAN_EXTRACT_SCHEMA = "transaction_id string, plan string, extract_file string, extracted_at timestamp_ntz"

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("extract_file", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
    ]
)

_SCHEMAS = {
    "txn_extract": TXN_EXTRACT_SCHEMA,
    "txn_late_extract": TXN_EXTRACT_SCHEMA,
    "txn_plan_extract": TXN_PLAN_EXTRACT_SCHEMA,
    "user_extract": USER_EXTRACT_SCHEMA,
    "product_extract": PRODUCT_EXTRACT_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
}


class ExtractMissing(FileNotFoundError):
    """An extract's path does not exist; the message names the path."""


def extract_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read extract ``name`` under ``folder`` with its declared schema.

    Raises :class:`ExtractMissing` naming the path when it does not exist.
    """
    path = extract_path(folder, name)
    try:
        return spark.read.schema(_SCHEMAS[name]).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise ExtractMissing(f"extract not found: {path}") from exc
        raise


def read_txn_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "txn_extract")


def read_txn_late_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "txn_late_extract")


def read_txn_plan_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "txn_plan_extract")


def read_user_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "user_extract")


def read_product_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "product_extract")


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "raw_lines")
