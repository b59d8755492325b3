"""Readers for the raw extracts, delimited files and external databases."""

from ledgerloom.sources.delimited import read_extract_files
from ledgerloom.sources.extracts import (
    PRODUCT_EXTRACT_SCHEMA,
    RAW_LINES_SCHEMA,
    TXN_EXTRACT_SCHEMA,
    USER_EXTRACT_SCHEMA,
    ExtractMissing,
    read_extract,
    read_product_extract,
    read_raw_lines,
    read_txn_extract,
    read_txn_late_extract,
    read_txn_plan_extract,
    read_user_extract,
)

__all__ = [
    "PRODUCT_EXTRACT_SCHEMA",
    "RAW_LINES_SCHEMA",
    "TXN_EXTRACT_SCHEMA",
    "USER_EXTRACT_SCHEMA",
    "ExtractMissing",
    "read_extract",
    "read_extract_files",
    "read_product_extract",
    "read_raw_lines",
    "read_txn_extract",
    "read_txn_late_extract",
    "read_user_extract",
]
