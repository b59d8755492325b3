import os
import tempfile
from datetime import datetime

import pytest

from ledgerloom.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="ledgerloom-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session(
        "ledgerloom-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


# Golden fixture: small hand-made extracts whose answers were worked out by hand.
# All names, e-mails and ids are made up for the test.
GOLDEN_TXN = [
    ("t01", "c1", "s1", "04/15/24 11:59", "50", "usd"),
    ("t02", "c1", "s1", "04/15/24 12:00", "100", "usd"),
    ("t03", "c2", "s2", "05/02/24 08:00", "200", "usd"),
    ("t03", "c2", "s2", "2024-05-02 08:00:00", "200.00", "usd"),
    ("t04", "c2", "", "25/06/24 09:30", "201", "eur"),
    ("t05", "c3", "s9", "7/1/2024 0:00", "100.50", "usd"),
    ("t06", "c3", "", "2024-09-10", "40", "usd"),
    ("t07", "c3", "s9", "2024-09-11", "10", "eur"),
    ("t08", "c9", "s9", "2024-09-12", "151", "usd"),
    ("t09", "", "s1", "2024-10-01", "30", "usd"),
    ("t10", "c4", "s1", "2024-10-02", "", "usd"),
    ("t11", "c5", "", "2024-10-03", "-10", "gbp"),
]
GOLDEN_USERS = [
    ("c1", "Ann", "ann@example.com"),
    ("c1", "Anne", ""),
    ("c1", "Ann", "ann@example.com"),
    ("c2", "Bo", "bo@example.com"),
    ("c2", "Bo", "bo2@example.com"),
    ("c3", "Cy", "NA"),
    ("c4", "Di", "di@example.com"),
    ("c5", "Ed", "ed@example.com"),
    ("c6", "Flo", "flo@example.com"),
    ("", "Ghost", "ghost@example.com"),
]
GOLDEN_PRODUCTS = [
    ("s1", "monthly", "Basic"),
    ("s2", "monthly", "Pro"),
    ("s2", "annual", "Pro"),
    ("s3", "monthly", "Team"),
]
GOLDEN_AS_OF = "2024-10-15 12:00:00"


def write_extracts(spark, folder, txn, users, products, late=()):
    """Write raw rows as the extract tables under ``folder``."""
    from ledgerloom.sources import (
        PRODUCT_EXTRACT_SCHEMA,
        TXN_EXTRACT_SCHEMA,
        USER_EXTRACT_SCHEMA,
    )

    def txn_rows(rows, prefix):
        out = []
        for i, r in enumerate(rows):
            r = tuple(r)
            if len(r) == 6:
                r = r + (f"{prefix}_2024{(i % 9) + 1:02d}01.tsv", datetime(2024, (i % 9) + 1, 2, 3, 0, 0))
            out.append(r)
        return out

    spark.createDataFrame(txn_rows(txn, "transactions"), TXN_EXTRACT_SCHEMA).coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(folder, "txn_extract.parquet"))
    spark.createDataFrame(txn_rows(late, "late_transactions"), TXN_EXTRACT_SCHEMA).coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(folder, "txn_late_extract.parquet"))
    urows = [
        tuple(u) + (f"users_2024{(i // 4) + 1:02d}01.tsv", i + 1) if len(u) == 3 else tuple(u)
        for i, u in enumerate(users)
    ]
    spark.createDataFrame(urows, USER_EXTRACT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "user_extract.parquet"))
    spark.createDataFrame(list(products), PRODUCT_EXTRACT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "product_extract.parquet"))


@pytest.fixture(scope="session")
def golden(spark, scratch):
    folder = os.path.join(scratch, "golden")
    write_extracts(spark, folder, GOLDEN_TXN, GOLDEN_USERS, GOLDEN_PRODUCTS)
    return folder
