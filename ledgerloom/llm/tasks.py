"""How texts reach Python functions on the executors."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def release_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps idle Python workers for later tasks, and each would go on holding the most
    it ever used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def release_driver(spark: SparkSession) -> None:
    """Let Spark's driver forget the plans of finished steps, for operators with very many.

    Spark then deletes their shuffle files as well.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    release_memory()


def map_texts(
    docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``docs.mapInArrow(function, schema)`` in batches of :data:`BATCH_ROWS` rows at most.

    Spark's usual 10,000 rows of long text fill several times that in an executor's memory.
    The session keeps the smaller batch size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= BATCH_ROWS:
        conf.set(_SETTING, str(BATCH_ROWS))
    return docs.mapInArrow(run, schema)
