"""Delimited extract files on disk as numbered lines.

``read_extract_files`` turns a file, folder or glob of delimited files into one row
per line, ``extract_file`` (the file name), ``line_no`` (from 1) and ``line`` (the
text without its line break), the shape :mod:`ledgerloom.plans.delimited` decodes.

Line numbers are exact and computed without sending a whole file to one task:
Spark's text source splits large files into blocks; lines are counted per block,
the counts are summed over the earlier blocks of the same file (a handful of rows
per file), and each line's position inside its block comes from the scan's
monotonically increasing id, which is consecutive within a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of every file under ``path`` (file, folder or glob)."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file", "block").agg(
        F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = lines.join(blocks, ["file", "block"])
    return numbered.select(
        F.regexp_extract("file", r"([^/]+)$", 1).alias("extract_file"),
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).cast("bigint").alias("line_no"),
        "line",
    )
