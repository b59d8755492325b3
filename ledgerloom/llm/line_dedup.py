"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

A delivery of documents adds one sorted run of ``line, n_docs`` to level 0. When a level
holds ``fanout`` runs they are merged into one run of the next level, so a line is
rewritten only a logarithmic number of times. A line that one run already shows in
enough documents is settled: later deliveries anti-join it away and store only the rest.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.near_duplicates import ID_SLOTS, near_duplicate_groups
from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.textbatches import slices
from ledgerloom.plans.warehouse import WorkFiles

BLANKS = b" \t\n\v\f\r"
_LOG = "run string, level int, merged array<string>"


def _key(line: bytes) -> bytes | None:
    """Digest of a line without outer blanks and ASCII case; None for a blank line."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.lower()) if line else None


class LineRuns:
    """Document counts of lines in ``folder``, which must be shared storage.

    The log names every finished run and the runs it replaced; a run whose writer died
    before logging it is never read. Opening the folder again goes on from the log.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.live: dict[str, int] = {}

    @classmethod
    def reopen(cls, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4) -> LineRuns:
        runs = cls(spark, folder, min_docs, fanout)
        logged = spark.read.schema(_LOG).parquet(os.path.join(folder, "log")).collect()
        merged = {name for row in logged for name in row.merged}
        runs.live = {row.run: row.level for row in logged if row.run not in merged}
        return runs

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], "line binary, n_docs long")
        return self.spark.read.schema("line binary, n_docs long").parquet(*(os.path.join(self.folder, n) for n in names))

    def _write(self, counts: DataFrame, level: int, merged: list[str]) -> None:
        name = f"level{level}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("line").write.parquet(os.path.join(self.folder, name))
        log = self.spark.createDataFrame([(name, level, merged)], _LOG).coalesce(1)
        log.write.mode("append").parquet(os.path.join(self.folder, "log"))
        self.live = {n: at for n, at in self.live.items() if n not in merged} | {name: level}

    def add(self, lines: DataFrame) -> None:
        """Add a delivery: column ``line``, one row per document that holds the line."""
        counts = lines.groupBy("line").agg(F.count("*").alias("n_docs"))
        settled = self._read(list(self.live)).where(F.col("n_docs") >= self.min_docs).select("line")
        self._write(counts.join(settled, "line", "left_anti") if self.live else counts, 0, [])
        level = 0
        while len(full := [n for n, at in self.live.items() if at == level]) >= self.fanout:
            merged = self._read(full).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))
            self._write(merged, level + 1, full)
            level += 1

    def common(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents so far, each once."""
        totals = self._read(list(self.live)).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))
        return totals.where(F.col("n_docs") >= self.min_docs).select("line")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, lines = [], []
        for text_key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            found = {_key(line) for line in (text or b"").split(b"\n")} - {None}
            lines.extend(found)
            texts.extend([text_key] * len(found))
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(lines, pa.binary())], ["text_key", "line"])


def line_keys(docs: DataFrame) -> DataFrame:
    """``text_key, line``: the digest of each different line of each row's text."""
    return docs.select(F.md5("text").alias("text_key"), "text").transform(map_texts, _keys, "text_key string, line binary")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines listed in the last column, and their line counts."""
    for batch in slices(batches, "text"):
        at = batch.schema.get_field_index("text")
        kept, counts, dropped = [], [], []
        for text, common in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            counts.append(len(lines))
            if common:
                common = set(common)
                lines = [line for line in lines if _key(line) not in common]
                text = b"\n".join(lines)
            kept.append(text)
            dropped.append(counts[-1] - len(lines))
        columns = batch.columns[:-1]
        columns[at] = pa.array(kept, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            [*batch.schema.names[:-1], "n_lines", "n_dropped"],
        )


def _common_to_groups(docs: DataFrame, held: DataFrame, min_docs: int, work: WorkFiles) -> DataFrame:
    """Lines of ``held`` (``text_key, line``, each once) in at least ``min_docs`` groups of near-duplicates.

    Only texts that hold a line of so many different texts are grouped, each once.
    """
    often = held.groupBy("line").agg(F.count("*").alias("n_texts")).where(F.col("n_texts") >= min_docs).select("line")
    held = work.keep(held.join(often, "line"), "often")
    holders = held.select("text_key").distinct()
    slot = F.pmod(F.xxhash64("text_key"), F.lit(ID_SLOTS)).alias("slot")
    texts = docs.select(F.md5("text").alias("text_key"), "text").withColumn("slot", slot)
    # The slots leave most other texts out of the shuffle; copies are combined before it.
    texts = texts.join(F.broadcast(holders.select(slot).distinct()), "slot", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    texts = texts.join(holders, "text_key", "left_semi").select(F.xxhash64("text_key").alias("doc_id"), "text")
    groups = near_duplicate_groups(work.keep(texts, "texts"))
    work.drop("texts")  # the groups are found
    lines = held.withColumn("doc_id", F.xxhash64("text_key")).join(groups, "doc_id").select("line", "component_id").distinct()
    return lines.groupBy("line").agg(F.count("*").alias("n_groups")).where(F.col("n_groups") >= min_docs).select("line")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, deliveries: int = 4, copies_once: bool = False) -> DataFrame:
    """Remove every line that at least ``min_docs`` documents hold, from all of them.

    Lines are compared without outer blanks and ASCII case; blank lines always stay.
    All columns are returned, ``text`` cleaned, with ``n_lines`` (before) and
    ``n_dropped``, which replace columns of those names. Repeated rows count as
    documents of their own. Null text has one empty line and stays null.

    With ``copies_once``, exact copies and near-duplicates count as one document together,
    so a text doesn't lose its lines for being copied often.

    The documents are counted in ``deliveries`` parts, as they would arrive over time.
    Work files go to the session's shared folder.
    """
    spark = docs.sparkSession
    work = WorkFiles(spark, "line_runs")
    folder = work.folder
    keys = line_keys(docs).withColumn("delivery", F.pmod(F.hash("text_key"), F.lit(deliveries)))
    keys.write.partitionBy("delivery").parquet(os.path.join(folder, "keys"))
    keys = spark.read.schema("text_key string, line binary, delivery int").parquet(os.path.join(folder, "keys"))
    runs = LineRuns(spark, os.path.join(folder, "runs"), min_docs)
    for delivery in range(deliveries):
        runs.add(keys.where(F.col("delivery") == delivery))

    common = runs.common()
    if copies_once:
        keys = work.keep(keys.join(common, "line").select("text_key", "line").distinct(), "held")
        work.drop("keys", "runs")
        common = _common_to_groups(docs, keys, min_docs, work)
    found = keys.join(common, "line").groupBy("text_key").agg(F.collect_set("line").alias("common"))
    rows = docs.drop("n_lines", "n_dropped")
    whole = rows.select(F.struct(*(rows[f"`{c}`"] for c in rows.columns)).alias("doc"), F.md5("text").alias("text_key"))
    marked = whole.join(found, "text_key", "left").select("doc.*", F.col("common").alias("common lines"))
    schema = T.StructType([*rows.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return marked.transform(map_texts, _without, schema)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after removal of those in ten documents or more, with a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
