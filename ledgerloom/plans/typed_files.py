"""Delimited files with any columns as typed tables.

Input is one row per line, as for :mod:`ledgerloom.plans.delimited`: ``extract_file``,
``line_no`` (from 1) and ``line``. Here a quoted field may hold line breaks, so a line's
meaning depends on whether a quote is open where it begins. That follows from all lines
before it, but no file passes through one task: each line, and then each block of lines, is
reduced to what it makes of an open and of a closed quote, and these are combined over the
few blocks of a file.

The record on line 1 is the header. Types are found from the values in one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import NULL_TOKENS, normalize_column_name
from ledgerloom.operators import attach_by_key
from ledgerloom.plans.delimited import HEADER_COLLISION, TOO_MANY_FIELDS, delimiter_pattern, split_fields

BLOCK_LINES = 1 << 16

UNCLOSED_QUOTE = "unclosed_quote"
NO_HEADER = "no_header"

# Text in quotes up to the closing one; fields up to a quote that the line leaves open.
_QUOTED = '(?:[^"]++|"")*+'
_OPENS = '(?:(?:"{quoted}"[^{d}]*+|(?!")[^{d}]*+){d})*+"{quoted}\\z'

_INTEGER = r"^ *[+-]?[0-9]+ *$"
_DOUBLE = r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *$"


def _open_before(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add ``before_0`` and ``before_1``: is a quote open before a row if none, or one, was open first?

    ``after_0`` and ``after_1`` say the same of the row's end, for a quote closed or open
    where the row begins. A row either forces its end (both equal), keeps what it found, or
    turns it around; so the last forcing row and the turns since then decide.
    """
    w = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    forces = F.col("after_0") == F.col("after_1")
    rows = rows.withColumn("turns", F.coalesce(F.sum(F.when(~forces & F.col("after_0"), 1).otherwise(0)).over(w), F.lit(0)))
    forced = F.last(F.when(forces, F.struct(F.col("after_0").alias("open"), "turns")), ignorenulls=True).over(w)
    rows = rows.withColumn("forced", forced)
    turned = (F.col("turns") - F.coalesce("forced.turns", F.lit(0))) % 2 == 1
    known = F.col("forced.open")
    return rows.withColumns({
        "before_0": F.coalesce(known, F.lit(False)) != turned, "before_1": F.coalesce(known, F.lit(True)) != turned,
    }).drop("turns", "forced")


def _end(before: str) -> Column:
    return F.when(F.col(before), F.col("after_1")).otherwise(F.col("after_0"))


def records(lines: DataFrame, delimiter: str = "\t") -> DataFrame:
    """The records of each file: ``extract_file``, ``line_no`` of the first line, and ``record``.

    Lines of one record are joined by line breaks. ``record`` is null where a quote is still
    open at the end of the file. Blank lines between records are left out, except on line 1.
    """
    d = delimiter_pattern(delimiter)
    opens = _OPENS.format(quoted=_QUOTED, d=d)
    has_quote = F.contains("line", F.lit('"'))
    block = ["extract_file", "block"]
    lines = lines.select("extract_file", "line_no", "line", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    lines = _open_before(lines.withColumns({
        "after_0": has_quote & F.col("line").rlike(f"\\A{opens}"),
        "after_1": ~has_quote | F.col("line").rlike(f'\\A{_QUOTED}(?:"[^{d}]*+{d}{opens}|\\z)'),
    }), block, "line_no")

    blocks = lines.groupBy(*block).agg(*(F.max_by(_end(f"before_{i}"), "line_no").alias(f"after_{i}") for i in (0, 1)))
    blocks = _open_before(blocks, ["extract_file"], "block").select(*block, F.col("before_0").alias("entered"))
    inside = F.when(F.col("entered"), F.col("before_1")).otherwise(F.col("before_0"))
    lines = lines.join(blocks, block).withColumn("inside", inside).withColumn("open", _end("inside"))

    whole = lines.where(~F.col("inside") & ~F.col("open") & ((F.trim("line") != "") | (F.col("line_no") == 1)))
    # The rest are lines of longer records. Each needs the number of its record's first line.
    parts = lines.where(F.col("inside") | F.col("open"))
    start = F.when(~F.col("inside"), F.col("line_no"))
    in_block = Window.partitionBy(*block).orderBy("line_no")
    parts = parts.withColumn("start", F.last(start, ignorenulls=True).over(in_block))
    earlier = Window.partitionBy("extract_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(*block).agg(F.max("start").alias("last")).select(*block, F.max("last").over(earlier).alias("carried"))
    parts = parts.join(starts, block).withColumn("start", F.coalesce("start", "carried"))
    record = ["extract_file", F.col("start").alias("line_no")]
    closed = parts.where(~F.col("open")).select(*record)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    joined = parts.select("extract_file", "start", "line_no", "line").join(
        closed.withColumnRenamed("line_no", "start"), ["extract_file", "start"]
    ).groupBy(*record).agg(text.alias("record"))
    # What is never closed can be the rest of a large file: only its place is kept.
    unclosed = parts.groupBy(*record).agg(F.every("open").alias("unclosed")).where("unclosed")
    return (
        whole.select("extract_file", "line_no", F.col("line").alias("record")).unionByName(joined)
        .unionByName(unclosed.select("extract_file", "line_no", F.lit(None).cast("string").alias("record")))
    )


def decoded_records(found: DataFrame, delimiter: str = "\t") -> DataFrame:
    """``extract_file, line_no, names, fields, reason`` for every record, headers included.

    ``reason`` tells why a record isn't loaded. A header has one if its file is rejected; the
    records of such a file have the same.
    """
    split = found.withColumn("fields", split_fields(F.col("record"), delimiter)).drop("record")
    headers = split.where("line_no = 1").select("extract_file", F.transform("fields", normalize_column_name).alias("names"))
    headers = headers.withColumn("rejected", F.when(F.col("names").isNull(), F.lit(UNCLOSED_QUOTE)).when(
        F.size("names") != F.size(F.array_distinct("names")), F.lit(HEADER_COLLISION)))
    named = attach_by_key(split, headers.withColumn("known", F.lit(True)), "extract_file", salt_by=("extract_file", "line_no"), how="left")
    return named.select(
        "extract_file", "line_no", "names", "fields",
        F.when(F.col("known").isNull(), F.lit(NO_HEADER)).otherwise(F.coalesce(
            "rejected",
            F.when(F.col("fields").isNull(), F.lit(UNCLOSED_QUOTE)),
            F.when(F.size("fields") > F.size("names"), F.lit(TOO_MANY_FIELDS)),
        )).alias("reason"),
    )


def field_value(position: Column | int) -> Column:
    """The field at ``position`` (from 0) of a decoded record; null if missing or a null token."""
    value = F.get("fields", position if isinstance(position, Column) else F.lit(position))
    return F.when(~value.isin(*NULL_TOKENS), value)


def column_types(decoded: DataFrame) -> DataFrame:
    """``extract_file, position, column_name, column_type, rows, filled`` of every loaded file.

    The type is the narrowest that fits all values: ``boolean`` (true or false in any case),
    ``bigint``, ``double``, else ``string``. Spaces around numbers don't matter. A whole number
    beyond 64 bits makes its column ``string``; a column without values is ``double``.
    """
    good = decoded.where("reason is null").withColumn("record", F.when(F.col("line_no") > 1, 1).otherwise(0))
    cells = good.select("extract_file", "record", "fields", F.posexplode("names").alias("position", "column_name"))
    cells = cells.select("extract_file", "position", "column_name", "record", F.when(F.col("record") == 1, field_value(F.col("position"))).alias("value"))
    value = F.col("value")
    kind = (
        F.when(F.lower(value).isin("true", "false"), F.lit("boolean"))
        .when(value.rlike(_INTEGER), F.when(F.trim(value).try_cast("bigint").isNotNull(), F.lit("bigint")).otherwise(F.lit("string")))
        .when(value.rlike(_DOUBLE), F.lit("double"))
        .when(value.isNotNull(), F.lit("string"))
    )
    counted = cells.withColumn("kind", kind).groupBy("extract_file", "position", "column_name").agg(
        F.sum("record").cast("bigint").alias("rows"), F.count("kind").alias("filled"),
        *(F.count_if(F.col("kind") == k).alias(k) for k in ("boolean", "bigint", "double")),
    )
    numbers = F.col("bigint") + F.col("double")
    found = (
        F.when(F.col("filled") == 0, F.lit("double")).when(F.col("boolean") == F.col("filled"), F.lit("boolean"))
        .when(F.col("bigint") == F.col("filled"), F.lit("bigint")).when(numbers == F.col("filled"), F.lit("double")).otherwise(F.lit("string"))
    )
    return counted.select(
        "extract_file", (F.col("position") + 1).cast("int").alias("position"), "column_name", found.alias("column_type"), "rows", "filled"
    )


def typed_columns(columns: list[tuple[str, str]]) -> list[Column]:
    """The columns of a decoded record, as ``(name, type)`` in order, with their types.

    A column without a name is called ``_c1``, ``_c2`` and so on by its position.
    """
    def typed(i: int, kind: str) -> Column:
        value = field_value(i)
        return value if kind == "string" else F.trim(value).cast(kind)

    return [typed(i, kind).alias(name or f"_c{i + 1}") for i, (name, kind) in enumerate(columns)]
