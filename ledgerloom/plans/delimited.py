"""Loading delimited extract files from their undecoded lines.

Input is one row per line: ``extract_file``, ``line_no`` (from 1) and ``line``.
Line 1 of each file is its header. Lines are split on tabs; a field that
starts with a double quote runs to its closing quote and loses both, and a doubled quote inside it means one quote.
Blank lines are skipped. A line with more fields than its header, and every line
of a file whose normalised header names collide, is rejected with a reason; a
short line gets nulls for its missing fields. Null tokens are null.

Every step is row-local except attaching each file's header to its lines, a
salted lookup on the file name, so one very large file is still spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import NULL_TOKENS, normalize_column_name
from ledgerloom.operators import attach_by_key

# Expected normalised columns per file kind (the file name's prefix).
EXPECTED_COLUMNS = {
    "transactions": ("transaction_id", "customer_id", "subscription_id", "date_utc", "total", "currency"),
    "users": ("customer_id", "customer_name", "customer_email"),
    "products": ("subscription_id", "plan", "product"),
}

# With a delimiter put before the line, each match is one field: quoted text up to its closing
# quote and what follows it, or text up to the next delimiter. A quote that is never closed
# reaches to the end of the line. No part is matched twice, so time is linear.
_FIELD = '{0}("(?:[^"]++|"")*+(?:"[^{0}]*+|\\z)|[^{0}]*+)'
_QUOTED = '(?s)^"((?:[^"]++|"")*+)"?(.*)\\z'

HEADER_COLLISION = "header_collision"
TOO_MANY_FIELDS = "too_many_fields"


def delimiter_pattern(delimiter: str) -> str:
    """The one character that separates fields, for use anywhere in a regular expression."""
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"not a delimiter: {delimiter!r}")
    return f"\\x{{{ord(delimiter):x}}}"


def split_fields(line: Column, delimiter: str = "\t") -> Column:
    """Split a line into its field texts, quotes removed, tokens kept as text."""
    pattern = _FIELD.format(delimiter_pattern(delimiter))
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(pattern), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, _QUOTED, 2)),
        ).otherwise(f),
    )


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def file_kind(extract_file: Column) -> Column:
    """The part of the file name before its first underscore."""
    return F.substring_index(extract_file, "_", 1)


def headers(raw_lines: DataFrame) -> DataFrame:
    """One row per file: raw header fields, normalised names and a collision flag."""
    h = raw_lines.where(F.col("line_no") == 1).select(
        "extract_file", F.split(F.col("line"), "\t", -1).alias("raw_names")
    )
    h = h.withColumn("names", F.transform("raw_names", normalize_column_name))
    return h.withColumn("collides", F.size("names") != F.size(F.array_distinct("names")))


def normalize_headers(raw_lines: DataFrame) -> DataFrame:
    """One row per file and header field with its column name and collision flag."""
    h = headers(raw_lines)
    exploded = h.select("extract_file", "names", F.posexplode("raw_names").alias("pos", "raw_name"))
    name = F.col("names")[F.col("pos")]
    return exploded.select(
        "extract_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        name.alias("column_name"),
        (F.size(F.filter("names", lambda n: n == name)) > 1).alias("collides"),
    )


def extract_schema_check(raw_lines: DataFrame) -> DataFrame:
    """Check each file's header against the expected columns of its kind."""
    h = headers(raw_lines).withColumn("kind", file_kind(F.col("extract_file")))
    expected = F.lit(None).cast("array<string>")
    for kind, cols in EXPECTED_COLUMNS.items():
        expected = F.when(F.col("kind") == kind, F.array(*[F.lit(c) for c in cols])).otherwise(expected)
    h = h.withColumn("expected", expected)
    missing = F.array_sort(F.array_except(F.coalesce("expected", F.array().cast("array<string>")), "names"))
    extra = F.array_sort(F.array_except("names", F.coalesce("expected", F.array().cast("array<string>"))))
    return h.select(
        "extract_file",
        "kind",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        "collides",
        (F.col("expected").isNotNull() & (F.size(missing) == 0) & ~F.col("collides")).alias("accepted"),
    )


def decoded_lines(raw_lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line with its fields, its file's header and a reject reason.

    ``files`` (one row per ``extract_file``, e.g. the accepted files with their
    kind) limits the lines to those files and carries its other columns along; it is
    attached in the same salted lookup as the header, so a huge file is spread over
    many tasks.
    """
    h = headers(raw_lines).select("extract_file", "names", "collides")
    extra = []
    if files is not None:
        h = h.join(files, "extract_file")
        extra = [c for c in files.columns if c != "extract_file"]
    data = raw_lines.where((F.col("line_no") > 1) & ~_is_blank(F.col("line")))
    data = attach_by_key(data, h, "extract_file", salt_by=("extract_file", "line_no"))
    fields = split_fields(F.col("line"))
    return data.select(
        "extract_file",
        "line_no",
        *extra,
        "names",
        fields.alias("fields"),
        F.when(F.col("collides"), F.lit(HEADER_COLLISION))
        .when(F.size(fields) > F.size("names"), F.lit(TOO_MANY_FIELDS))
        .alias("reason"),
    )


def malformed_extract_lines(raw_lines: DataFrame) -> DataFrame:
    """Rejected data lines with the reason: the loader's quarantine output."""
    return decoded_lines(raw_lines).where(F.col("reason").isNotNull()).select("extract_file", "line_no", "reason")


def _null_token(v: Column) -> Column:
    return F.when(~v.isin(*NULL_TOKENS), v)


def parse_delimited_extracts(raw_lines: DataFrame) -> DataFrame:
    """Accepted lines as one row per line and header column with the field's value."""
    ok = decoded_lines(raw_lines).where(F.col("reason").isNull())
    cells = ok.select("extract_file", "line_no", F.explode(F.arrays_zip("names", "fields")).alias("c"))
    return cells.select(
        "extract_file",
        "line_no",
        F.col("c.names").alias("column_name"),
        _null_token(F.col("c.fields")).alias("value"),
    ).where(F.col("column_name").isNotNull())
