"""Mixed-format event times to UTC ``timestamp_ntz`` values.

Extracts write the event time in several formats, chosen per row:

- ISO dates ``yyyy-MM-dd``, optionally with ``HH:mm[:ss]`` after a space or ``T``,
  optionally followed by ``Z`` or a ``+hh:mm`` / ``-hh:mm`` UTC offset, which is
  applied so that the result is UTC;
- slashed dates ``a/b/yy`` or ``a/b/yyyy`` with an optional ``H:mm[:ss]``: month
  first, but day first when ``a`` exceeds 12; two-digit years are 20yy;
- ``Mon d, yyyy`` with an English month abbreviation.

Dates without a time mean midnight. Text is matched as given (no trimming). Text
that matches no format, or names no real instant (``2024-02-30``, hour 25), gives
null.

Each format is recognised by one anchored pattern; fields are then cut by position
or separator and range-checked with arithmetic, so the parse costs a few string
operations per row, stays inside whole-stage code generation and never depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cache import cached_expressions
from ledgerloom.functions.nulls import null_if_token

_ISO = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([ T]\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})?)?\z"
)
_SLASH = r"^\d{1,2}/\d{1,2}/(\d{2}|\d{4})( \d{1,2}:\d{2}(:\d{2})?)?\z"
_MONTH_NAME = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{1,2}, \d{4}\z"

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_ISO_KIND, _SLASH_KIND, _NAME_KIND = 1, 2, 3


def _num(c: Column) -> Column:
    # Only ever applied inside a branch whose anchored pattern guarantees digits,
    # so the plain cast cannot fail (and avoids the slow failure path of try_cast).
    return c.cast("int")


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def _make(y: Column, m: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """Timestamp from fields, or null when they name no real instant.

    Fields are range-checked arithmetically first, so ``make_timestamp_ntz`` only
    ever sees valid input.
    """
    valid = (
        y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= _days_in_month(y, m))
        & h.between(0, 23)
        & mi.between(0, 59)
        & s.between(0, 59)
    )
    return F.when(valid, F.make_timestamp_ntz(y, m, d, h, mi, s))


def with_parsed_timestamp(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the UTC ``timestamp_ntz`` parsed from text column ``src``.

    Null, null tokens and unreadable text give null. The parse runs in stages
    (format, integer fields, timestamp) so that each field is computed once per
    row; Spark keeps the stages apart because their results are reused.
    """
    stages, result, temps = cached_expressions(("timestamp-parse", src), lambda: _parse_stages(src))
    staged = df
    for stage in stages:
        staged = staged.withColumns(stage)
    # Exploding a one-element array keeps later filters on ``out`` above the parse:
    # pushed below it, the optimizer would inline every stage into one predicate
    # too large for generated code.
    keep = [c for c in staged.columns if c not in temps]
    return staged.select(*keep, F.explode(F.array(result)).alias(out))


def _parse_stages(src: str):
    t, k, r = "__ts_text", "__ts_kind", "__ts_rest"
    text, kind, rest = F.col(t), F.col(k), F.col(r)
    stages = [
        {t: null_if_token(src)},
        {
            k: F.when(text.rlike(_ISO), F.lit(_ISO_KIND))
            .when(text.rlike(_SLASH), F.lit(_SLASH_KIND))
            .when(text.rlike(_MONTH_NAME), F.lit(_NAME_KIND))
        },
    ]
    iso, slash, named = kind == _ISO_KIND, kind == _SLASH_KIND, kind == _NAME_KIND
    # Slashed dates: after "a/b/" come the year and an optional clock.
    stages.append({r: F.when(slash, F.substring_index(text, "/", -1))})
    clock = F.substring_index(rest, " ", -1)
    year_text = F.substring_index(rest, " ", 1)
    iso_time = iso & (F.length(text) >= 16)
    iso_sec = iso & (F.substring(text, 17, 1) == ":")
    iso_zone = F.when(iso_sec, F.substring(text, 20, 6)).otherwise(F.substring(text, 17, 6))
    iso_offset = iso_time & (F.length(iso_zone) == 6)
    slash_time = slash & (F.instr(rest, " ") > 0)
    slash_sec = slash_time & ((F.length(clock) - F.length(F.replace(clock, F.lit(":"), F.lit("")))) == 2)
    names = F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS])
    zero = F.lit(0)
    fields = {
        "__ts_a": F.when(slash, _num(F.substring_index(text, "/", 1))),
        "__ts_b": F.when(slash, _num(F.substring_index(F.substring_index(text, "/", 2), "/", -1))),
        "__ts_y": F.when(iso, _num(F.substring(text, 1, 4)))
        .when(slash, F.when(F.length(year_text) == 2, _num(year_text) + 2000).otherwise(_num(year_text)))
        .when(named, _num(F.substring_index(text, " ", -1))),
        "__ts_m1": F.when(iso, _num(F.substring(text, 6, 2)))
        .when(named, F.array_position(names, F.substring(text, 1, 3)).cast("int")),
        "__ts_d1": F.when(iso, _num(F.substring(text, 9, 2)))
        .when(named, _num(F.substring_index(F.substring_index(text, ",", 1), " ", -1))),
        "__ts_h": F.when(iso_time, _num(F.substring(text, 12, 2)))
        .when(slash_time, _num(F.substring_index(clock, ":", 1)))
        .otherwise(zero),
        "__ts_mi": F.when(iso_time, _num(F.substring(text, 15, 2)))
        .when(slash_time, _num(F.substring_index(F.substring_index(clock, ":", 2), ":", -1)))
        .otherwise(zero),
        "__ts_s": F.when(iso_sec, _num(F.substring(text, 18, 2)))
        .when(slash_sec, _num(F.substring_index(clock, ":", -1)))
        .otherwise(zero),
        "__ts_offh": F.when(iso_offset, _num(F.substring(iso_zone, 2, 2))).otherwise(zero),
        "__ts_offm": F.when(iso_offset, _num(F.substring(iso_zone, 5, 2))).otherwise(zero),
        "__ts_sign": F.when(iso_offset & (F.substring(iso_zone, 1, 1) == "-"), F.lit(-1)).otherwise(F.lit(1)),
    }
    stages.append(fields)
    a, b = F.col("__ts_a"), F.col("__ts_b")
    day_first = a > 12
    stages.append({
        "__ts_m": F.when(slash, F.when(day_first, b).otherwise(a)).otherwise(F.col("__ts_m1")),
        "__ts_d": F.when(slash, F.when(day_first, a).otherwise(b)).otherwise(F.col("__ts_d1")),
    })
    off_h, off_m, sign = F.col("__ts_offh"), F.col("__ts_offm"), F.col("__ts_sign")
    local = _make(F.col("__ts_y"), F.col("__ts_m"), F.col("__ts_d"),
                  F.col("__ts_h"), F.col("__ts_mi"), F.col("__ts_s"))
    offset = F.make_dt_interval(zero, sign * off_h, sign * off_m, zero)
    result = F.when((off_h <= 18) & (off_m < 60), local - offset).cast("timestamp_ntz")
    temps = {name for stage in stages for name in stage}
    return stages, result, temps


def month_start(c: Column | str) -> Column:
    """Midnight of the first day of the timestamp's calendar month (time-zone free)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month").cast("timestamp_ntz")
