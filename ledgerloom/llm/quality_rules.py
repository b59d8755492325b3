"""Quality rules learned as a decision list of readable threshold tests.

Each text is measured once (words, symbols, repeated lines and passages). Sequential
covering then learns rules for low-quality text from labelled measurements: a rule is
grown one threshold at a time for information gain, pruned on rows it has not seen,
and the rows it covers are set aside before the next one. The list becomes one ordered
``CASE WHEN`` that Spark evaluates on every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.textbatches import SPACED, TextBatch, mix, slices
from ledgerloom.llm.training import labelled_sample

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_DIGITS = np.isin(np.arange(256), np.arange(0x30, 0x3A))

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_marks", "n_digits",
)

#: What rules may test: a count for each word, line or character.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


def _repeats(batch: TextBatch) -> np.ndarray:
    """Words of each document inside passages of eight words that occur twice in it."""
    at, grams = batch.ngrams(REPEAT_WINDOW)
    grams = mix(grams + batch.document[at].astype(np.uint64))
    order = np.argsort(grams)
    ordered = grams[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(grams) + 1, bool)
    twice[:-1][order[1:][same]] = True
    twice[:-1][order[:-1][same]] = True
    found = at[twice[:-1]]
    steps = np.zeros(len(batch.starts) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(steps, found, 1)
    np.add.at(steps, found + REPEAT_WINDOW, -1)
    covered = np.flatnonzero(np.cumsum(steps) > 0)
    return np.diff(np.searchsorted(covered, batch.first))


def _distinct(keys: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    _, first = np.unique(mix(keys + document.astype(np.uint64)), return_index=True)
    return np.bincount(document[first], minlength=documents)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        batch = TextBatch(piece.column(1), SPACED)
        data = batch.data
        starts, ends, document = batch.lines()
        filled = np.searchsorted(batch.starts, ends) > np.searchsorted(batch.starts, starts)
        lines = batch.stretches(starts[filled], ends[filled])
        dup_lines = np.bincount(document[filled], minlength=len(batch)) - _distinct(lines, document[filled], len(batch))
        characters = (data & 0xC0) != 0x80
        characters[~SPACED[data]] = False
        counts = (
            batch.n_words, batch.count(characters), batch.count(_SYMBOLS[data]), dup_lines, _repeats(batch),
            np.bincount(document, minlength=len(batch)), _distinct(batch.words, batch.document, len(batch)),
            batch.count(_UPPER[data]), batch.count(_MARKS[data]), batch.count(_DIGITS[data]),
        )
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), *(pa.array(c.astype(np.int64)) for c in counts)], ["doc_id", *COUNTS]
        )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of :data:`COUNTS` for every text; null counts as empty.

    Other columns are ignored; repeated rows are measured each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text").transform(map_texts, _measured, schema)


@dataclass(frozen=True)
class Test:
    """One threshold on a ratio: at least ``value`` if ``above``, else at most."""

    ratio: str
    above: bool
    value: float

    def rows(self, data: pd.DataFrame) -> np.ndarray:
        column = data[self.ratio].to_numpy()
        return column >= self.value if self.above else column <= self.value

    def column(self) -> Column:
        count, total = RATIOS[self.ratio]
        ratio = F.col(count) / F.greatest(F.col(total), F.lit(1))
        return ratio >= self.value if self.above else ratio <= self.value


Rule = tuple[Test, ...]


def _covered(rule: Rule, data: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([t.rows(data) for t in rule]) if rule else np.ones(len(data), bool)


def _grow(data: pd.DataFrame, bad: np.ndarray, max_tests: int) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(data), bool)
    while len(rule) < max_tests and (hits := (bad & inside).sum()) < inside.sum():
        before = np.log2(hits / inside.sum())
        best, gain = None, 1e-9
        for ratio in RATIOS:
            for value in np.unique(np.quantile(data[ratio][inside], np.linspace(0, 1, 41))):
                for above in (True, False):
                    test = Test(ratio, above, float(value))
                    kept = inside & test.rows(data)
                    if p := (bad & kept).sum():
                        got = p * (np.log2(p / kept.sum()) - before)
                        if got > gain:
                            best, gain = test, got
        if best is None:
            break
        rule += (best,)
        inside &= best.rows(data)
    return rule


def _worth(rule: Rule, data: pd.DataFrame, bad: np.ndarray) -> float:
    inside = _covered(rule, data)
    return (2 * (bad & inside).sum() + 1) / (inside.sum() + 2) - 1


def learn_rules(measured: pd.DataFrame, max_rules: int = 12, max_tests: int = 4) -> list[Rule]:
    """Rules that low-quality rows (``label`` 0) meet, in the order they were learned.

    Every third row is kept for pruning. Learning ends when a rule is right for under
    half of the pruning rows that it covers, or none are left to explain.
    """
    data = pd.DataFrame({n: measured[a] / measured[b].clip(lower=1) for n, (a, b) in RATIOS.items()})
    bad = measured["label"].to_numpy() == 0
    held = np.arange(len(data)) % 3 == 2
    left = np.ones(len(data), bool)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grow, prune = left & ~held, left & held
        if not (bad & grow).any():
            break
        rule = _grow(data[grow], bad[grow], max_tests)
        if not rule:
            break
        checked, truth = data[prune], bad[prune]
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (_worth(r, checked, truth), -len(r)))
        if _worth(rule, checked, truth) <= 0:
            break
        rules.append(rule)
        left &= ~_covered(rule, data)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The ordered list as one expression: the first rule met (from 1), or 0 for good text."""
    out = None
    for number, rule in enumerate(rules, 1):
        met = rule[0].column()
        for test in rule[1:]:
            met = met & test.column()
        out = F.when(met, number) if out is None else out.when(met, number)
    return F.lit(0) if out is None else out.otherwise(0)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """Measure every document and keep those that pass the fixed limits and learned rules.

    Rules are learned from ``labels.quality`` on at most ``sample_rows`` documents.
    Texts under 20 words, or with over 30% of their words in repeated passages, fail
    regardless (``base_failed``); so do null and empty ones. ``rule`` is the number of
    the first rule met, 0 for none.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    learned = measure(sample).join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
    rules = learn_rules(learned.orderBy("doc_id").toPandas())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measure(docs)
        .withColumn("base_failed", failed)
        .withColumn("rule", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the learned quality rules, with the counts they are judged by."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return apply_quality_rules(docs, spark.read.parquet(f"{folder}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
