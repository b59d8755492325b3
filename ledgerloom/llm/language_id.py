"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes slide over fixed windows of UTF-8; the strongest
response of each filter in a window feeds a softmax over the languages. A byte at a
filter position simply adds one row of a table, so training and use need only numpy.
The windows of a text vote with their log-probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import map_texts, release_memory
from ledgerloom.llm.textbatches import text_buffers, slices
from ledgerloom.llm.training import excerpts, held_out, may_be_chosen

WIDTHS = (2, 3, 4)
LENGTH = 256
STEP = 256
UNDETERMINED = "und"


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts as ``LENGTH x windows`` bytes, and the text of each.

    The last window of a text is filled with zeros; an empty text has one of zeros.
    """
    counts = np.maximum(1, -(-np.diff(offsets) // LENGTH))
    document = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[document] + (np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)) * LENGTH
    at = starts + np.arange(LENGTH)[:, None]
    inside = at < offsets[document + 1]
    return np.where(inside, np.append(data, np.uint8(0))[np.where(inside, at, 0)], np.uint8(0)), document


class ByteNetwork:
    def __init__(self, languages: list[str], filters: int = 8, seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [random.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(filters * len(WIDTHS), np.float32)
        self.output = random.normal(0, 0.1, (filters * len(WIDTHS) + 1, len(languages))).astype(np.float32)

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the response at every position: positions x windows x filters."""
        for table in self.tables:
            spots = LENGTH - len(table) + 1
            total = table[0][windows[:spots]]
            for k in range(1, len(table)):
                total += table[k][windows[k : k + spots]]
            yield total

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Log-probabilities from each window's strongest responses."""
        hidden = np.maximum(pooled + self.bias, 0)
        logits = hidden @ self.output[:-1] + self.output[-1]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    @cached_property
    def _pairs(self) -> list[list[np.ndarray]]:
        """Each filter's tables, two neighbouring positions joined into one table of byte pairs."""
        return [
            [(t[k][:, None] + t[k + 1][None]).reshape(1 << 16, -1) if k + 1 < len(t) else t[k] for k in range(0, len(t), 2)]
            for t in self.tables
        ]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """What :meth:`classify` says of each window, in steps that fit a processor's cache."""
        out = []
        for at in range(0, windows.shape[1], STEP):
            single = windows[:, at : at + STEP].astype(np.intp)
            double = single[:-1] * 256 + single[1:]
            pooled = []
            for width, tables in zip(WIDTHS, self._pairs, strict=True):
                spots = LENGTH - width + 1
                total = 0
                for n, table in enumerate(tables):
                    codes = double if len(table) > 256 else single
                    total += table.take(codes[2 * n : 2 * n + spots], axis=0, mode="clip")
                pooled.append(total.max(axis=0))
            out.append(self.classify(np.concatenate(pooled, axis=1)))
        return np.concatenate(out)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; a window passes its gradient to the bytes that it pooled."""
        random = np.random.default_rng(11)
        weights = [*self.tables, self.bias, self.output]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
                part = windows[:, rows]
                best, pooled = [], []
                for total in self.responses(part):
                    best.append(total.argmax(axis=0))
                    pooled.append(np.take_along_axis(total, best[-1][None], 0)[0])
                pooled = np.concatenate(pooled, axis=1)
                hidden = np.maximum(pooled + self.bias, 0)
                error = np.exp(self.classify(pooled))
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.output[:-1].T) * (hidden > 0)
                slopes, filters = [], back.shape[1] // len(WIDTHS)
                for n, table in enumerate(self.tables):
                    slope = np.zeros_like(table)
                    own = back[:, n * filters : (n + 1) * filters]
                    for k in range(len(table)):
                        found = part[best[n] + k, np.arange(len(rows))[:, None]]
                        np.add.at(slope[k], (found, np.arange(filters)[None]), own)
                    slopes.append(slope)
                slopes += [back.sum(0), np.vstack([hidden.T @ error, error.sum(0)])]
                step += 1
                for w, g, m, v in zip(weights, slopes, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def language_sample(docs: DataFrame, fold: tuple[int, int], per_language: int, chars: int) -> DataFrame:
    """Up to ``per_language`` excerpts of ``chars`` characters for each language, outside ``fold``."""
    known = docs.select("doc_id", "lang").where("doc_id is not null and lang is not null and text is not null").where(~held_out(fold))
    # One row for each language: the network has an output for each of them too.
    totals = known.groupBy("lang").agg(F.count("*").alias("total"))
    low = known.join(F.broadcast(totals), "lang").where(may_be_chosen(per_language, F.col("total")))
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = low.withColumn("nth", F.row_number().over(by_language)).where(F.col("nth") <= per_language)
    text = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    return excerpts(text, chars)


def train_language_network(texts: list[str], languages: list[str]) -> ByteNetwork:
    """Train on windows of the texts, a third of them cut short as short texts are."""
    names = sorted(set(languages))
    data = pa.array(texts, pa.string())
    windows, document = text_windows(*text_buffers(data))
    random = np.random.default_rng(5)
    lengths = np.where(random.random(windows.shape[1]) < 1 / 3, random.integers(12, LENGTH, windows.shape[1]), LENGTH)
    windows = np.where(np.arange(LENGTH)[:, None] < lengths, windows, np.uint8(0))
    network = ByteNetwork(names)
    network.train(windows, np.searchsorted(names, languages)[document])
    return network


def _predictor(network: ByteNetwork) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            texts = piece.column(piece.schema.get_field_index("text"))
            data, offsets = text_buffers(texts)
            windows, document = text_windows(data, offsets)
            logs = network.log_probabilities(windows)
            first = np.searchsorted(document, np.arange(len(texts)))
            mean = np.add.reduceat(logs, first, axis=0) / np.diff(np.append(first, len(document)))[:, None]
            chances = np.exp(mean - mean.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            names = np.array(network.languages, object)[chances.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names, pa.string()), pa.array(chances.max(axis=1).astype(float))],
                [*piece.schema.names, "lang_pred", "lang_score"],
            )

    return predict


def identify_language(docs: DataFrame, fold: tuple[int, int], per_language: int = 800, sample_chars: int = 1024) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to all columns, replacing those names.

    Learns from at most ``per_language`` excerpts for each value of ``lang``, outside
    ``fold``. Text that is null or has no letter is ``und`` with score 0; so is every
    text if no language is known.
    """
    rows = docs.drop("lang_pred", "lang_score")
    sample = language_sample(docs, fold, per_language, sample_chars).orderBy("doc_id").toPandas()
    if len(sample):
        network = train_language_network(sample["text"].tolist(), sample["lang"].tolist())
        del sample
        release_memory()  # the driver goes on for long after training
        schema = rows.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
        named = rows.transform(map_texts, _predictor(network), schema)
    else:
        named = rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return named.withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED),
        "lang_score": F.when(letters, F.col("lang_score")).otherwise(0.0),
    })


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the quarter that is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return identify_language(docs, fold=(4, 2)).select(
        "doc_id", held_out((4, 2)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
