"""Benchmark passages in training text, found with an FM-index of each training shard.

A shard is a slice of an Arrow batch. Its words become numbers, a suffix array orders
them, and the Burrows-Wheeler transform is kept in a wavelet matrix that answers "how
many times does this word occur before here". All test phrases are searched backwards
at once; the matching suffixes are located by walking to the nearest sampled position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.textbatches import ALPHANUMERIC, TextBatch, slices
from ledgerloom.plans.warehouse import write_version
from ledgerloom.session import state_path

WINDOW = 10
SHARD_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - reach] = rank[reach:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        if rank[order[-1]] == n - 1:
            return order
        reach *= 2


class FMIndex:
    """Searches a sequence of positive whole numbers; a final 0 is added."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text)
        self.size = len(text)
        self.before = text[order - 1]
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        self.sampled = order % SAMPLE_EVERY == 0
        self.samples = order[self.sampled]
        self.nth_sample = np.cumsum(self.sampled) - 1
        self.levels = []
        rest = self.before
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (rest >> bit) & 1 == 1
            self.levels.append((bit, np.append(0, np.cumsum(~ones)), int((~ones).sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the transform before each row."""
        start = np.zeros_like(rows)
        for bit, zeros, n_zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            rows = np.where(one, n_zeros + rows - zeros[rows], zeros[rows])
            start = np.where(one, n_zeros + start - zeros[start], zeros[start])
        return rows - start

    def back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and start of every occurrence. Shorter phrases are filled up with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        open_ = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            going = open_[symbols[open_] > 0]
            low[going] = self.back(symbols[going], low[going])
            high[going] = self.back(symbols[going], high[going])
            open_ = open_[high[open_] > low[open_]]
        counts = np.zeros(len(phrases), np.int64)
        counts[open_] = high[open_] - low[open_]
        found = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts) + low[found]
        return found, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        steps = np.zeros(len(rows), np.int64)
        rows = rows.copy()
        away = np.flatnonzero(~self.sampled[rows])
        while len(away):
            rows[away] = self.back(self.before[rows[away]], rows[away])
            steps[away] += 1
            away = away[~self.sampled[rows[away]]]
        return self.samples[self.nth_sample[rows]] + steps


class Phrases:
    """The windows of some test items, as numbers over their own vocabulary.

    A window is :data:`WINDOW` consecutive words, or a whole item of fewer. Equal windows
    are kept once, with all items that hold them.
    """

    def __init__(self, item_ids: list, texts: pa.Array):
        batch = TextBatch(texts, ALPHANUMERIC, fold_case=True)
        self.vocabulary, words = np.unique(batch.words, return_inverse=True)
        at, _ = batch.ngrams(WINDOW)
        short = np.flatnonzero((batch.n_words > 0) & (batch.n_words < WINDOW))
        rows = np.zeros((len(at) + len(short), WINDOW), np.int64)
        rows[: len(at)] = words[at[:, None] + np.arange(WINDOW)] + 1
        for row, item in enumerate(short, len(at)):
            rows[row, WINDOW - batch.n_words[item] :] = words[batch.first[item] : batch.first[item + 1]] + 1
        self.windows, same = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        names = np.array([str(i) for i in item_ids], object)
        holders = np.concatenate([batch.document[at], short])
        order = np.argsort(same.ravel(), kind="stable")
        self.holders = names[holders[order]]
        self.first = np.searchsorted(same.ravel()[order], np.arange(len(self.windows) + 1))

    def items(self, windows: np.ndarray) -> set[str]:
        return {name for w in windows for name in self.holders[self.first[w] : self.first[w + 1]]}

    def find(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Window and first word of every occurrence in a training shard.

        A word that no test item holds ends every match, so the index covers the
        stretches between such words that are long enough for a window.
        """
        none = np.zeros(0, np.int64)
        if not len(self.windows) or not len(batch.starts):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, batch.words), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == batch.words, at + 1, 0)
        opens = np.append(True, (symbols[1:] > 0) != (symbols[:-1] > 0)) | np.isin(np.arange(len(symbols)), batch.first)
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(symbols))
        use = (symbols[starts] > 0) & (ends - starts >= self.lengths.min())
        starts, ends = starts[use], ends[use]
        if not len(starts):
            return none, none
        # Each stretch is followed by one separator, numbered 1; words go on from 2.
        lengths = ends - starts + 1
        first = np.cumsum(lengths) - lengths
        origin = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
        text = np.append(symbols, 0)[origin] + 1
        text[first + lengths - 1] = 1
        present = np.zeros(len(self.vocabulary) + 2, bool)
        present[text] = True
        present[0] = True
        shifted = np.where(self.windows > 0, self.windows + 1, 0)
        possible = np.flatnonzero(present[shifted].all(axis=1))
        # Only words of this shard count, so the wavelet matrix stays shallow.
        dense = np.cumsum(present) - 1
        found, places = FMIndex(dense[text]).search(dense[shifted[possible]])
        return possible[found], origin[places]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _finder(phrases: Phrases, cut: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what ``phrases`` hit to the last three columns: words, spans and items.

    With ``cut`` the texts then lose all spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", SHARD_BYTES):
            names = piece.schema.names
            batch = TextBatch(piece.column(names.index("text")), ALPHANUMERIC, fold_case=True)
            windows, places = phrases.find(batch)
            order = np.argsort(places, kind="stable")
            windows, places = windows[order], places[order]
            document = batch.document[places] if len(places) else places
            spans, items = piece.column(len(names) - 2).to_pylist(), piece.column(len(names) - 1).to_pylist()
            for doc in np.unique(document):
                low, high = np.searchsorted(document, [doc, doc + 1])
                starts = places[low:high] - batch.first[doc]
                ends = starts + phrases.lengths[windows[low:high]]
                earlier = list(zip(spans[doc][::2], spans[doc][1::2], strict=True))
                spans[doc] = _merged(earlier + list(zip(starts.tolist(), ends.tolist(), strict=True)))
                items[doc] = sorted({*items[doc], *phrases.items(np.unique(windows[low:high]))})
            new = [pa.array(batch.n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
            columns = [*piece.columns[:-3], *new]
            if cut:
                columns[names.index("text")] = _without(spans, batch, piece.column(names.index("text")))
            yield pa.RecordBatch.from_arrays(columns, names)

    return find


def _without(spans: list[list[int]], batch: TextBatch, column: pa.Array) -> pa.Array:
    """Texts without the bytes from the first to the last word of each span."""
    texts = column.cast(pa.binary()).to_pylist()
    for doc, hit in enumerate(spans):
        if hit:
            words = np.array(hit) + batch.first[doc]
            starts = batch.starts[words[::2]] - batch.offsets[doc]
            ends = batch.ends[words[1::2] - 1] - batch.offsets[doc]
            edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(texts[doc])]
            texts[doc] = b"".join(texts[doc][a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return pa.array(texts, pa.binary()).cast(pa.string())


def find_benchmark(docs: DataFrame, benchmark: DataFrame, cut: bool = False) -> DataFrame:
    """Mark, and with ``cut`` remove, every passage that ``benchmark`` also holds.

    Adds ``n_words``, ``spans`` (first word and end of each merged passage, flat) and
    ``items`` (sorted ids as text) to all columns of ``docs``, replacing columns of those
    names. Null and empty texts have no words. Items without words match nothing; items
    without an id share the empty one.

    Test items are sent to the tasks in blocks of about :data:`BLOCK_BYTES`; a larger
    benchmark takes more passes, not more memory. Between passes the marked rows are
    written to the session's shared folder; only the last copy stays there.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    rows = docs.drop("n_words", "spans", "items")
    added = [("n_words", T.LongType()), ("spans", T.ArrayType(T.LongType())), ("items", T.ArrayType(T.StringType()))]
    schema = T.StructType([*rows.schema.fields, *(T.StructField(n, t) for n, t in added)])
    marked = rows.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<bigint>"), "items": F.array().cast("array<string>")})
    written = None
    for block in range(blocks):
        if block:
            earlier, written = written, write_version(marked, state_path(spark, "benchmark_passes"))
            marked = spark.read.parquet(written)
            if earlier:
                path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(earlier)
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        phrases = Phrases(part["item_id"].tolist(), pa.array(part["text"], pa.string()))
        marked = marked.transform(map_texts, _finder(phrases, cut and block == blocks - 1), schema)
    return marked


def hit_words() -> Column:
    """Words inside the ``spans`` of a row."""
    signed = F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hit = hit_words()
    return find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
