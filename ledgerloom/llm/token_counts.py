"""Token counts under a unigram model, without writing any tokens.

The distinct pre-tokens of a batch, in order, form a trie: a pre-token shares the nodes of
the beginning that it has in common with the one before it. The best score of a beginning,
and the tokens it takes, are computed once for each node, level by level, and every
pre-token reads its count at its last node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.pieces import Pieces, default_model, normalised, pre_tokens
from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.textbatches import FINGERPRINT_BYTES, between, mix, scaled, slices

#: Log-probability of spelling a character in bytes, below that of the rarest piece.
UNKNOWN_PENALTY = 10.0


def unigram_scores(scores: np.ndarray) -> np.ndarray:
    """Log-probabilities of pieces.

    A byte-pair model stores the rank of each merge, negated; its pieces are given the
    frequencies that ranks have by Zipf's law. Other models store log-probabilities.
    """
    ranks = scores.min() < -1000
    return -np.log(2.0 - np.maximum(scores, -len(scores))) if ranks else scores


class TrieCounter:
    """Counts the tokens of texts, remembering pre-tokens it has met up to a bound."""

    def __init__(self, pieces: Pieces, keep: int = 2_000_000):
        self.keep, self.lone = keep, pieces.lone_bytes()
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        data = np.frombuffer(b"".join(pieces.text), np.uint8)
        lengths = np.array([len(t) for t in pieces.text])
        ends = np.cumsum(lengths)
        prints = mix(between(scaled(FINGERPRINT_BYTES[data]), ends - lengths, ends))
        order = np.argsort(prints)
        self.pieces, self.scores = prints[order], unigram_scores(pieces.scores)[order]
        self.lengths = np.unique(lengths)
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY

    def forward(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each of some distinct, sorted, non-empty pre-tokens.

        Of segmentations with an equal score the one with the shortest last token counts.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        sums = scaled(FINGERPRINT_BYTES[data])
        # A node is a beginning that the word before does not share; its owner comes first.
        prefix = between(sums, np.repeat(starts, lengths), np.arange(len(data)) + 1)
        depth = np.arange(len(data)) - np.repeat(starts, lengths) + 1
        first_of_text = np.append(data[1:], 0) & 0xC0 != 0x80  # the beginning ends with a whole character
        last = depth == np.repeat(lengths, lengths)
        best = np.full(len(data) + len(words), -np.inf)  # one place more for each word: nothing read yet
        count = np.zeros(len(best), np.int32)
        base = starts + np.arange(len(words))
        best[base] = 0.0
        order = np.argsort(depth, kind="stable")
        levels = np.searchsorted(depth[order], np.arange(1, int(lengths.max()) + 2))
        word = np.repeat(np.arange(len(words)), lengths)
        for level, (low, high) in enumerate(zip(levels[:-1], levels[1:], strict=True), 1):
            at = order[low:high]
            at = at[first_of_text[at] | last[at]]
            if not len(at):
                continue
            new = np.append(True, prefix[at[1:]] != prefix[at[:-1]])
            node = at[new]
            own = word[node]
            top, tokens = np.full(len(node), -np.inf), np.zeros(len(node), np.int32)
            for size in self.lengths[self.lengths <= level]:
                before = base[own] + level - size
                print_ = mix(between(sums, node + 1 - size, node + 1))
                found = np.minimum(np.searchsorted(self.pieces, print_), len(self.pieces) - 1)
                score = np.where(self.pieces[found] == print_, best[before] + self.scores[found], -np.inf)
                better = score > top
                top, tokens = np.where(better, score, top), np.where(better, count[before] + 1, tokens)
            # A character without a piece is spelled in bytes.
            bare = np.flatnonzero(top == -np.inf)
            for size in range(1, min(4, level) + 1):
                begin = node[bare] + 1 - size
                whole = bare[(data[begin] & 0xC0) != 0x80]
                whole = whole[top[whole] == -np.inf]
                before = base[own[whole]] + level - size
                top[whole], tokens[whole] = best[before] + self.unknown, count[before] + size
            place = np.cumsum(new) - 1
            best[base[word[at]] + level], count[base[word[at]] + level] = top[place], tokens[place]
        return count[base + lengths]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        data, edges, first = pre_tokens(normalised(texts), self.lone)
        prints = mix(between(scaled(FINGERPRINT_BYTES[data]), edges[:-1], edges[1:]))
        distinct, example, word = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.keep:
            self.known, self.counts = self.known[:0], self.counts[:0]
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
            example = example[self.known[at] != distinct]
        if len(example):
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(edges[example].tolist(), edges[example + 1].tolist(), strict=True)]
            order = sorted(range(len(words)), key=words.__getitem__)
            counts = self.forward([words[i] for i in order])
            known = np.append(self.known, prints[example[order]])
            sort = np.argsort(known, kind="stable")
            self.known, self.counts = known[sort], np.append(self.counts, counts)[sort]
        if not len(word):
            return np.zeros(len(first) - 1, np.int64)
        each = self.counts[np.searchsorted(self.known, distinct)][word]
        return np.diff(np.append(0, np.cumsum(each, dtype=np.int64))[first])


def _counter(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TrieCounter(pieces)
        for piece in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(counter.count(piece.column(1).fill_null("")))], ["doc_id", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` for every whole text; null and empty texts have 0.

    Other columns are ignored; repeated rows are counted each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(map_texts, _counter(Pieces.load(model_file or default_model())), f"doc_id {kind}, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
