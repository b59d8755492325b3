"""Vectorised words, lines and n-gram fingerprints of batches of text.

Operators that look at every word of a corpus receive Arrow batches and work on the
UTF-8 bytes of many documents at once: one table lookup marks word bytes, one running
sum fingerprints every word. Nothing here depends on Spark; memory is bounded by
:data:`SLICE_BYTES` of text, or one document if that is longer.

Fingerprints are 64-bit polynomials over random byte values. Equal text always has an
equal fingerprint, in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
FINGERPRINT_BYTES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_BLOCK = 4096
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.empty(count, np.uint64)
    value = 1
    for i in range(count):
        out[i] = value
        value = value * base % 2**64
    return out


_INVERSE = pow(_BASE, -1, 2**64)
_SMALL, _SMALL_INV = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)
_LARGE, _LARGE_INV = (_powers(pow(b, _BLOCK, 2**64), _BLOCK) for b in (_BASE, _INVERSE))


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


#: Bytes of words that are split at white space only.
SPACED = ~_table(b" \t\n\v\f\r")
#: Bytes of words made of ASCII letters and digits, and of all other scripts.
ALPHANUMERIC = _table(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX
    values ^= values >> np.uint64(29)
    return values


def scaled(values: np.ndarray) -> np.ndarray:
    """Running sums of ``values[i] * base**i``, starting with 0."""
    n = len(values)
    out = np.zeros(n + 1, np.uint64)
    blocks = -(-n // _BLOCK)
    large = _LARGE[:blocks] if blocks <= _BLOCK else _powers(int(_LARGE[1]), blocks)
    powers = np.multiply.outer(large, _SMALL).ravel()[:n]
    np.cumsum(np.multiply(values, powers, out=powers), out=out[1:])
    return out


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial of each stretch, independent of where it starts."""
    high = starts // _BLOCK
    top = int(high.max(initial=0)) + 1
    large = _LARGE_INV if top <= _BLOCK else _powers(int(_LARGE_INV[1]), top)
    return (sums[ends] - sums[starts]) * large[high] * _SMALL_INV[starts % _BLOCK]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        offsets = text_buffers(batch.column(batch.schema.get_field_index(column)))[1]
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets; null is no text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class TextBatch:
    """The words and lines of some texts. ``word_bytes`` says which bytes form words.

    ``starts`` and ``ends`` are byte positions of words in ``data``; document ``i`` has
    the words ``first[i]`` to ``first[i + 1]`` and the bytes ``offsets[i]`` to
    ``offsets[i + 1]``. With ``fold_case`` A-Z count as a-z in fingerprints.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = SPACED, fold_case: bool = False):
        self.data, self.offsets = text_buffers(texts)
        self.fold_case = fold_case
        inside = word_bytes[self.data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        begin[cuts] = inside[cuts]
        end[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def _sums(self) -> np.ndarray:
        values = FINGERPRINT_BYTES.copy()
        if self.fold_case:
            values[0x41:0x5B] = values[0x61:0x7B]
        return scaled(values[self.data])

    @cached_property
    def words(self) -> np.ndarray:
        """A fingerprint for each word."""
        return mix(between(self._sums, self.starts, self.ends))

    @cached_property
    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self)), self.n_words)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each document."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of each line; every document has one at least."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        counts = np.diff(np.searchsorted(breaks, self.offsets)) + 1
        document = np.repeat(np.arange(len(self)), counts)
        ends = np.append(starts[1:] - 1, len(self.data))
        last = np.cumsum(counts) - 1
        ends[last] = self.offsets[1:]
        return starts, ends, document

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A fingerprint for each stretch of bytes."""
        return mix(between(self._sums, starts, ends))

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each run of ``size`` words within a document."""
        at = np.arange(max(0, len(self.words) - size + 1))
        at = at[at + size <= self.first[1:][self.document[at]]]
        return at, mix(between(scaled(self.words), at, at + size))
