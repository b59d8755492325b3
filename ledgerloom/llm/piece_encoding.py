"""SentencePiece encoding and decoding of whole texts, many at a time.

The distinct pre-tokens of a batch are joined into one text and indexed with a suffix
array. A binary search for each piece finds everywhere it occurs; these occurrences are
the edges of a graph over text positions. Edges are taken in order of where they end, and
an edge is kept if its piece can follow the piece that reached its start. For byte-pair
models exactly one edge into each position can, and following them back from the end of a
pre-token gives the same ids as merging pairs one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.pieces import Pieces, default_model, normalised, pre_tokens, ragged
from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.textbatches import FINGERPRINT_BYTES, between, mix, scaled, slices

_CHUNK = 8  # bytes compared at once
_END = 0xFF  # between pre-tokens; no UTF-8 text holds it
_NONE = -1  # a character that no piece spells
_KEPT_PAIRS = 1 << 20


class PairMerger:
    """Merges neighbours by score, one string at a time; also says how a piece is built."""

    def __init__(self, pieces: Pieces):
        self.number = {text: n for n, text in enumerate(pieces.text)}
        self.scores = pieces.scores.tolist()

    def merge(self, text: bytes, whole: int = -1) -> list[bytes]:
        """The symbols left when no two neighbours form a piece. ``whole`` is not formed."""
        parts: list[bytes | None] = [c.encode() for c in text.decode()]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, bytes]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                n = self.number.get(joined, whole)
                if n != whole:
                    heapq.heappush(waiting, (-self.scores[n], left, joined))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            if parts[left] is None or after[left] >= len(parts) or parts[left] + parts[after[left]] != joined:
                continue
            right = after[left]
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]


class PieceGraph:
    """Encodes distinct pre-tokens of one vocabulary. Pieces are numbered as in :class:`Pieces`."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.merger = PairMerger(pieces)
        number, count = self.merger.number, len(pieces.text)
        # The two parts that each piece is merged from last; a character has none.
        self.left, self.right = np.full(count, _NONE), np.full(count, _NONE)
        for n, text in enumerate(pieces.text):
            parts = self.merger.merge(text, whole=n) if len(text) > 1 else []
            if len(parts) == 2:
                self.left[n], self.right[n] = number[parts[0]], number[parts[1]]
        joins = [
            (number[text[:cut]] * count + number[text[cut:]], n)
            for n, text in enumerate(pieces.text) for cut in range(1, len(text))
            if text[:cut] in number and text[cut:] in number
        ]
        self.join_keys, self.join_pieces = (np.array(x) for x in zip(*sorted(joins), strict=True)) if joins else (np.zeros(1, int) - 1, np.zeros(1, int))
        self.order = np.append(-pieces.scores, np.inf)  # merged earlier is lower; no piece is never
        self.known_pairs, self.known_answers = np.full(_KEPT_PAIRS, _NONE), np.zeros(_KEPT_PAIRS, bool)

        self.lengths = np.array([len(t) for t in pieces.text])
        self.by_text = np.argsort(np.array(pieces.text, object), kind="stable")
        width = -(-int(self.lengths.max()) // _CHUNK)
        padded = np.array(pieces.text, f"S{width * _CHUNK}")[self.by_text]
        self.low = padded.view(">u8").reshape(-1, width).astype(np.uint64)
        filled = np.frombuffer(b"".join(pieces.text[n].ljust(width * _CHUNK, b"\xff") for n in self.by_text), ">u8")
        self.high = filled.reshape(-1, width).astype(np.uint64)

    def _follows(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging would leave ``first`` and ``second`` side by side.

        The later merge of the two is undone again and again. If the parts that touch
        would have been merged before it, the pair cannot stand.
        """
        count = len(self.pieces.text)
        fine = np.ones(len(first), bool)
        first, second, rows = first.copy(), second.copy(), np.arange(len(first))
        # Equal scores are merged from the left: the right part must be strictly earlier.
        limit_left, limit_right = np.full(len(first), np.inf), np.full(len(first), np.inf)
        while len(rows):
            key = first * count + second
            at = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            joined = np.where(self.join_keys[at] == key, self.order[self.join_pieces[at]], np.inf)
            broken = (joined < limit_left) & (joined <= limit_right) & (joined < np.inf)
            fine[rows[broken]] = False
            undo_first = self.right[first] >= 0
            undo_second = self.left[second] >= 0
            later = np.where(undo_first, self.order[first], -np.inf) >= np.where(undo_second, self.order[second], -np.inf)
            undo_first &= later
            undo_second &= ~later
            limit_left = np.where(undo_first, self.order[first], limit_left)
            limit_right = np.where(undo_second, self.order[second], limit_right)
            first, second = np.where(undo_first, self.right[first], first), np.where(undo_second, self.left[second], second)
            go = ~broken & (undo_first | undo_second)
            rows, first, second, limit_left, limit_right = (x[go] for x in (rows, first, second, limit_left, limit_right))
        return fine

    def follows(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """:meth:`_follows`, with answers kept; a character without a piece follows anything."""
        pair = first * len(self.pieces.text) + second
        spot = (pair * 0x9E3779B1 >> 7) % _KEPT_PAIRS
        new = np.flatnonzero((self.known_pairs[spot] != pair) & (first >= 0) & (second >= 0))
        out = self.known_answers[spot] | (first < 0) | (second < 0)
        if len(new):
            _, one, same = np.unique(pair[new], return_index=True, return_inverse=True)
            answers = self._follows(first[new[one]], second[new[one]])
            self.known_pairs[spot[new[one]]] = pair[new[one]]
            self.known_answers[spot[new[one]]] = answers
            # Two pairs may share a spot; the one stored last must own the answer.
            lost = self.known_pairs[spot[new[one]]] != pair[new[one]]
            self.known_pairs[spot[new[one]][lost]] = _NONE
            out[new] = answers[same]
        return out

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every piece in ``data``, from a suffix array of its first bytes."""
        width = self.low.shape[1]
        room = np.append(data, np.zeros(width * _CHUNK, np.uint8))
        chunk = np.zeros(len(data) + (width - 1) * _CHUNK, np.uint64)
        for k in range(_CHUNK):
            chunk = chunk << np.uint64(8) | room[k : k + len(chunk)]
        order = np.argsort(chunk[: len(data)])
        key = chunk[order]
        # Suffixes that agree so far are ordered by the bytes that follow.
        rows = np.flatnonzero(np.append(key[1:] == key[:-1], False) | np.append(False, key[1:] == key[:-1]))
        group = np.cumsum(np.append(True, key[1:] != key[:-1]))[rows]
        for k in range(1, width):
            if not len(rows):
                break
            after = chunk[order[rows] + k * _CHUNK]
            sort = np.lexsort((after, group))
            order[rows] = order[rows][sort]
            after, group = after[sort], group[sort]
            same = (after[1:] == after[:-1]) & (group[1:] == group[:-1])
            tied = np.append(same, False) | np.append(False, same)
            group = np.cumsum(np.append(True, ~same))[tied]
            rows = rows[tied]
        low, high = np.searchsorted(key, self.low[:, 0]), np.searchsorted(key, self.high[:, 0], "right")
        long = np.flatnonzero((self.lengths[self.by_text] > _CHUNK) & (high > low))
        for bound, edge, side in ((self.low, low, False), (self.high, high, True)):
            a, b = low[long].copy(), high[long].copy()
            if side:
                a = first_found
            while (open_ := a < b).any():
                middle = (a + b) // 2
                less, equal = np.zeros(len(long), bool), np.ones(len(long), bool)
                for k in range(width):
                    own = chunk[order[np.minimum(middle, len(order) - 1)] + k * _CHUNK]
                    less |= equal & (own < bound[long, k])
                    equal &= own == bound[long, k]
                before = (less | equal) if side else less
                a, b = np.where(open_ & before, middle + 1, a), np.where(open_ & ~before, middle, b)
            if side:
                low[long], high[long] = first_found, a
            else:
                first_found = a
        counts = np.maximum(high - low, 0)
        return order[ragged(low, counts)], np.repeat(self.by_text, counts)

    def encode(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pre-tokens at ``starts`` of ``data``, one after another, and how many each has."""
        spots = np.cumsum(lengths + 1) - lengths - 1
        text = np.full(int((lengths + 1).sum()), _END, np.uint8)
        text[ragged(spots, lengths)] = data[ragged(starts, lengths)]
        begins, piece = self.occurrences(text)
        ends = begins + self.lengths[piece]
        # Characters without a piece of their own get an edge as well.
        letters = np.flatnonzero(((text & 0xC0) != 0x80) & (text != _END))
        stops = letters + 1 + (text[letters] >= 0xC0) + (text[letters] >= 0xE0) + (text[letters] >= 0xF0)
        single = np.zeros(len(text) + 1, bool)
        width = np.zeros(len(text) + 1, np.int64)
        width[letters] = stops - letters
        single[begins[width[begins] == ends - begins]] = True
        bare = ~single[letters]
        begins, ends = np.append(begins, letters[bare]), np.append(ends, stops[bare])
        piece = np.append(piece, np.full(int(bare.sum()), _NONE))

        word = np.searchsorted(spots, begins, "right") - 1
        reach = ends - spots[word]
        order = np.argsort(reach, kind="stable")
        begins, ends, piece = begins[order], ends[order], piece[order]
        at_start = begins == spots[word[order]]
        steps = np.searchsorted(reach[order], np.arange(1, int(lengths.max(initial=0)) + 2))
        last, back = np.full(len(text) + 1, _NONE), np.zeros(len(text) + 1, np.int64)
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            if high > low:
                good = at_start[low:high] | self.follows(last[begins[low:high]], piece[low:high])
                last[ends[low:high][good]] = piece[low:high][good]
                back[ends[low:high][good]] = begins[low:high][good]

        # Walk back from the end of every pre-token, all at once.
        place, rows, found = spots + lengths, np.arange(len(spots)), []
        while len(rows):
            found.append((rows, back[place], last[place]))
            place = back[place]
            more = place > spots[rows]
            rows, place = rows[more], place[more]
        rows, begins, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(begins)
        rows, begins, piece = rows[order], begins[order], piece[order]
        spelled_bytes = np.where(piece >= 0, 1, width[begins])
        ids = np.repeat(self.pieces.ids[piece], spelled_bytes)
        raw = np.repeat(piece < 0, spelled_bytes)
        ids[raw] = self.pieces.byte_ids[text[ragged(begins, spelled_bytes)[raw]]]
        return ids, np.bincount(rows, spelled_bytes, len(spots)).astype(np.int64)


class PieceEncoder:
    """Encodes texts, remembering the pre-tokens it has met up to a bound."""

    def __init__(self, pieces: Pieces, keep: int = 1_000_000):
        self.graph, self.keep, self.lone = PieceGraph(pieces), keep, pieces.lone_bytes()
        self._forget()

    def _forget(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        self.ids = np.zeros(0, np.int32)

    def _spaced(self, text: bytes) -> list[int]:
        """Runs of spaces have pieces of equal score, whose order only merging itself gives."""
        pieces, merger = self.graph.pieces, self.graph.merger
        out: list[int] = []
        for part in merger.merge(text):
            n = merger.number.get(part)
            out += [int(pieces.ids[n])] if n is not None else pieces.byte_ids[list(part)].tolist()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the first of each."""
        data, edges, first = pre_tokens(normalised(texts), self.lone)
        starts, lengths = edges[:-1], np.diff(edges)
        prints = mix(between(scaled(FINGERPRINT_BYTES[data]), starts, edges[1:]))
        distinct, example, word = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.keep:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = example[self.known[at] != distinct] if len(self.known) else example
        if len(new):
            spaced = (lengths[new] > 1) & (data[starts[new]] == 0x20) & (data[np.minimum(starts[new] + 1, len(data) - 1)] == 0x20)
            plain, runs = new[~spaced], new[spaced]
            ids, counts = self.graph.encode(data, starts[plain], lengths[plain])
            extra = [self._spaced(data[starts[i] : edges[i + 1]].tobytes()) for i in runs]
            ids = np.concatenate([ids, *(np.array(e, np.int64) for e in extra)]).astype(np.int32)
            counts = np.append(counts, np.array([len(e) for e in extra], np.int64))
            places = np.stack([len(self.ids) + np.cumsum(counts) - counts, counts], 1)
            self.ids = np.append(self.ids, ids)
            known = np.append(self.known, prints[np.append(plain, runs)])
            order = np.argsort(known, kind="stable")
            self.known, self.places = known[order], np.concatenate([self.places, places])[order]
        begin, count = self.places[np.searchsorted(self.known, distinct)][word].T if len(word) else np.zeros((2, 0), np.int64)
        return self.ids[ragged(begin, count)], np.append(0, np.cumsum(count))[first]


class PieceDecoder:
    def __init__(self, pieces: Pieces):
        self.text = [b""] * pieces.size
        for i, text in zip(pieces.ids.tolist(), pieces.text, strict=True):
            self.text[i] = text
        for byte, i in enumerate(pieces.byte_ids.tolist()):
            if i:
                self.text[i] = bytes([byte])

    def decode(self, ids: list[int]) -> bytes:
        """The text of some ids, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids))[1:]


def _encoder(pieces: Pieces, check: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = PieceEncoder(pieces), PieceDecoder(pieces)
        for piece in slices(batches, "text"):
            texts = piece.column(piece.schema.get_field_index("text"))
            ids, first = encoder.encode(texts.fill_null(""))
            columns = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))]
            names = ["piece_ids"]
            if check:
                plain = ids.tolist()
                given = texts.cast(pa.binary()).to_pylist()
                same = [decoder.decode(plain[a:b]) == (t or b"") for a, b, t in zip(first, first[1:], given, strict=False)]
                columns.append(pa.array(same))
                names.append("lossless")
            yield pa.RecordBatch.from_arrays([*piece.columns, *columns], [*piece.schema.names, *names])

    return encode


def encode_pieces(docs: DataFrame, model_file: str | None = None, check: bool = False) -> DataFrame:
    """Add ``piece_ids``, the ids of each whole text, to all columns.

    Null and empty texts have none. With ``check`` the ids are decoded again and
    ``lossless`` says whether that gives the text back; only a text that holds the
    vocabulary's own mark for a space does not. Columns of these names are replaced.
    """
    rows = docs.drop("piece_ids", "lossless")
    added = {"piece_ids": F.array().cast("array<int>")} | ({"lossless": F.lit(True)} if check else {})
    return rows.transform(map_texts, _encoder(Pieces.load(model_file or default_model()), check), rows.withColumns(added).schema)


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``piece_ids``, to all columns; null ids give null."""
    rows = encoded.drop("decoded")
    pieces = Pieces.load(model_file or default_model())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(pieces)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("piece_ids")).to_pylist()
            texts = [None if i is None else decoder.decode(i).decode(errors="replace") for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return rows.transform(map_texts, decode, rows.withColumn("decoded", F.lit("")).schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, check=True).select("doc_id", F.size("piece_ids").alias("n_pieces"), "lossless", "piece_ids")
