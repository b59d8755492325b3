"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers encode the same bytes, so their tokens can be merged like two sorted lists of
end positions. Wherever both end at once the text is cut; the tokens between two cuts form a
group, and every token of one side in it is linked with every one of the other.

Texts are merged in lockstep: all texts of a batch, cut into lanes of about :data:`LANE` tokens,
advance together as one numpy vector, and lanes that are done leave it.

How many documents hold a linked pair of ids is counted over the whole corpus. The pairs that
are found in many documents are few, whatever the size of the corpus, so they are sent to all
tasks; only the rest is joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.pieces import SPACE_MARK, default_model, ragged
from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.textbatches import slices
from ledgerloom.plans.warehouse import new_version_id
from ledgerloom.session import state_path

BYTE_MODEL_FILE = "byte_bpe_50k.json"
LANE = 64
CHUNK = 1 << 18  # longer texts are encoded in parts of about so many characters
SLICE_TOKENS = 1 << 18
#: Pairs that are sent to all tasks, at 17 bytes each.
COMMON_PAIRS = 1 << 19
#: Distinct pairs that a task counts before it hands them on.
HELD_PAIRS = 1 << 20

# The byte-level vocabulary's words: contractions, letters, digits, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The regular expression engine of tiktoken recurses over white space, up to its stack's end.
_LONG_SPACE = re.compile(r"\s{10000}")
_BREAK = re.compile(r"(?<=\S) (?=\S)")

LISTS = ("a", "b", "a_sizes", "b_sizes")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "


def default_byte_model() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL_FILE)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Bytes that print stand for themselves, the others for the letters from U+0100 on.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokens:
    """The bytes of every id of a tokenizer."""

    text: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, text: list[bytes]) -> Tokens:
        return cls(np.array([*text, b""], object)[:-1], np.array([len(t) for t in text], np.int64))


class ByteTokenizer:
    """A byte-level BPE vocabulary from a ``tokenizers`` file, without its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        letters = _byte_letters()
        ids = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        spelled = {bytes(letters[c] for c in t): i for t, i in ids.items()}
        self._fast = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=spelled, special_tokens={})
        self._path = path
        text = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for t, i in spelled.items():
            text[i] = t
        self.tokens = Tokens.of(text)

    @cached_property
    def _any(self) -> Tokenizer:
        model = Tokenizer.from_file(self._path)
        model.encode_special_tokens = True
        return model

    def encode(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self._any.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokenizer:
    """A SentencePiece vocabulary. It puts the space in front of a text itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = Tokens.of([
            bytes([int(p[1:-1], 16)]) if self._model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
            for i, p in enumerate(pieces)
        ])

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text[1:])


@cache
def _tokenizers(byte_model: str, piece_model: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_model), PieceTokenizer(piece_model)


def _chunks(text: str) -> Iterator[str]:
    """Parts of a long text, cut before single spaces, which no token of either side spans."""
    start = 0
    while len(text) - start > CHUNK and (found := _BREAK.search(text, start + CHUNK)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def _encoded(text: str | None, tokenizer: ByteTokenizer | PieceTokenizer) -> np.ndarray | None:
    """The ids of a space and ``text``, or None if they don't spell it."""
    if not text:
        return None
    ids = []
    for part in _chunks(" " + text):
        found = tokenizer.encode(part)
        if b"".join(tokenizer.tokens.text[found].tolist()) != part.encode():
            return None
        ids.append(np.array(found, np.int64))
    return np.concatenate(ids)


def _lanes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of the lanes on both sides, each right after a common end, and the ends."""
    first = np.arange(LANE, len(a), LANE)
    at, seeking = first - 1, np.arange(len(first))
    same = np.zeros(len(first), np.int64)
    for _ in range(LANE):  # a lane that finds no common end joins the one before
        there = np.searchsorted(b, a[at[seeking]])
        found = b[there] == a[at[seeking]]
        same[seeking[found]] = there[found] + 1
        seeking = seeking[~found]
        if not len(seeking):
            break
        at[seeking] += 1
        seeking = seeking[at[seeking] < len(a)]
    kept = (same > 0) & (same < len(b))
    return np.concatenate([[0], at[kept] + 1, [len(a)]]), np.concatenate([[0], same[kept], [len(b)]])


def merge(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens that overlap, and which of them are followed by a cut.

    ``a`` and ``b`` are the rising end positions of both sides' tokens; the last ones are equal.
    Returns the links' token numbers on both sides and a mark for common ends, in no order.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    starts_a, starts_b = _lanes(a, b)
    i, j, end = starts_a[:-1], starts_b[:-1], starts_a[1:]
    links = []
    while len(i):
        x, y = a[i], b[j]
        links.append((i, j, x == y))
        i, j = i + (x <= y), j + (y <= x)
        going = i < end
        if not going.all():
            i, j, end = i[going], j[going], end[going]
    return tuple(np.concatenate(x) for x in zip(*links, strict=True))


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists of numbers as bytes, the lowest of all numbers first, so that they compress well."""
    parts = (values[x:y].astype("<i4").view(np.uint8).reshape(-1, 4) for x, y in zip(offsets[:-1], offsets[1:], strict=True))
    return pa.array([p.T.tobytes() for p in parts], pa.binary())


def _unpacked(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of :func:`_packed` lists, and where each list starts."""
    parts = [np.frombuffer(p, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel() for p in lists.to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *parts]), np.cumsum([0, *map(len, parts)])


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _aligner(byte_model: str, piece_model: str, lists: Callable[[np.ndarray, np.ndarray], pa.Array]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = _tokenizers(byte_model, piece_model)
        size_a, size_b = len(side_a.tokens.text), len(side_b.tokens.text)
        names = [str(i).encode() for i in range(max(size_a, size_b))]
        # How an id is written: followed by another of its group, or last on its side.
        written = np.array([n + end for count, ends in ((size_a, b",|"), (size_b, b",;")) for n in names[:count] for end in (ends[:1], ends[1:])], object)
        for batch in slices(batches, "text"):
            ids = []
            for text in batch.column("text").to_pylist():
                one = _encoded(text, side_a)
                two = None if one is None else _encoded(text, side_b)
                ids.append((one, two) if two is not None else (np.zeros(0, np.int64),) * 2)
            counts = np.array([[len(x), len(y)] for x, y in ids]).reshape(-1, 2)
            (a, b), (first_a, first_b) = (np.concatenate(x) for x in zip(*ids, strict=True)), np.vstack([[0, 0], counts.cumsum(axis=0)]).T
            i, j, cut = merge(side_a.tokens.sizes[a].cumsum(), side_b.tokens.sizes[b].cumsum())
            last_a, last_b = np.sort(i[cut]), np.sort(j[cut])
            sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
            groups = np.searchsorted(last_a, first_a)
            links = np.concatenate([[0], np.cumsum(sizes_a * sizes_b)])[groups]

            # Each group is written as its ids of one side and then of the other.
            order = np.empty(len(a) + len(b), np.int64)
            ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            ends[0][last_a], ends[1][last_b] = 1, 1
            order[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = 2 * a + ends[0]
            order[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = 2 * (size_a + b) + ends[1]
            hashes = [
                hashlib.sha256(b"".join(written[order[x:y]].tolist())[:-1]).hexdigest() if y > x else ""
                for x, y in np.lib.stride_tricks.sliding_window_view(first_a + first_b, 2)
            ]

            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x) for x in (counts[:, 0], counts[:, 1], np.diff(groups), np.diff(links), hashes)),
                 lists(a, first_a), lists(b, first_b), lists(sizes_a, groups), lists(sizes_b, groups)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "a_sizes", "b_sizes"],
            )

    return align


def _align(docs: DataFrame, byte_model: str | None, piece_model: str | None, lists: Callable, kind: str) -> DataFrame:
    align = _aligner(byte_model or default_byte_model(), piece_model or default_model(), lists)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, align, ALIGNED + ", ".join(f"{c} {kind}" for c in LISTS))


def align_tokens(docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Encode every text with both tokenizers and align their tokens.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, a, b, a_sizes, b_sizes``.
    ``a`` and ``b`` are the ids of the byte-level and of the SentencePiece vocabulary, for the
    text with a space in front; ``a_sizes`` and ``b_sizes`` say how many of them are in each
    group. The names of special tokens are plain text. ``groups_sha256`` is the hash of all
    groups, written as ``a,a|b;a|b,b``.

    Null and empty texts, and texts that a tokenizer doesn't keep byte for byte, have no tokens
    and an empty ``groups_sha256``. Other columns are ignored; repeated rows are kept.
    """
    return _align(docs, byte_model, piece_model, _lists, "array<int>")


def _distinct(ids: np.ndarray, sizes: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with their number and the groups' new sizes, where an id stands once in a long group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    key = np.where(long[group], ids, -1 - np.arange(len(ids)))
    order = np.lexsort((key, group))
    new = np.ones(len(ids), bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(group[order]) != 0)
    starts = np.flatnonzero(new)
    return ids[order][starts], np.diff(starts, append=len(ids)), np.bincount(group[order][starts], minlength=len(sizes))


def _linked(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """``a * width + b`` of linked ids, the document they are in, and how often they are linked there.

    Comes in slices of whole documents with the first one's number; a pair stands once per document.
    """
    (a, at_a), (b, at_b), (sizes_a, groups), (sizes_b, _) = (_unpacked(batch.column(c)) for c in LISTS)
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at_a, at_a[row] + SLICE_TOKENS, "right")) - 1)
        n_a, n_b = sizes_a[groups[row] : groups[end]], sizes_b[groups[row] : groups[end]]
        ids_a, ids_b = a[at_a[row] : at_a[end]], b[at_b[row] : at_b[end]]
        times_a = times_b = None
        if len(n_a) and (n_a * n_b).max() > LANE:
            long = n_a * n_b > LANE
            (ids_a, times_a, n_a), (ids_b, times_b, n_b) = _distinct(ids_a, n_a, long), _distinct(ids_b, n_b, long)
        document = np.repeat(np.arange(end - row), np.diff(groups[row : end + 1]))
        pairs = n_a * n_b
        nth = ragged(np.zeros(len(pairs), np.int64), pairs)
        wide = np.repeat(n_b, pairs)
        x = nth // wide
        y = nth - x * wide + np.repeat(n_b.cumsum() - n_b, pairs)
        x += np.repeat(n_a.cumsum() - n_a, pairs)
        key = (ids_a[x] * width + ids_b[y]) * (end - row) + np.repeat(document, pairs)
        if times_a is None:
            key.sort()
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            links = np.diff(starts, append=len(key))
        else:
            order = np.argsort(key)
            key = key[order]
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            links = np.add.reduceat((times_a[x] * times_b[y])[order], starts)
        pair, document = np.divmod(key[starts], end - row)
        yield pair, document, links, row
        row = end


def _counter(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held), pa.array(docs)], ["pair", "docs"])

        held, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for pair, _, _, _ in _linked(batch, width):
                starts = np.flatnonzero(np.diff(pair, prepend=-1))
                every = np.concatenate([held, pair[starts]])
                held, where = np.unique(every, return_inverse=True)
                docs = np.bincount(where, np.concatenate([docs, np.diff(starts, append=len(pair))]), len(held)).astype(np.int64)
                if len(held) > HELD_PAIRS:
                    yield rows()
                    held, docs = held[:0], docs[:0]
        yield rows()

    return count


def _scorer(width: int, common):
    """Sums over the links of each document, and the links whose pair isn't ``common``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = common.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for pair, document, links, first in _linked(batch, width):
                starts = np.flatnonzero(np.diff(pair, prepend=-1))
                at = np.minimum(np.searchsorted(pairs, pair[starts]), len(pairs) - 1)
                known = pairs[at] == pair[starts] if len(pairs) else np.zeros(len(starts), bool)
                at, known = (np.repeat(x, np.diff(starts, append=len(pair))) for x in (at, known))
                rare = ~known
                at, counted, of = at[known], links[known], document[known]
                n = int(document.max(initial=-1)) + 1
                sums = [np.bincount(of, counted * x[at], n).astype(np.int64) for x in (docs, best)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([rows[first : first + n], rows[first + document[rare]]])),
                     pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(pair[rare])]),
                     pa.array(np.concatenate([np.zeros(n, np.int64), links[rare]])),
                     *(pa.array(np.concatenate([x, np.zeros(rare.sum(), np.int64)])) for x in sums)],
                    ["row", "pair", "links", "count_sum", "n_best"],
                )

    return score


def score_alignment(docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Align as :func:`align_tokens` and weigh each text's links by how common they are.

    Returns the numbers of :func:`align_tokens` with ``n_best`` and ``count_sum``, without the
    tokens. A pair of ids counts once for every row that links it. ``count_sum`` adds up the counts of
    all links of a row; ``n_best`` is how many links have the highest count of their ``a``,
    ties included. Work files go to the session's shared folder.
    """
    spark = docs.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(state_path(spark, "token_alignment", name), new_version_id())
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    aligned = _align(docs, byte_model, piece_model, _packed, "binary")
    stored = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    width = 1 << 24  # every id is below
    tokens = stored.where("n_links > 0").select("row", *LISTS)
    counts = keep(tokens.transform(map_texts, _counter(width), "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")), "counts")
    # One row per id of the vocabulary at most.
    of = F.expr(f"pair div {width}").alias("a")
    top = counts.groupBy(of).agg(F.max("docs").alias("most"))
    counts = counts.withColumn("a", of).join(F.broadcast(top), "a").select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))

    # No more than COMMON_PAIRS pairs can each have this share of all documents' pairs.
    share = (counts.agg(F.sum("docs")).first()[0] or 0) / COMMON_PAIRS
    common = counts.where(F.col("docs") > share).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("pair", "docs", "best")))
    scored = tokens.transform(map_texts, _scorer(width, common), "row long, pair long, links long, count_sum long, n_best long")
    scored = keep(scored, "scored")
    rare = scored.where("pair is not null").select("row", "pair", "links").join(counts.where(F.col("docs") <= share), "pair")
    rare = rare.select("row", (F.col("links") * F.col("docs")).alias("count_sum"), (F.col("links") * F.col("best")).alias("n_best"))
    sums = scored.where("pair is null").select("row", "count_sum", "n_best").unionByName(rare)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return stored.drop(*LISTS).join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both vocabularies line up in every document."""
    return score_alignment(spark.read.parquet(f"{folder}/documents.parquet"))
