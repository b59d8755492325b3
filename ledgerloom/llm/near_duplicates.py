"""Near-duplicate documents by an exact Jaccard join on word shingles.

Each document's shingles are XOR-hashed into a parity sketch: a shingle that two documents
share cancels out, so the bits in which their sketches differ never outnumber the
shingles in which the documents differ. Documents of a size band cut their shingles into
the same blocks, and each block has a sketch of its own. Similar documents differ in at
most a known number of shingles, so among one block more than that, one is equal: joining
on blocks finds every pair. The bit sketches discard most wrong pairs and the shingles
themselves decide.

Documents with equal shingles count as one from the start. A block that many documents
share proposes a few pairs for each of them rather than all; what the resulting groups
leave open in such a block is then compared sketch by sketch, in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.pieces import ragged
from ledgerloom.llm.tasks import map_texts, release_driver, release_memory
from ledgerloom.llm.textbatches import SPACED, TextBatch, between, mix, scaled, slices
from ledgerloom.operators.components import connected_components
from ledgerloom.plans.warehouse import WorkFiles

SHINGLE = 5
#: Blocks that up to so many documents share propose all their pairs.
SMALL_GROUP = 8
#: Members of a shared block that one task compares with so many others.
PART = 2048
#: One in so many shared blocks is compared before the others.
FIRST_PASS = 16
#: Numbers that ids are hashed to, to leave most texts out of a shuffle. It bounds a broadcast.
ID_SLOTS = 1 << 20
#: Up to this size every shingle is a block; above it blocks hold 1.2 to 2.4 on average.
SINGLE_UP_TO = 64
BLOCK_LOAD = 2.4
FLUSH_KEYS = 1_000_000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and fingerprint of every distinct shingle, ordered by both."""
    batch = TextBatch(texts, SPACED, fold_case=True)
    at, grams = batch.ngrams(SHINGLE)
    short = np.flatnonzero((batch.n_words > 0) & (batch.n_words < SHINGLE))
    whole = mix(between(scaled(batch.words), batch.first[short], batch.first[short + 1]))
    document = np.concatenate([batch.document[at] if len(at) else at, short])
    grams = np.concatenate([grams, whole])
    order = np.lexsort((grams, document))
    document, grams = document[order], grams[order]
    new = np.append(True, (document[1:] != document[:-1]) | (grams[1:] != grams[:-1]))[: len(grams)]
    return document[new], grams[new]


def _set_keys(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D))))
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _sketches(document: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A parity sketch of two to four bits a shingle, at least 64, for each document."""
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1)
    first = np.append(0, np.cumsum(bits))
    spots = first[document] + (grams & (bits[document] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(spots, minlength=first[-1]) & 1).astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((first // 8).astype(np.int32)), pa.py_buffer(packed)])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        document, grams = shingles(piece.column(1))
        first = np.searchsorted(document, np.arange(piece.num_rows + 1))
        sizes = np.diff(first)
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(sizes.astype(np.int64)), pa.array(_set_keys(grams, first)), _sketches(document, grams, sizes)],
            ["doc_id", "n_shingles", "set_key", "sketch"],
        )


def _band(sizes: np.ndarray) -> np.ndarray:
    """Blocks of each document as a power of two; -1 where every shingle is one."""
    return np.where(sizes <= SINGLE_UP_TO, -1, np.ceil(np.log2(np.maximum(sizes, 1) / BLOCK_LOAD)).astype(np.int64))


def block_keys(document: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and key of the blocks that each document is joined on.

    A partner at 80% similarity has at most a quarter more shingles, and the two differ in
    at most a quarter of this document's; one filled block more than that is enough. A
    document whose larger partners may be in the next band has keys for that band too.
    """
    documents, keys = [], []
    own, reach = _band(sizes), _band(sizes + sizes // 4)
    for shift in (0, 1):
        band = own if shift == 0 else reach
        use = np.flatnonzero((sizes > 0) if shift == 0 else (reach != own))
        rows = ragged(np.searchsorted(document, use), sizes[use])
        doc, gram = document[rows], grams[rows]
        if not len(rows):
            continue
        # Fingerprints are in order, so the shingles of a block are neighbours.
        width = band[doc]
        block = np.where(width < 0, gram, gram >> (64 - np.maximum(width, 1)).astype(np.uint64))
        opens = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (block[1:] != block[:-1])))
        value = np.bitwise_xor.reduceat(mix(gram), opens)
        doc, band = doc[opens], width[opens]
        nth = np.arange(len(doc)) - np.searchsorted(doc, doc)
        kept = nth <= sizes[doc] // 4
        documents.append(doc[kept])
        keys.append(mix(value[kept] + band[kept].astype(np.uint64)))
    none = np.zeros(0, np.int64)
    return np.concatenate(documents or [none]), np.concatenate(keys or [none.view(np.uint64)])


def _packed_keys(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of many ``key, set_key`` each, one for every bucket of keys."""

    def pack(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, sets = (np.concatenate(x) for x in zip(*parts, strict=True))
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        keys, sets, bucket = (keys >> np.uint64(32)).astype(np.uint32)[order], sets[order], bucket[order]
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        edges = np.append(first, len(keys)).tolist()
        blobs = [[x[a:b].tobytes() for a, b in zip(edges, edges[1:])] for x in (keys, sets)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[first]), *(pa.array(b, pa.binary()) for b in blobs)], ["bucket", "block_keys", "sets"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts, waiting = [], 0
        for piece in slices(batches, "text"):
            document, grams = shingles(piece.column(0))
            first = np.searchsorted(document, np.arange(piece.num_rows + 1))
            sets = _set_keys(grams, first)
            new = np.zeros(piece.num_rows, bool)  # equal sets have equal keys: once a task is enough
            for row, key in enumerate(sets.tolist()):
                if key not in seen:
                    seen.add(key)
                    new[row] = True
            rows, keys = block_keys(document, grams, np.diff(first))
            rows, keys = rows[new[rows]], keys[new[rows]]
            if len(keys):
                parts.append((keys, sets[rows]))
                waiting += len(keys)
            if waiting >= FLUSH_KEYS:
                yield pack(parts)
                parts, waiting = [], 0
        if parts:
            yield pack(parts)

    return emit


def _propose(table: pa.Table) -> pa.Table:
    """Pairs of sets that share a block, and the members of blocks that many share."""
    keys = np.frombuffer(b"".join(table.column("block_keys").to_pylist()), np.uint32)
    sets = np.frombuffer(b"".join(table.column("sets").to_pylist()), np.int64)
    bucket = table.column("bucket")[0].as_py()
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
    keys, sets = keys[new], sets[new]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(np.append(first, len(keys)))
    pairs = []
    for size in range(2, SMALL_GROUP + 1):
        at = first[counts == size]
        pairs += [np.stack([sets[at + i], sets[at + j]], 1) for i in range(size) for j in range(i + 1, size)]
    big = np.flatnonzero(counts > SMALL_GROUP)
    members = ragged(first[big], counts[big])
    lead = np.repeat(first[big], counts[big])
    rest = members > lead
    pairs += [np.stack([sets[lead[rest]], sets[members[rest]]], 1), np.stack([sets[members[rest] - 1], sets[members[rest]]], 1)]
    pairs = np.unique(np.concatenate(pairs), axis=0)
    shared = keys[members].astype(np.int64) << 31 | bucket
    nothing = pa.nulls(len(members), pa.int64())
    release_memory()
    return pa.table({
        "a": pa.concat_arrays([pa.array(pairs[:, 0]), pa.array(sets[members])]),
        "b": pa.concat_arrays([pa.array(pairs[:, 1]), nothing]),
        "block": pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(shared)]),
    })


def _folded(sketch: bytes, size: int) -> int:
    """A sketch as a number, halves XORed until it has ``size`` bytes."""
    value, length = int.from_bytes(sketch, "little"), len(sketch)
    while length > size:
        length //= 2
        value = (value >> (8 * length)) ^ (value & ((1 << (8 * length)) - 1))
    return value


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches differ in no more bits than similar sets do in shingles."""
    for batch in batches:
        n, m = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("n_a", "n_b"))
        near = (10 * np.minimum(n, m) >= 8 * np.maximum(n, m)).tolist()
        left, right = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("sketch_a", "sketch_b"))
        most = ((n + m) // 9).tolist()
        for i, (a, b) in enumerate(zip(left, right, strict=True)):
            if near[i]:
                size = min(len(a), len(b))
                near[i] = (_folded(a, size) ^ _folded(b, size)).bit_count() <= most[i]
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts with ``100 * intersection >= 80 * union``."""
    for batch in batches:
        for piece in slices(iter([batch]), "text_a", 1 << 19):
            (rows, own), (others, theirs) = shingles(piece.column(2)), shingles(piece.column(3))
            union = np.bincount(rows, minlength=piece.num_rows) + np.bincount(others, minlength=piece.num_rows)
            row, gram = np.append(rows, others), np.append(own, theirs)
            order = np.lexsort((gram, row))
            row, gram = row[order], gram[order]
            both = np.bincount(row[1:][(row[1:] == row[:-1]) & (gram[1:] == gram[:-1])], minlength=piece.num_rows)
            yield piece.select(["a", "b"]).filter(pa.array(100 * both >= 80 * (union - both)))


def _comparer(closest: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the members of one part of a shared block that are in different groups yet.

    Proposes for each member the ``closest`` others by sketch that it may link with. If a
    member has more, the block is returned as well: it isn't settled.
    """

    def compare(table: pa.Table) -> pa.Table:
        sizes, labels = table.column("n_shingles").to_numpy(), table.column("label").to_numpy()
        sides, ids = table.column("side").to_numpy(), table.column("doc_id")
        sketches = table.column("sketch").to_pylist()
        width = min(map(len, sketches))
        bits = np.frombuffer(b"".join(_folded(s, width).to_bytes(width, "little") for s in sketches), np.uint64).reshape(len(sketches), -1)
        # One part is compared with itself, or the first of two parts with the second.
        left, right = np.flatnonzero(sides != 1), np.flatnonzero(sides == 1)
        one, two, more = [], [], False
        for i in left:
            others = left[left > i] if sides[i] == 2 else right
            others = others[labels[others] != labels[i]]
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1)
            n, m = sizes[i], sizes[others]
            may = (apart <= (n + m) // 9) & (10 * np.minimum(n, m) >= 8 * np.maximum(n, m))
            found, apart = others[may], apart[may]
            if len(found) > closest:
                found, more = found[np.argsort(apart, kind="stable")[:closest]], True
            one.append(np.full(len(found), i))
            two.append(found)
        one, two = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (one, two))
        block = pa.array([table.column("block")[0].as_py()] if more else [], pa.int64())
        pairs = [pa.concat_arrays([ids.take(pa.array(x)).combine_chunks(), pa.nulls(len(block), pa.int64())]) for x in (one, two)]
        return pa.table({"a": pairs[0], "b": pairs[1], "block": pa.concat_arrays([pa.nulls(len(one), pa.int64()), block])})

    return compare


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of document ids whose texts are similar enough."""
    def slot(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(ID_SLOTS)).alias("slot")

    needed = pairs.select(slot("a")).union(pairs.select(slot("b"))).distinct()
    texts = docs.select("doc_id", "text", slot("doc_id")).join(F.broadcast(needed), "slot", "left_semi").drop("slot")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").transform(map_texts, _linked, pairs.schema)


def _in_parts(members: DataFrame, blocks: DataFrame) -> GroupedData:
    """Members of those ``blocks`` that hold several groups, dealt so that every two meet in some part."""
    parts = (
        members.groupBy("block").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high").join(blocks, "block").select("block", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    )
    spread = (
        members.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
        .withColumn("side", F.when(F.col("low") == F.col("high"), 2).when(F.col("part") == F.col("low"), 0).otherwise(1))
    )
    return spread.select("block", "low", "high", "side", "doc_id", "n_shingles", "label", "sketch").groupBy("block", "low", "high")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link if at least 80% of the shingles in either are in both. A document's
    shingles are its distinct runs of five words, lower-cased in ASCII, or all its words if
    it has fewer. ``component_id`` is the smallest id that links lead to, its own included.
    Null, empty and blank texts have no shingles and no links. Ids are numbers; rows without
    one stand alone. Other columns are ignored. Work files go to the session's shared folder.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    work = WorkFiles(spark, "near_duplicates")
    keep = work.keep

    def side(name: str) -> DataFrame:
        columns = {"set_key": f"set_{name}", "doc_id": name, "n_shingles": f"n_{name}", "sketch": f"sketch_{name}"}
        return sets.select(*(F.col(c).alias(to) for c, to in columns.items()))

    rows = keep(docs.transform(map_texts, _describe, "doc_id long, n_shingles long, set_key long, sketch binary"), "documents")
    sets = keep(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "sets",
    )
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.where("doc_id is not null").select("text").transform(map_texts, _packed_keys(buckets), "bucket int, block_keys binary, sets binary")
    proposed = keep(packed.groupBy("bucket").applyInArrow(_propose, "a long, b long, block long"), "proposed")

    pairs = proposed.where("b is not null").select(F.col("a").alias("set_a"), F.col("b").alias("set_b")).distinct()
    pairs = pairs.join(side("a"), "set_a").join(side("b"), "set_b").transform(map_texts, _may_link, "a long, b long")
    links = keep(_verified(keep(pairs, "pairs"), docs), "links")
    labels = connected_components(links)

    # Blocks of many documents: compare what is still in different groups, closest first. A
    # first pass over some blocks joins most members, which then need no more comparing.
    shared = keep(proposed.where("b is null").select(F.col("a").alias("set_key"), "block").join(sets, "set_key"), "shared")
    work.drop("proposed", "pairs")
    every = shared.select("block").distinct()
    blocks, closest, first_pass = every.where(F.pmod(F.xxhash64("block"), F.lit(FIRST_PASS)) == 0), 2, True
    while True:
        release_driver(spark)
        members = shared.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        members = keep(members.withColumn("label", F.coalesce("label", "doc_id")), "members")
        compared = keep(_in_parts(members, blocks).applyInArrow(_comparer(closest), "a long, b long, block long"), "compared")
        work.drop("members")
        found = keep(_verified(compared.where("a is not null").select("a", "b").distinct(), docs), "links")
        if found.head(1):
            links = links.unionAll(found)
            labels = connected_components(links)
        if first_pass:
            blocks, first_pass = every, False
            continue
        blocks = compared.where("block is not null").select("block").distinct()
        if not blocks.head(1):
            break
        closest *= 256

    work.drop("links", "shared", "compared")
    release_driver(spark)
    roots = sets.select("set_key", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    roots = roots.select("set_key", F.coalesce("label", "doc_id").alias("root"))
    return rows.join(roots, "set_key", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("root")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
