"""The Merkle manifest against a tree built node by node. All texts are made up."""

import hashlib
import zlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.manifest import corpus_manifest, document_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, path string"
TEXTS = [None, "", "Plain Text", "déjà VU 漢字 🙂", "lower", "same", "same"]


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def grow(leaves):
    """The top of a tree and each leaf's siblings, level by level."""
    nodes, proofs = [(h, [i]) for i, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for run in batched(nodes, 16):
            hashes = [h for h, _ in run]
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(hashes[:k]), "".join(hashes[k + 1 :])))
            above.append((hashed(*hashes), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for members in sources.values():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
    trees = {s: grow([leaf_of(r) for r in sources[s]]) for s in names}
    root, tops = grow([trees[s][0] for s in names])
    for name, above in zip(names, tops, strict=True):
        for row, path in zip(sources[name], trees[name][1], strict=True):
            siblings = path + above
            text = row[1]
            if row[0] is not None and text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of((row[0], text, *row[2:]))
            for before, after in siblings:
                node = hashed(before, node, after)
            yield row[0], leaf_of(row), trees[name][0], root, hashed(*(a + b for a, b in siblings)), node, node == root


def rows_of(sizes):
    n = 0
    for source, size in sizes.items():
        for _ in range(size):
            yield n if n % 97 else None, TEXTS[n % len(TEXTS)], "en" if n % 3 else None, source, n % 5, "x", "y"
            n += 1


@pytest.mark.parametrize("sizes", [
    {"only": 1},
    {"one": 17},
    {None: 3, "": 1, "b": 300, "B": 16, "é": 33} | {f"s{i}": 1 for i in range(30)},
], ids=["one row", "a run of one", "many sources"])
def test_proofs_equal_a_tree_built_node_by_node(spark, tmp_path, sizes):
    rows = list(rows_of(sizes))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_unchanged_corpus_is_verified_and_empty_one_has_no_rows(spark):
    docs = spark.createDataFrame(list(rows_of({"a": 40})), SCHEMA)
    assert corpus_manifest(docs).where(~F.col("verified")).count() == 0
    assert corpus_manifest(docs.limit(0)).collect() == []
