"""Token alignment against sets of end positions, text by text. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerloom.llm import token_alignment
from ledgerloom.llm.pieces import default_model
from ledgerloom.llm.token_alignment import _byte_letters, align_tokens, default_byte_model, document_alignment, merge

ODD = [
    None, "", " ", "\n\n", "a", "Ünïcode — 漢字 🙂", "▁ is kept by one side only", "<|endoftext|> and </s> are text", "tab\tand  two spaces ",
    "x" * 3000, " " * 20000 + "spaces", "ab" * 5000, "same text", "same text", "1234567890 don't can't we'll",
]
WORDS = "the of and river alignment tokenizer uncharacteristically straße naïve 12,5 e.g. http://example.com/a?b=c".split()
SCHEMA = "doc_id long, text string, a string, row string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + [" ".join(rng.choices(WORDS, k=n)) for n in (1, 5, 60, 900, 20000)]


def expected(texts):
    byte_level = Tokenizer.from_file(default_byte_model())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_model())
    letters = _byte_letters()

    def groups(text):
        if not text:
            return []
        one = byte_level.encode(" " + text, add_special_tokens=False).ids
        two = pieces.encode(text)
        spelled = (
            [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in one],
            [bytes([int(p[1:-1], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, two)],
        )
        if any(b"".join(s) != f" {text}".encode() for s in spelled):
            return []
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        both, found = sorted(set(ends[0]) & set(ends[1])), []
        for ids, end in zip((one, two), ends, strict=True):
            parts = np.split(ids, np.searchsorted(end, both, "right")[:-1])
            found.append([p.tolist() for p in parts])
        return list(zip(*found, strict=True))

    aligned = [groups(t) for t in texts]
    documents = Counter(pair for g in aligned for pair in {(a, b) for x, y in g for a in set(x) for b in set(y)})
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    for i, g in enumerate(aligned):
        links = Counter()
        for x, y in g:
            for a, n in Counter(x).items():
                for b, m in Counter(y).items():
                    links[a, b] += n * m
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        yield (
            i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), links.total(),
            sum(n for p, n in links.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        )


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 50])
def test_alignment_equals_common_end_positions(spark, texts, tmp_path, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(token_alignment, "CHUNK", 1000)
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in document_alignment(spark, str(tmp_path)).collect()]
    assert sorted(found) == list(expected(texts))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).collect() == []


def test_token_lists_spell_the_text(spark):
    row = align_tokens(spark.createDataFrame([(1, "alignment of straße", "x", "y")], SCHEMA)).first()
    assert Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode(row.a) == " alignment of straße"
    assert sum(row.a_sizes) == row.n_a == len(row.a) and sum(row.b_sizes) == row.n_b == len(row.b)


def test_lockstep_merge_of_random_ends():
    rng = np.random.default_rng(1)
    for density in (0.02, 0.3, 0.9):
        last = np.array([9999])
        a, b = (np.union1d(np.flatnonzero(rng.random(9999) < density), last) for _ in range(2))
        i, j, cut = merge(a, b)
        assert sorted(a[i[cut]]) == sorted(b[j[cut]]) == np.intersect1d(a, b).tolist()
        # Two tokens overlap if each begins before the other ends.
        begin_a, begin_b = np.append(-1, a[:-1]), np.append(-1, b[:-1])
        overlap = np.argwhere((begin_a[:, None] < b) & (begin_b < a[:, None])).tolist()
        assert sorted(map(list, zip(i.tolist(), j.tolist(), strict=True))) == overlap
