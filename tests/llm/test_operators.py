"""Text-corpus operators against brute force, round trips and labelled rows the tests build.

All texts are made up.
"""

import glob
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import find_benchmark, hit_words
from ledgerloom.llm.language_id import identify_language, language_sample
from ledgerloom.llm.line_dedup import LineRuns, drop_common_lines, line_keys
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.piece_encoding import decode_pieces, encode_pieces
from ledgerloom.llm.pieces import Pieces, default_model
from ledgerloom.llm.quality_classifier import score_quality
from ledgerloom.llm.quality_rules import apply_quality_rules, learn_rules, measure
from ledgerloom.llm.sharding import assign_shards, rebalance
from ledgerloom.llm.token_counts import count_tokens, unigram_scores
from ledgerloom.llm.toxicity import fit_label_model, score_toxicity, with_silence
from ledgerloom.llm.training import labelled_sample
from ledgerloom.session import state_path

ODD = [None, "", " ", "\n\n", "a", "word", "Ünïcode — 漢字 🙂", "x " * 3000, "same text here", "same text here", "tab\tand  two spaces\r\n"]
WORDS = "the of and river stone light carry under morning village letter winter garden answer silver bridge table window".split()
SCHEMA = "doc_id long, text string, lang string, score string, n_words string"


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, 120) for _ in range(12)]
    near = []
    for text in base[:6]:
        for _ in range(3):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    shared = "this line stands in many documents"
    lines = [prose(rng, 20) + "\n" + f"  {shared.upper()} \n" + prose(rng, 20) for _ in range(12)]
    return ODD + base + near + lines


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_in_ten_documents_go(docs, texts, empty):
    def key(line):
        return line.strip(" \t\n\v\f\r").lower()

    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    got = {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in drop_common_lines(docs).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < 10 or not key(x)]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_common_lines(empty).collect() == []


def test_line_runs_merge_and_reopen(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), min_docs=3, fanout=2)
    for day in range(5):
        rows = [(1, f"often\nonce {day}")]
        runs.add(line_keys(spark.createDataFrame(rows, "doc_id int, text string")))
    again = LineRuns.reopen(spark, str(tmp_path), min_docs=3, fanout=2)
    assert again.live == runs.live and len(runs.live) < 5
    assert again.common().count() == 1


def test_benchmark_passages_are_found_and_cut(spark, texts, empty):
    rng = random.Random(9)
    items = [prose(rng, 14, ["alpha", "beta", "gamma", "delta"]), "Only Three Words", "", None, "... !"]
    held = f"before it {items[0].upper()} after"
    rows = [(i, t) for i, t in enumerate([*texts, held, "say only three, words now", " ".join(items[0].split()[2:12])])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {r.doc_id: r for r in find_benchmark(docs, benchmark, cut=True).withColumn("hit", hit_words()).collect()}
    n = len(texts)
    assert [found[n + i].hit for i in range(3)] == [14, 3, 10]
    assert [found[n + i]["items"] for i in range(3)] == [["0"], ["1"], ["0"]]
    assert [found[n + i].text for i in range(3)] == ["before it  after", "say  now", ""]
    assert all(found[i].text == t and found[i].hit == 0 for i, t in enumerate(texts))
    assert find_benchmark(empty, benchmark).collect() == []
    assert find_benchmark(docs, benchmark.limit(0)).where(F.size("items") > 0).count() == 0


def test_large_benchmarks_are_searched_block_by_block(spark, monkeypatch):
    rng = random.Random(5)
    items = [prose(rng, 12) for _ in range(8)]
    docs = spark.createDataFrame([(i, f"{items[i]} and {items[i - 1]}") for i in range(8)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    whole = sorted(find_benchmark(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    found = find_benchmark(docs, benchmark)
    assert sorted(found.collect()) == whole and all(len(r["items"]) == 2 for r in whole)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_near_duplicate_groups_match_brute_force(docs, texts, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_duplicate_groups(empty).collect() == []


def test_operators_leave_only_files_that_their_result_reads(spark):
    rows = [(i, f"a shared first line\nthe words of text number {i // 12} are these and {i % 12 // 6}") for i in range(144)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def new_files(job, known=frozenset()):
        runs = glob.glob(os.path.join(state_path(spark, job), "*"))
        return {os.path.basename(f) for run in runs if run not in known for f in glob.glob(os.path.join(run, "*"))}, frozenset(runs)

    known = {job: new_files(job)[1] for job in ("near_duplicates", "line_runs")}
    groups = near_duplicate_groups(docs)
    assert new_files("near_duplicates", known["near_duplicates"])[0] == {"documents", "sets"}
    assert groups.count() == 144
    cut = drop_common_lines(docs, copies_once=True)
    assert new_files("line_runs", known["line_runs"])[0] == {"held", "often"}
    assert cut.agg(F.sum("n_dropped")).first()[0] == 144


def test_piece_ids_equal_the_library_and_decode(docs, texts, empty):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, check=True)).collect()}
    for i, text in enumerate(texts):
        assert got[i].piece_ids == model.encode(text or "")
        assert got[i].decoded == (text or "") and got[i].lossless
    assert encode_pieces(empty).collect() == []


def test_token_counts_match_a_search_for_each_word(docs, texts, empty):
    pieces = Pieces.load(default_model())
    scores = dict(zip((t.decode() for t in pieces.text), unigram_scores(pieces.scores), strict=True))
    rare = min(scores.values()) - 10
    lone = {chr(b) for b in np.flatnonzero(pieces.lone_bytes())}

    def tokens(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[s][0] + scores[word[s:end]], s, best[s][1] + 1) for s in range(max(0, end - 48), end) if word[s:end] in scores]
            score, _, count = max(options) if options else (best[-1][0] + rare, 0, best[-1][1] + len(word[end - 1].encode()))
            best.append((score, count))
        return best[-1][1]

    split = re.compile(f"[{re.escape(''.join(lone))}]| *[^ {re.escape(''.join(lone))}]+| +")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()}
    assert got == {i: sum(map(tokens, split.findall(" " + t))) if t else 0 for i, t in enumerate(texts)}
    assert count_tokens(empty).collect() == []


def test_shards_are_near_equal_and_gapless(docs, texts, empty):
    rows = assign_shards(docs, shards=4, slots=64).collect()
    assert sum(r.size for r in rows) == sum(len((t or "").encode()) + 1 for t in texts)
    for shard in range(4):
        places = sorted(r.position for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert assign_shards(empty).collect() == []


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    before = rebalance({}, sizes, 10)
    after = rebalance(before, sizes, 11)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) <= 2 * max(sizes.values())
    assert sum(before[s] != after[s] for s in sizes) < 1000 / 11 * 1.3


def test_rule_measures_match_plain_counts(docs, texts):
    for r in measure(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_distinct_words == len(set(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = prose(rng, 60)
        if toxic:
            text += " " + " ".join(rng.sample(["grumblefool", "grumblenoise", "nastyword", "vileterm"], 2)) + " " + prose(rng, 10)
        if bad:
            text = " ".join(w + "###" for w in text.split())
        rows.append((i, text, None, "x", "y"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*labels, (1000, None, None)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label,score,fold", [("quality", score_quality, (5, 0)), ("toxic", score_toxicity, (3, 1))])
def test_classifiers_on_held_out_rows(labelled, label, score, fold):
    docs, labels = labelled
    scored = score(docs, labels, fold)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    held = scored.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % fold[0] == fold[1]).where(F.col(label).isNotNull())
    right = held.where((F.col("score") >= 0.5).cast("int") == F.col(label)).count()
    assert right >= 0.95 * held.count() > 0


def test_samples_hold_the_lowest_hashes(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 50 == 0, "rare").otherwise("often").alias("lang"), F.lit(1).alias("good")
    )
    ranked = [(r.doc_id, r.lang) for r in rows.orderBy(F.xxhash64("doc_id")).collect()]
    got = {r.doc_id for r in labelled_sample(rows, rows, "good", 300).collect()}
    assert got == {i for i, _ in ranked[:300]}
    got = {r.doc_id for r in language_sample(rows, (1, 1), 300, 10).collect()}
    assert got == {i for name in ("rare", "often") for i in [i for i, lang in ranked if lang == name][:300]}


def test_quality_rules_hold_on_all_rows(labelled):
    docs, labels = labelled
    judged = apply_quality_rules(docs, labels).join(labels, "doc_id").where("quality is not null").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in judged) >= 0.97 * len(judged)
    none = measure(docs).withColumn("label", F.lit(1)).toPandas()
    assert learn_rules(none) == []


def test_label_model_discounts_voters_that_repeat_each_other():
    rng = np.random.default_rng(0)
    truth = rng.random(2000) < 0.2
    one = truth & (rng.random(2000) < 0.6)
    other = truth & (rng.random(2000) < 0.6) | (rng.random(2000) < 0.01)
    votes = with_silence(np.column_stack([one, one, one, other]))
    model = fit_label_model(votes)
    assert model.share[0] < 0.5 < model.share[3]
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.9


def test_language_of_whole_texts(spark, empty):
    rng = random.Random(2)
    other = "der die und straße über nicht wasser garten brücke möglich zwischen grün".split()
    rows = [(i, prose(rng, 40, WORDS if i % 2 else other), "en" if i % 2 else "de", "", "") for i in range(300)]
    rows += [(400, None, "en", "", ""), (401, "12 !?", "en", "", ""), (402, prose(rng, 9000), None, "", "")]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, SCHEMA), fold=(4, 2)).collect()}
    assert sum(got[i].lang_pred == ("en" if i % 2 else "de") for i in range(300)) >= 297
    assert [got[i].lang_pred for i in (400, 401, 402)] == ["und", "und", "en"]
    assert identify_language(empty, fold=(4, 2)).collect() == []


def test_pipeline_keeps_clean_documents(spark, texts, tmp_path):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "nothing of this is there")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    first = len(ODD)
    assert set(range(first, first + 12)) <= set(out)  # originals stay, their near copies go
    assert not set(range(first + 12, first + 30)) & set(out)
    assert all(out[i].text == texts[i] for i in range(first, first + 12))
    assert all("MANY DOCUMENTS" not in out[i].text for i in range(first + 30, first + 42))


def test_one_whole_text_of_many_copies_remains(spark):
    rng = random.Random(6)
    exact, edited = ("\n".join(prose(rng, 25) for _ in range(6)) for _ in range(2))
    rows = [(i, exact) for i in range(12)]
    for i in range(12, 26):
        words = edited.split(" ")
        words[7 * (i - 12) + 3] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(i, prose(rng, 30) + "\nthis line stands in many documents") for i in range(26, 38)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    cleaned = corpus_pipeline.without_common_lines(spark, docs, "")
    kept = {r.doc_id: r.text for r in corpus_pipeline.one_of_each_group(spark, cleaned, "").collect()}
    whole = dict(rows)
    assert kept == {0: exact, 12: whole[12]} | {i: whole[i].split("\n")[0] for i in range(26, 38)}


def test_near_duplicates_go_row_by_row(spark):
    rng = random.Random(8)
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(1, one), (1, one), (2, two), (2, one), (None, two), (None, three), (3, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter((r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect())
    assert kept == Counter([(1, one), (2, two), (None, three), (3, ""), (4, "")])


def test_digests_do_not_depend_on_the_process():
    from ledgerloom.llm.textbatches import TextBatch

    prints = TextBatch(pa.array(["one two", "two"])).words
    assert prints[1] == prints[2] != prints[0]
    assert hashlib.sha256(prints.tobytes()).hexdigest() == hashlib.sha256(TextBatch(pa.array(["one two two"])).words.tobytes()).hexdigest()
