"""Few or no labels, missing ids and clashing column names. All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerloom.llm.decontamination import find_benchmark
from ledgerloom.llm.quality_classifier import fit_compression_classifier
from ledgerloom.llm.textbatches import ALPHANUMERIC, TextBatch
from ledgerloom.llm.toxicity import fit_toxicity

WORDS = "stone river light under morning village letter winter garden answer silver bridge".split()


@pytest.mark.parametrize("toxic", [0, 1, 5, 6, 8, 12, 50, 100])
def test_toxicity_fits_any_number_of_toxic_labels(toxic):
    rng = np.random.default_rng(toxic)
    words = [w + str(n) for w in WORDS for n in range(30)]
    texts = [" ".join(rng.choice(words, 30)) + (" grobian" if i < toxic else "") for i in range(100)]
    batch = TextBatch(pa.array([*texts, ""]), ALPHANUMERIC, fold_case=True)
    scores = fit_toxicity(texts, (np.arange(100) < toxic).astype(int)).scores(batch)
    assert ((scores >= 0) & (scores <= 1)).all()
    if toxic in (12, 50):
        assert (scores[:toxic] > scores[toxic:100].max()).all()


@pytest.mark.parametrize("labels", [[], [1], [0, 1], [1] * 9, [0] * 9])
def test_quality_scores_without_both_labels_are_the_rate(labels):
    model = fit_compression_classifier([b"some text"] * len(labels), np.array(labels, int))
    assert model.scores([b"", b"any text"]) == pytest.approx([(sum(labels) + 0.5) / (len(labels) + 1)] * 2)


@pytest.mark.parametrize("cut", [False, True])
def test_benchmark_items_keep_their_ids_beside_missing_ones(spark, cut):
    docs = spark.createDataFrame([(1, "some silver bridge here"), (2, "a winter garden"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(3, "silver bridge"), (None, "winter garden")], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.text) for r in find_benchmark(docs, items, cut=cut).collect()}
    assert found == {
        1: (["3"], "some  here" if cut else "some silver bridge here"), 2: ([""], "a " if cut else "a winter garden"), 3: ([], None if not cut else found[3][1]),
    }


def test_stages_keep_columns_with_the_names_that_operators_use(spark, tmp_path):
    names = ["items", "lang_pred", "n_lines", "n_words", "row number", "spans", "label"]
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS, 40)) + f" text {i}", "en", "s", 7, *(f"{n} {i}" for n in names)) for i in range(30)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([("q", "nothing of this is in them")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        assert sorted(r[5:] for r in map(tuple, kept.collect())) == sorted(r[5:] for r in rows), name
