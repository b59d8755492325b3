"""Text quality from compression with a dictionary of good and one of bad text.

Text shrinks most with the dictionary that holds text like it. The difference of the
two compressed sizes, per byte of text, is the only thing the score depends on; a
logistic curve fitted on labelled documents turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.training import calibrate, excerpts, held_out, labelled_sample

#: Texts are compressed in blocks, so that a dictionary helps the end of a long text as
#: much as its start.
BLOCK = 2048
LEVEL = 3


def _blocks(text: bytes) -> Iterator[bytes]:
    return (text[at : at + BLOCK] for at in range(0, len(text), BLOCK))


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the calibration ``1 / (1 + exp(-(slope * difference + offset)))``."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        good, bad = (
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
            )
            for d in (self.good, self.bad)
        )
        out = np.zeros(len(texts))
        for row, text in enumerate(texts):
            if text:
                out[row] = sum(len(bad.compress(b)) - len(good.compress(b)) for b in _blocks(text)) / len(text)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -500, 500)))


def fit_compression_classifier(texts: list[bytes], labels: np.ndarray, dictionary_bytes: int = 1 << 16) -> CompressionClassifier:
    """Build the dictionaries from two thirds of the texts and calibrate on the rest.

    ``labels`` are 1 for good and 0 for bad text. Unless both kinds are among the texts for
    calibration, every text gets the rate of good labels.
    """
    labels = np.asarray(labels, float)
    for_dictionary = np.arange(len(texts)) % 3 < 2
    if len(np.unique(labels[~for_dictionary])) < 2:
        rate = (labels.sum() + 0.5) / (len(labels) + 1)
        return CompressionClassifier(b" " * 8, b" " * 8, 0.0, float(np.log(rate / (1 - rate))))

    def dictionary(label: int) -> bytes:
        parts = [b for i in np.flatnonzero(for_dictionary & (labels == label)) for b in _blocks(texts[i])]
        try:
            return zstandard.train_dictionary(dictionary_bytes, parts, k=256, d=8).as_bytes()
        except zstandard.ZstdError:  # too little text to select from: all of it is the dictionary
            return b"".join(parts)[-dictionary_bytes:] or b" " * 8

    raw = CompressionClassifier(dictionary(1), dictionary(0))
    rest = np.flatnonzero(~for_dictionary)
    slope, offset = calibrate(raw.differences([texts[i] for i in rest]), labels[rest])
    return CompressionClassifier(raw.good, raw.bad, slope, offset)


def _scorer(model: CompressionClassifier) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts))], ["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame, fold: tuple[int, int], sample_rows: int = 9_000, sample_chars: int = 8_192) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is of good quality.

    Fits on ``sample_rows`` documents outside ``fold`` at most, and ``sample_chars``
    characters of each. Null and empty texts get the score of no difference. Other
    columns are ignored; repeated rows are scored each.
    """
    sample = excerpts(labelled_sample(docs, labels, "quality", sample_rows, fold), sample_chars).orderBy("doc_id").toPandas()
    model = fit_compression_classifier([t.encode() for t in sample["text"]], sample["label"].to_numpy())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(map_texts, _scorer(model), f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned without the fifth that is held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, labels, fold=(5, 0)).select(
        "doc_id", held_out((5, 0)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
