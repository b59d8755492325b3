"""Toxic text by weak supervision: many unreliable voters, one linear classifier.

Voters are words of a lexicon and word beginnings (patterns) that labelled toxic text
favours. A generative model estimates, without looking at labels, how often each voter
fires on toxic and on clean text, and how strongly voters repeat each other. Its
posterior labels train a linear classifier over many more words, which scores the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.textbatches import ALPHANUMERIC, TextBatch, slices
from ledgerloom.llm.training import calibrate, excerpts, held_out, labelled_sample

#: A feature is a whole word, or its first so many bytes.
PREFIXES = (4, 5, 6, 8)
#: Standard deviations by which a feature's count in toxic text must differ from chance.
MIN_PULL = 2


def features(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Document and fingerprint of every word and word beginning."""
    long = [np.flatnonzero(batch.ends - batch.starts > size) for size in PREFIXES]
    starts = np.concatenate([batch.starts, *(batch.starts[rows] for rows in long)])
    ends = np.concatenate([batch.ends, *(batch.starts[rows] + size for rows, size in zip(long, PREFIXES, strict=True))])
    # A beginning is told from a whole word of the same bytes.
    kind = np.repeat([0, *(1 for _ in PREFIXES)], [len(batch.starts), *map(len, long)]).astype(np.uint64)
    document = np.concatenate([batch.document, *(batch.document[rows] for rows in long)])
    return document, batch.stretches(starts, ends) ^ kind


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs of the sampled texts."""
    documents, found = [], []
    row = 0
    for piece in slices(pa.table({"text": pa.array(texts, pa.string())}).to_batches(), "text"):
        document, feature = features(TextBatch(piece.column(0), ALPHANUMERIC, fold_case=True))
        order = np.lexsort((feature, document))
        document, feature = document[order], feature[order]
        new = np.append(True, (document[1:] != document[:-1]) | (feature[1:] != feature[:-1]))[: len(document)]
        documents.append(document[new] + row)
        found.append(feature[new])
        row += piece.num_rows
    return np.concatenate(documents or [np.zeros(0, np.int64)]), np.concatenate(found or [np.zeros(0, np.uint64)])


def without_near_copies(document: np.ndarray, feature: np.ndarray, documents: int) -> np.ndarray:
    """One document of each group with the same eight smallest fingerprints.

    Copies of one toxic text would otherwise make all its words look toxic.
    """
    first = np.searchsorted(document, np.arange(documents + 1))
    groups: dict[bytes, int] = {}
    for row in range(documents):
        groups.setdefault(feature[first[row] : min(first[row + 1], first[row] + 8)].tobytes(), row)
    return np.array(sorted(groups.values()), np.int64)


@dataclass
class LabelModel:
    """How often each voter fires on clean and toxic text, and what its vote still adds."""

    prior: float
    fires: np.ndarray  # 2 x voters
    share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Belief that each document is toxic. A voter that does not fire says nothing."""
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (np.log(self.fires[1] / self.fires[0]) * self.share)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def with_silence(votes: np.ndarray) -> np.ndarray:
    """Add one voter for clean text, which fires where no other does."""
    return np.column_stack([votes, ~votes.any(axis=1)])


def fit_label_model(votes: np.ndarray, rounds: int = 25) -> LabelModel:
    """Expectation maximisation over ``votes`` (documents x voters, the last for clean text).

    After each round the correlation that the two classes leave unexplained is measured;
    voters that repeat each other share one voice.
    """
    weight = votes.astype(np.float32)
    belief = np.where(votes[:, -1], 0.02, 0.9)
    for _ in range(rounds):
        toxic = belief.sum()
        fires = np.stack([((1 - belief) @ weight + 0.01) / (len(votes) - toxic + 1), (belief @ weight + 0.01) / (toxic + 1)])
        rest = weight - (belief[:, None] * fires[1] + (1 - belief)[:, None] * fires[0]).astype(np.float32)
        spread = np.sqrt((rest * rest).sum(axis=0)) + 1e-6
        repeated = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        repeated[repeated < 0.2] = 0
        np.fill_diagonal(repeated, 1)
        model = LabelModel(float(np.clip(toxic / len(votes), 1e-3, 1 - 1e-3)), fires, 1 / repeated.sum(axis=1))
        after = model.posterior(votes)
        if np.abs(after - belief).max() < 1e-4:
            break
        belief = after
    return model


@dataclass
class ToxicityModel:
    """Sorted feature fingerprints, the weight of each, and the offset."""

    known: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, batch: TextBatch) -> np.ndarray:
        total = np.full(len(batch), self.offset)
        if len(self.known) and len(batch.starts):
            document, feature = features(batch)
            at = np.minimum(np.searchsorted(self.known, feature), len(self.known) - 1)
            hit = self.known[at] == feature
            pairs = np.unique(document[hit] * len(self.known) + at[hit])
            np.add.at(total, pairs // len(self.known), self.weights[pairs % len(self.known)])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _train_linear(document: np.ndarray, feature: np.ndarray, target: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse presence against soft labels, by Adam on all rows."""
    weights = np.zeros(size + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):
        odds = np.bincount(document, weights[feature], len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - target
        slope = np.append(np.bincount(feature, error[document], size), error.sum()) / len(target)
        slope[:-1] += 1e-5 * weights[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _rate_only(labels: np.ndarray) -> ToxicityModel:
    """Gives every text the rate of toxic labels."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))


def fit_toxicity(texts: list[str], labels: np.ndarray, voters: int = 400, vocabulary: int = 8_000) -> ToxicityModel:
    """Choose voters from labelled texts, let the label model judge, train the classifier.

    A voter fires in five toxic texts at least and almost only in toxic ones. Without
    any voter, or with labels of one kind only, every text gets the rate of toxic labels.
    """
    document, found = presence(texts)
    single = without_near_copies(document, found, len(texts))
    labels = np.asarray(labels)[single]
    row = np.full(len(texts), -1)
    row[single] = np.arange(len(single))
    document, found = row[document], found[row[document] >= 0]
    document = document[document >= 0]
    known, feature = np.unique(found, return_inverse=True)
    toxic = np.bincount(feature, labels[document], len(known))
    total = np.bincount(feature, minlength=len(known))
    chosen = np.flatnonzero((toxic >= 5) & (toxic >= 0.9 * total))
    chosen = np.sort(chosen[np.argsort(-toxic[chosen], kind="stable")][:voters])
    if not len(chosen) or labels.all():
        return _rate_only(labels)
    at = np.minimum(np.searchsorted(chosen, feature), len(chosen) - 1)
    fired = chosen[at] == feature
    votes = np.zeros((len(labels), len(chosen)), bool)
    votes[document[fired], at[fired]] = True
    votes = with_silence(votes)
    belief = fit_label_model(votes).posterior(votes)

    # The classifier sees the features that tell believed-toxic text apart beyond chance.
    expected = total * belief.mean()
    pull = np.abs(np.bincount(feature, belief[document], len(known)) - expected) / np.sqrt(expected + 1)
    used = np.argsort(-pull, kind="stable")[:vocabulary]
    used = np.sort(used[pull[used] >= MIN_PULL])
    if not len(used):
        return _rate_only(labels)
    at = np.minimum(np.searchsorted(used, feature), len(used) - 1)
    kept = used[at] == feature
    weights, offset = _train_linear(document[kept], at[kept], belief, len(used))
    # Posterior labels rank the texts; the given labels say where toxic text begins.
    odds = np.bincount(document[kept], weights[at[kept]], len(labels)) + offset
    slope, shift = calibrate(odds, labels)
    return ToxicityModel(known[used], weights * slope, offset * slope + shift)


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            scores = model.scores(TextBatch(piece.column(1), ALPHANUMERIC, fold_case=True))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(scores)], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, fold: tuple[int, int], sample_rows: int = 8_000, sample_chars: int = 20_000) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is toxic.

    Fits on ``sample_rows`` documents outside ``fold`` at most, and ``sample_chars``
    characters of each. Null and empty texts get the score of no known word. Other
    columns are ignored; repeated rows are scored each.
    """
    sample = excerpts(labelled_sample(docs, labels, "toxic", sample_rows, fold), sample_chars).orderBy("doc_id").toPandas()
    model = fit_toxicity(sample["text"].tolist(), sample["label"].to_numpy())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(map_texts, _scorer(model), f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned without the third that is held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, labels, fold=(3, 1)).select(
        "doc_id", held_out((3, 1)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
