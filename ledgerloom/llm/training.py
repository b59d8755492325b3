"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(fold: tuple[int, int], doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to fold ``(modulus, remainder)`` by the CRC of its id."""
    modulus, remainder = fold
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % modulus == remainder, F.lit(False))


def may_be_chosen(wanted: int, total: Column) -> Column:
    """Whether a document's hash is low enough to be among the ``wanted`` lowest of ``total``.

    About twice as many pass, so that ranking them is work for ``wanted`` rows, not for all.
    """
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    return place * total <= 2 * wanted + 100


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, fold: tuple[int, int] | None = None
) -> DataFrame:
    """Up to ``rows`` documents with a non-null ``label``, as ``doc_id, text, label``.

    The choice depends on a hash of the ids alone, so it repeats from run to run and
    favours no source. Documents of ``fold`` are left out. ``rows`` bounds what is
    sent to every executor and back.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
    if fold:
        known = known.where(~held_out(fold))
    low = known.where(may_be_chosen(rows, F.lit(known.count())))
    chosen = low.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def excerpts(sample: DataFrame, chars: int) -> DataFrame:
    """Cut each sampled text to ``chars`` characters from a hashed position."""
    room = F.greatest(F.length("text") - chars, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id"), room + 1).cast("int") + 1
    return sample.withColumn("text", F.coalesce(F.substring("text", start, F.lit(chars)), F.lit("")))


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labels ``y``, by Newton's method."""
    scale = max(float(np.std(x)), 1e-9)
    data = np.stack([x / scale, np.ones(len(x))], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ weights, -500, 500)))
        slope = data.T @ (y - p) - 1e-2 * weights
        curve = (data * (p * (1 - p))[:, None]).T @ data + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])
