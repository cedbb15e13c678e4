"""Document quality by a naive Bayes support vector machine over n-gram indicators."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import LOWER, SPACES, UPPER, SpanHash

FEATURE_BITS = 18
#: Labelled documents that the model is fitted on at most: the ones with the least hash of their id.
SAMPLE_DOCUMENTS = 12_000
GRAM_BYTES = 3
ACCEPTED = 0.7

_EPOCHS, _COST, _SMOOTHING = 20, 1.0, 1.0
_CHUNK = 1 << 20


def _byte_kinds() -> np.ndarray:
    """Space, upper-case letter, lower-case letter, digit, other ASCII, beyond ASCII."""
    kinds = np.full(256, 4, np.int64)
    for kind, members in enumerate((SPACES, UPPER, LOWER, b"0123456789")):
        kinds[list(members)] = kind
    kinds[128:] = 5
    return kinds


_KINDS = _byte_kinds()


class Model(NamedTuple):
    weights: np.ndarray  # one for each feature, count ratio included
    bias: float
    slope: float  # from margin to log-odds
    offset: float


def _fold(values: np.ndarray, family: int) -> np.ndarray:
    odd = np.uint64(0x9E3779B97F4A7C15)
    return ((values.astype(np.uint64) * np.uint64(8) + np.uint64(family)) * odd) >> np.uint64(64 - FEATURE_BITS)


def features(text: bytes | None, seen: np.ndarray) -> np.ndarray:
    """Distinct n-grams of a text: of its bytes and of the shapes of its words.

    A word's shape is the kinds of character at its ends and in it, and whether it
    repeats the word before. ``seen`` is a false array with a place for each
    feature and is handed back so; a text of any length needs no more memory.
    """
    text = text or b""
    for at in range(0, len(text), _CHUNK):
        x = np.frombuffer(text[at : at + _CHUNK + GRAM_BYTES - 1], np.uint8)
        grams = x.astype(np.uint32)
        for _ in range(GRAM_BYTES - 1):
            grams = (grams[:-1] << np.uint32(8)) | x[-len(grams) + 1 :] if len(grams) > 1 else grams[:0]
        seen[_fold(grams, 0)] = True
        kinds = _KINDS[x]
        inside = np.concatenate(([False], kinds != 0, [False]))
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edge[::2], edge[1::2]
        if len(start):
            codes = SpanHash(x).spans(start, end)
            again = np.concatenate(([False], codes[1:] == codes[:-1]))
            middle = kinds[(start + end - 1) // 2]
            shape = ((kinds[start] * 6 + middle) * 6 + kinds[end - 1]) * 2 + again
            seen[_fold(shape, 1)] = True
            seen[_fold(shape[:-1] * 1000 + shape[1:], 2)] = True
    found = np.flatnonzero(seen).astype(np.int32)
    seen[found] = False
    return found


def _feature_column(text: Column) -> Column:
    """The features as bytes of 32-bit integers, which the driver holds without an object for each."""

    @F.pandas_udf("binary")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(1 << FEATURE_BITS, bool)
        for texts in batches:
            yield pd.Series([features(t, seen).tobytes() for t in texts])

    return of_batch(text.cast("binary"))


def _descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear hinge-loss model by dual coordinate descent (Hsieh et al., 2008).

    Both classes have the same total cost, so a rare one counts as much as the other.
    """
    values = [(ratio[r] / max(1.0, np.sqrt(len(r)))).astype(np.float32) for r in rows]
    norms = [float(v @ v) + 1.0 for v in values]
    cost = {y: _COST * len(labels) / (2 * max(1, int((labels == y).sum()))) for y in (-1, 1)}
    weights, bias, dual = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in order.permutation(len(rows)):
            y, r, v = labels[i], rows[i], values[i]
            slope = y * (weights[r] @ v + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost[int(y)])
            if step := (new - dual[i]) * y:
                weights[r] += step * v
                bias += step
                dual[i] = new
    return weights * ratio, bias


def _margin(model: tuple[np.ndarray, float], row: np.ndarray) -> float:
    return float(model[0][row].sum() / max(1.0, np.sqrt(len(row))) + model[1])


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of log-odds over margins, by Newton steps on smoothed targets (Platt, 1999)."""
    good = labels > 0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at += np.clip(np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * at), -2, 2)
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """A model from the features and labels (1 is good) of some documents.

    With one class or no rows at all, every text scores the share of good rows, or a half.
    """
    labels = np.where(good > 0, 1, -1)
    if len(set(labels.tolist())) < 2:
        share = (np.sum(labels > 0) + 1) / (len(labels) + 2)
        return Model(np.zeros(1 << FEATURE_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = {y: np.full(1 << FEATURE_BITS, _SMOOTHING) for y in (-1, 1)}
    for row, y in zip(rows, labels.tolist(), strict=True):
        counts[y][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    apart = np.arange(len(rows)) % 5 == 0  # a fifth is kept back to turn margins into probabilities
    if len(set(labels[apart].tolist())) < 2 or len(set(labels[~apart].tolist())) < 2:
        apart = np.zeros(len(rows), bool)
    some = [r for r, a in zip(rows, apart, strict=True) if not a]
    model = _descend(some, labels[~apart], ratio)
    shown = apart if apart.any() else ~apart
    margins = np.array([_margin(model, r) for r, a in zip(rows, shown, strict=True) if a])
    return Model(*model, *_calibrate(margins, labels[shown]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: int = SAMPLE_DOCUMENTS,
) -> Model:
    """Fit a model on up to ``sample`` labelled documents, chosen by the hash of their id.

    Labels that are null, belong to no document or contradict each other are left out.
    """
    known = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min(label_column).alias("label"), F.max(label_column).alias("other"))
        .where("label = other")
    )
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "label")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The ids are at most ``sample``, so they can go to every task.
    found = texts.join(F.broadcast(known), "id").select("id", "label", _feature_column(F.col("text")).alias("features"))
    rows = sorted(found.collect(), key=lambda r: (r.id, r.features))
    return fit([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.label for r in rows]))


def quality_score(model: Model, text: Column) -> Column:
    """Probability that a text is of label 1; null and empty texts are judged by the model's bias."""
    weights = model.weights.astype(np.float32)

    @F.pandas_udf("double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(1 << FEATURE_BITS, bool)
        for texts in batches:
            margins = np.array([_margin((weights, model.bias), features(t, seen)) for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -500, 500))))

    return of_batch(text.cast("binary"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is of the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "score"
) -> DataFrame:
    """Add the quality score of every document, learnt from the labels outside the held-out quarter."""
    model = train(docs, labels.where(~held_out(id_column)), id_column=id_column, text_column=text_column)
    return docs.withColumn(into, quality_score(model, F.col(text_column)))
