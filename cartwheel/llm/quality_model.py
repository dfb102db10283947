"""Quality classifier: naive Bayes support vectors over n-gram indicators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.linear import fit_hinge, fit_sigmoid
from cartwheel.llm.slices import mix, raw_text, text_slices, word_hashes, word_spans

SLOTS = 1 << 18
ORDERS = (1, 2, 3)
#: Shares of a text's words that an n-gram must reach for its second and third indicator.
SHARES = (0.02, 0.2)

#: Kinds of bytes: other, lower case or part of a longer character, upper case, digit, then each sign on its own.
_KINDS = np.zeros(256, np.uint64)
_KINDS[128:] = 1
_KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = 1
_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 2
_KINDS[list(b"0123456789")] = 3
for _place, _sign in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
    _KINDS[_sign] = 4 + _place


def word_shapes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the look of each word, and where each text's words begin.

    It joins the kinds of the first and the last three characters, the length up to 3 or more than 20 bytes, and
    whether the word repeats the one before it.  Vocabulary plays no part, so it carries over to other languages.
    """
    starts, ends, first = word_spans(data, bounds)
    kinds = _KINDS[data]
    size, shape = ends - starts, kinds[starts]
    for back in (1, 2, 3):
        shape = shape * np.uint64(40) + np.where(size >= back, kinds[np.maximum(ends - back, 0)], np.uint64(39))
    shape = shape * np.uint64(8) + (np.minimum(size, 3) + (size > 20)).astype(np.uint64)
    hashes = word_hashes(data, starts, ends)
    same = np.zeros(len(starts), np.uint64)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][first[:-1] < len(same)]] = 0
    return shape * np.uint64(2) + same + np.uint64(1), first


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """The slots of the n-gram indicators that are set for each text; slot 0 is always set."""
    shapes, first = word_shapes(*raw_text(texts))
    grams = []
    for order in ORDERS:
        value = np.full(max(0, len(shapes) - order + 1), np.uint64(order))
        for k in range(order):
            value = value * np.uint64(0x9E3779B97F4A7C15) + shapes[k:k + len(value)]
        grams.append(mix(value))
    found = []
    for a, b in zip(first[:-1], first[1:]):
        parts = [np.zeros(1, np.uint64)]
        for order, gram in zip(ORDERS, grams):
            if b - a < order:
                continue
            values, counts = np.unique(gram[a:b - order + 1], return_counts=True)
            parts.append(values)
            parts += [values[counts >= share * (b - a)] + np.uint64(k + 1) for k, share in enumerate(SHARES)]
        found.append(np.unique(np.concatenate(parts) % np.uint64(SLOTS)).astype(np.int64))
    return found


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([self.weights[slots].mean() for slots in indicators(texts)], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def train(examples: list[tuple[str, int]], smoothing: float = 1.0, cost: float = 1.0) -> QualityModel:
    """Scale each indicator by its class log-count ratio, then fit a hinge-loss machine by dual coordinate descent.

    Rows have unit length before scaling, so that long texts do not outweigh short ones.  Without examples of both
    labels every text gets the label there is, or 1 where there is none.
    """
    labels = np.array([y for _, y in examples])
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0, 30.0 if not len(labels) or labels[0] else -30.0)
    rows = [slots for at in range(0, len(examples), 500)
            for slots in indicators(pa.array([t for t, _ in examples[at:at + 500]], pa.string()))]
    counts = np.full((2, SLOTS), smoothing)
    for slots, y in zip(rows, labels):
        counts[y, slots] += 1
    ratio = np.log(counts[1] / (labels.sum() + 2 * smoothing) / (counts[0] / ((1 - labels).sum() + 2 * smoothing)))
    ratio[0] = 1
    scaled = [(slots, ratio[slots] / np.sqrt(len(slots))) for slots in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weights = fit_hinge(scaled, signs, SLOTS, cost * balance) * ratio
    margins = np.array([weights[slots].mean() for slots in rows])
    return QualityModel(weights.astype(np.float32), *fit_sigmoid(margins, labels))


class _Score:
    def __init__(self, model: Broadcast):
        self.model = model

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(self.model.value.probability(part.column("text")))],
                ["doc_id", "score"])


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each whole text is of good quality: doc_id, score.  A null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _Score(shared), "doc_id long, score double")
