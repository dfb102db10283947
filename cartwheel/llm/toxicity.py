"""Toxicity: a support vector machine with a gapped-subsequence string kernel and Nystroem landmarks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.linear import fit_hinge, fit_sigmoid
from cartwheel.llm.slices import text_slices

#: Digits and signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
NOT_LETTERS = re.compile(r"[\W\d_]+")
SPELLED = re.compile(r"(?<!\S)\w(?:[\s.*_-]{1,2}\w){3,}(?!\S)")
MAY_BE_SPELLED = re.compile(r"\w[\s.*_-]{1,2}\w[\s.*_-]{1,2}\w[\s.*_-]{1,2}\w\b")  # much faster to rule out
#: Places of a subsequence's letters after its first one, each with at most one letter left out in all.  Those of three
#: letters are what a short word still has in common with itself when a letter is put in.
GAPS = ((1, 2, 3), (2, 3, 4), (1, 3, 4), (1, 2, 4), (1, 2), (2, 3), (1, 3))
DECAY = 0.5
SLOTS = 1 << 20
MOST_LETTERS = 24
#: Length of the windows over longer runs, and how far apart they begin.
WINDOW, STEP = 8, 2
#: Altered copies of each bad word among the examples.
ALTERED = 6


def clean_words(text: str) -> set[str]:
    """The distinct words of a text in lower case; words spelled out letter by letter are joined as well."""
    words = set(text.lower().split())
    if MAY_BE_SPELLED.search(text):
        words.update(re.sub(r"[\s.*_-]+", "", m[0].lower()) for m in SPELLED.finditer(text))
    return words


def pieces(word: str) -> dict[tuple[int, int], str]:
    """What is scored of a run of characters without white space, by its place among the run's letters.

    These are the letters alone, and the parts between other signs.  Look-alike signs are read as letters unless the
    run is a number.  Of more than MOST_LETTERS letters there are overlapping windows instead.
    """
    parts = [word]
    if not word.isalpha():
        if any(c.isalpha() for c in word):
            word = word.strip(".,;:!?\"'()").translate(LOOKALIKES)
        parts = [p for p in NOT_LETTERS.split(word) if p]
    whole, spans, start = "".join(parts), [], 0
    for part in parts:
        if 2 < len(part) <= MOST_LETTERS:
            spans.append((start, start + len(part)))
        start += len(part)
    if len(whole) <= MOST_LETTERS:
        spans.append((0, len(whole)))
    else:
        spans += [(at, min(at + WINDOW, len(whole))) for at in range(0, len(whole) - WINDOW + STEP, STEP)]
    return {(a, b): whole[a:b] for a, b in spans}


def worst_two(found: dict[tuple[int, int], float]) -> list[float]:
    """The highest margin of a run's pieces, and the highest of those that do not overlap that one."""
    if len(found) < 2:
        return list(found.values())
    (start, end), first = max(found.items(), key=lambda x: x[1])
    return [first, *sorted(m for (a, b), m in found.items() if b <= start or a >= end)[-1:]]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slot and weight of every gapped subsequence of three or four letters, for each word (a row); unused places weigh 0.

    The weight is DECAY for each letter left out, and each row has unit length, so that the product of two rows is the
    normalised subsequence kernel of the two words.  A word's edges count as letters.
    """
    size = min(MOST_LETTERS, max(map(len, words), default=0)) + 2
    padded = np.array([f"^{w}$" for w in words], f"U{size}")
    codes = np.ascontiguousarray(padded).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    slots, weights = [], []
    for places in GAPS:
        count = size - places[-1]
        if count <= 0:
            continue
        value = codes[:, :count].copy()
        for place in places:
            value = value * np.uint64(0x9E3779B97F4A7C15) + codes[:, place:place + count]
        value ^= value >> np.uint64(29)
        slots.append((value * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(44))
        weights.append((codes[:, places[-1]:] > 0) * DECAY ** (places[-1] - len(places)))
    if not slots:
        return np.zeros((len(words), 1), np.int64), np.zeros((len(words), 1))
    slot, weight = np.concatenate(slots, axis=1).astype(np.int64), np.concatenate(weights, axis=1).astype(float)
    return slot, weight / np.maximum(np.sqrt((weight ** 2).sum(axis=1, keepdims=True)), 1e-9)


@dataclass(frozen=True)
class ToxicityModel:
    """``table`` holds the machine's landmarks, weighted and summed by subsequence; the rest makes a probability.

    A word whose margin is above ``alone`` makes a text toxic without a second one.
    """

    table: np.ndarray
    bias: float
    slope: float
    intercept: float
    alone: float = float("inf")

    def word_margins(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        by_length = sorted(range(len(words)), key=[len(w) for w in words].__getitem__)  # short rows stay short
        for at in range(0, len(words), 4_000):
            rows = by_length[at:at + 4_000]
            slot, weight = subsequences([words[i] for i in rows])
            out[rows] = np.einsum("ws,ws->w", self.table[slot], weight) + self.bias
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def text_margin(margins: list[float], alone: float) -> float:
    """A text's margin, from its two worst words; the second counts more, as one odd word alone says little.

    What lies beyond the machine's own margins of -1 and 1 counts as that, but for a word above ``alone``: it is enough.
    """
    second, first = sorted([-1.0, -1.0, *margins])[-2:]
    return 1.0 if first > alone else 0.4 * min(first, 1.0) + 0.6 * min(second, 1.0)


def train(examples: list[tuple[str, int]], landmarks: int = 400, rounds: int = 6, seed: int = 0) -> ToxicityModel:
    """Learn which words make labelled texts toxic.

    A text's label does not say which of its words are to blame.  Landmarks are the words whose subsequences are much
    more frequent in toxic texts than in others.  Then, in turns, each toxic text names its worst words under the
    present machine as positive examples, clean texts name theirs as negative ones, and the machine is fitted again on
    the words' Nystroem features.  Every fifth clean text takes part in the last turn only.  Until then the machine
    has not seen them, so the worst word of those that it finds clean tells how bad a word must be to count alone.
    Without examples of both labels every text scores 0.
    """
    bags = [sorted({p for w in clean_words(t) for p in pieces(w).values() if len(p) > 2}) for t, _ in examples]
    labels = np.array([y for _, y in examples])
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(SLOTS, np.float32), 0.0, 0.0, -30.0)
    vocabulary = sorted(set().union(*bags))
    alphabet = sorted(set().union(*vocabulary))
    index = {w: i for i, w in enumerate(vocabulary)}
    bags = [np.array([index[w] for w in bag], np.int64) for bag in bags]
    every_bag, every_label = bags, labels
    kept_out = np.flatnonzero(labels == 0)[4::5]
    left_out = set(kept_out.tolist())
    bags, labels = [bag for i, bag in enumerate(bags) if i not in left_out], np.delete(labels, kept_out)
    seen = np.zeros((2, SLOTS))
    for bag, y in zip(bags, labels):
        if len(bag):
            slot, weight = subsequences([vocabulary[i] for i in bag])
            seen[y, np.unique(slot[weight > 0])] += 1
    rates = (seen + 0.1) / (np.bincount(labels, minlength=2)[:, None] + 1)
    # Subsequences of a single toxic text prove nothing.
    odds = np.where(seen[1] >= 2, np.log(rates[1] / rates[0]), np.minimum(0, np.log(rates[1] / rates[0])))
    margins = ToxicityModel(odds * np.minimum(1, seen.sum(axis=0) / 5), 0, 1, 0).word_margins(vocabulary)
    draw = np.random.default_rng(seed)
    toxic_texts = np.bincount(np.concatenate([bag for bag, y in zip(bags, labels) if y]), minlength=len(vocabulary))
    support = max(2, 0.01 * labels.sum())
    marked = Counter(int(i) for bag, y in zip(bags, labels) if y for i in bag[np.argsort(-margins[bag])[:3]]
                     if toxic_texts[i] >= support)
    bad = [i for i, _ in sorted(marked.items(), key=lambda x: (-x[1], -margins[x[0]], x[0]))[:landmarks // 2]]
    other = [i for bag, y in zip(bags, labels) if not y for i in bag[np.argsort(-margins[bag])[:2]]]
    other = sorted(set(draw.choice(other, min(len(other), landmarks // 2), replace=False).tolist()) - set(bad)) if other else []
    chosen = _Landmarks([vocabulary[i] for i in [*bad, *other]])
    root = _inverse_root(chosen.kernel(chosen.words))
    good, trusted = np.zeros(0, np.int64), False
    alone = float("inf")
    for turn in range(rounds):
        if turn == rounds - 1:
            bags, labels = every_bag, every_label
            unseen = [margins[every_bag[i]].tolist() for i in kept_out if len(every_bag[i])]
            alone = max([1.0, *(max(found) for found in unseen if text_margin(found, alone) < 0)]) if unseen else alone
        # Clean words stay examples once named; else the machine would forget them.
        good = np.union1d(good, [i for bag, y in zip(bags, labels) if not y for i in bag[np.argsort(-margins[bag])[:8]]])
        good = good.astype(np.int64)
        worst = np.unique([i for bag, y in zip(bags, labels) if y for i in bag[np.argsort(-margins[bag])[:2]]])
        # A word that few toxic texts have, and that resembles no bad word so far, is there by chance.
        worst = np.setdiff1d(worst[(toxic_texts[worst] >= support) | (trusted & (margins[worst] > 0.5))], good).astype(np.int64)
        # Each bad word also comes with a letter put in at several places, as in attempts to get past filters.
        bad_words = [vocabulary[i] for i in worst]
        gapped = [w[:at] + alphabet[int(draw.integers(len(alphabet)))] + w[at:] for w in bad_words
                  for at in draw.integers(1, len(w), ALTERED).tolist()]
        words = [*bad_words, *gapped, *[vocabulary[i] for i in good]]
        signs = np.repeat([1.0, -1.0], [(1 + ALTERED) * len(worst), len(good)])
        features = chosen.kernel(words) @ root
        features = np.hstack([features, np.ones((len(words), 1))])
        every = np.arange(features.shape[1])
        cost = np.where(signs > 0, len(good) / max(1, (1 + ALTERED) * len(worst)), 1.0).clip(0.2, 5) * np.where(signs > 0, 0.3, 1.0)
        weights = fit_hinge([(every, f) for f in features], signs, features.shape[1], cost, epochs=15, seed=seed)
        model = ToxicityModel(chosen.table(root @ weights[:-1]), float(weights[-1]), 1.0, 0.0)
        margins, trusted = model.word_margins(vocabulary), True
    scored = np.array([text_margin(margins[bag].tolist(), alone) for bag in bags])
    return replace(model, alone=alone, **dict(zip(("slope", "intercept"), fit_sigmoid(scored, labels))))


class _Landmarks:
    """The subsequences of the landmark words; only the slots that some landmark uses are held."""

    def __init__(self, words: list[str]):
        self.words = words
        slot, weight = subsequences(words)
        self.slots = np.unique(slot[weight > 0])
        self.row = np.zeros(SLOTS, np.int32)  # row 0 stands for all other slots
        self.row[self.slots] = np.arange(1, len(self.slots) + 1)
        self.parts = np.zeros((len(self.slots) + 1, len(words)), np.float32)
        np.add.at(self.parts, (self.row[slot], np.arange(len(words))[:, None]), weight)

    def kernel(self, words: list[str]) -> np.ndarray:
        """The kernel of each word with each landmark."""
        out = np.zeros((len(words), len(self.words)))
        for at in range(0, len(words), 200):
            slot, weight = subsequences(words[at:at + 200])
            out[at:at + 200] = np.einsum("wsl,ws->wl", self.parts[self.row[slot]], weight)
        return out

    def table(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of the landmarks, by slot."""
        table = np.zeros(SLOTS, np.float32)
        table[self.slots] = self.parts[1:] @ weights
        return table


def _inverse_root(kernel: np.ndarray) -> np.ndarray:
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    kept = values > 1e-6 * values.max()
    return vectors[:, kept] / np.sqrt(values[kept])


class _Score:
    """Scores texts.  Which words were met before and which of them are suspicious is remembered, up to a bound."""

    def __init__(self, model: Broadcast, least: float = -0.9, most_words: int = 500_000):
        self.model, self.least, self.most_words = model, least, most_words

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = self.model.value
        known: set[str] = set()
        suspicious: dict[str, list[float]] = {}
        for part in text_slices(batches, "text"):
            bags = [clean_words(t or "") for t in part.column("text").to_pylist()]
            if len(known) > self.most_words:
                known.clear()
            new = list(set().union(*bags).difference(known))
            known.update(new)
            found = [(w, place, piece) for w in new for place, piece in pieces(w).items()]
            worst: dict[str, dict[tuple[int, int], float]] = {}
            for (word, place, _), margin in zip(found, model.word_margins([piece for *_, piece in found]).tolist()):
                if margin > self.least:
                    worst.setdefault(word, {})[place] = margin
            suspicious.update((w, worst_two(margins)) for w, margins in worst.items())
            margins = np.array([text_margin([m for w in bag & suspicious.keys() for m in suspicious[w]], model.alone)
                                for bag in bags])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.probability(margins))],
                                             ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: doc_id, score.  Null and empty texts score close to 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _Score(shared), "doc_id long, score double")
