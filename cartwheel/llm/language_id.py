"""Language identification with interpolated Kneser-Ney character models in sorted hash arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.slices import text_slices
from cartwheel.sources.storage import materialize

ORDER = 4
DISCOUNT = 0.75
SPACE = 0x20
UNKNOWN = "und"
#: Characters up to which a text's evidence counts in full; beyond, more text makes the answer no surer.
EVIDENCE = 60


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For every 16-bit character its lower-case letter, or a space if it is none."""
    codes = np.full(1 << 16, SPACE, np.uint64)
    for i in range(1 << 16):
        if chr(i).isalpha():
            codes[i] = ord(chr(i).lower()[0]) & 0xFFFF
    return codes


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``ORDER``-grams of all texts as 16-bit letters side by side, where each text's begin, and if it has letters.

    Other characters are spaces, runs of spaces are one, and every text starts after a space.
    """
    values = [t or "" for t in texts.to_pylist()]
    raw = np.frombuffer("".join([f" {t} " for t in values]).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *[len(t) + 2 for t in values]])
    codes = letter_codes()[np.minimum(raw, 0xFFFF)]
    for i in np.flatnonzero(raw > 0xFFFF):
        if chr(raw[i]).isalpha():
            codes[i] = 0xE000 | (raw[i] & 0xFFF)  # rare scripts share the private letters
    blank = codes == SPACE
    kept = ~blank
    kept[1:] |= ~blank[:-1]
    kept[bounds[:-1]] = True
    places = np.concatenate([[0], np.cumsum(kept)])[bounds]
    codes = codes[kept]
    since = np.arange(len(codes)) - np.repeat(places[:-1], np.diff(places))
    grams = codes.copy()
    for back in range(1, ORDER):
        before = np.full(len(codes), SPACE, np.uint64)
        before[back:] = codes[:-back]
        before[since < back] = SPACE
        grams |= before << np.uint64(16 * back)
    first = since == 0  # the space before a text is context only
    places = np.concatenate([[0], np.cumsum(~first)])[places]
    grams = grams[~first]
    letters = np.concatenate([[0], np.cumsum((grams & np.uint64(0xFFFF)) != SPACE)])[places]
    return grams, places, np.diff(letters) > 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each language in this task, with their counts."""
    tables: dict[str, list[np.ndarray]] = {}
    for part in text_slices(batches, "text"):
        for lang in part.column("lang").unique().to_pylist():
            rows = part.filter(pc.equal(part.column("lang"), lang))
            new = np.unique(text_grams(rows.column("text"))[0], return_counts=True)
            if lang in tables:
                old = tables[lang]
                grams, at = np.unique(np.concatenate([old[0], new[0]]), return_inverse=True)
                new = grams, np.bincount(at, np.concatenate([old[1], new[1]])).astype(np.int64)
            tables[lang] = new
    for lang, (grams, counts) in tables.items():
        for at in range(0, len(grams), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams[part]), pa.string()), pa.array(grams[part].view(np.int64)),
                 pa.array(counts[part].astype(np.int64))], ["lang", "gram", "n"])


@dataclass(frozen=True)
class _Table:
    """Sorted keys with a row of values for each."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return at, self.keys[at] == wanted


@dataclass(frozen=True)
class LanguageModels:
    """Log-probabilities and back-off weights of all languages by order, for the n-grams of one block.

    A block has all that the n-grams with its pairs of middle letters need: longer tables hold those pairs only, the
    tables of one and two letters are whole.  ``own`` has, for each language, the number, sum and sum of squares of its
    own text's negative log-probabilities in the block.
    """

    block: int
    blocks: int
    grams: list[_Table]
    backoffs: list[_Table]
    own: np.ndarray

    def log_probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log-probability of each n-gram's last letter after the ones before it, a column a language."""
        if order == 0:
            return np.full((len(grams), len(self.own)), -np.log(1 << 12), np.float32)
        at, found = self.grams[order - 1].find(grams)
        result = self.grams[order - 1].values[at] if len(self.grams[order - 1].keys) else np.zeros(
            (len(grams), len(self.own)), np.float32)
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = grams[missing]
            lower = self.log_probability(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            at, found = self.backoffs[order - 1].find(rest >> np.uint64(16))
            lower[found] += self.backoffs[order - 1].values[at[found]]
            result[missing] = lower
        return result

    def text_sums(self, grams: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of each text under each language, as far as its n-grams are in the block."""
        if self.blocks > 1:
            mine = middle_block(grams, self.blocks) == self.block
            grams, places = grams[mine], np.concatenate([[0], np.cumsum(mine)])[places]
        filled, sums = np.diff(places) > 0, np.zeros((len(places) - 1, len(self.own)))
        if len(grams):
            sums[filled] = np.add.reduceat(self.log_probability(grams), places[:-1][filled], axis=0, dtype=np.float64)
        return sums


def middle_block(grams, blocks: int):
    """The block of n-grams (an array, or a Spark column as text) by their two middle letters."""
    if isinstance(grams, str):
        return F.expr(f"(shiftrightunsigned({grams}, 16) & 4294967295L) * 1000003L % 998244353L % {blocks}")
    return (grams >> np.uint64(16) & np.uint64(0xFFFFFFFF)) * np.uint64(1000003) % np.uint64(998244353) % np.uint64(blocks)


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each language has each n-gram: lang, gram, n.  Rows with a null text or language are left out."""
    return (docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .mapInArrow(_count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class LanguageCounts:
    """N-gram counts of all languages, from which the models are built a block at a time."""

    def __init__(self, counts: DataFrame, most_grams: int):
        self.counts = materialize(counts)
        self.languages = sorted(r.lang for r in self.counts.select("lang").distinct().collect())
        self.blocks = max(1, -(-self.counts.count() // most_grams))
        # How many different letters come before each pair of letters: there are no more pairs than letters squared.
        triples = self.counts.select("lang", F.expr("gram & 281474976710655L").alias("triple")).distinct()
        self.pairs = self._by_language(triples.groupBy("lang", F.expr("triple & 4294967295L").alias("gram"))
                                       .agg(F.count("*").alias("n")))

    def _by_language(self, counts: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sorted n-grams and counts of each language."""
        table, sorted_counts = counts.select("lang", "gram", "n").toArrow(), []
        lang = table.column("lang").to_numpy()
        grams, n = table.column("gram").to_numpy().view(np.uint64), table.column("n").to_numpy().astype(float)
        for name in self.languages:
            own = np.flatnonzero(lang == name)
            own = own[np.argsort(grams[own])]
            sorted_counts.append((grams[own], n[own]))
        return sorted_counts

    def model(self, block: int) -> LanguageModels:
        singles = self._by_language(self.counts.filter(middle_block("gram", self.blocks) == block))
        models = [_kneser_ney(*single, *pairs) for single, pairs in zip(singles, self.pairs)]
        joint, backoffs = [], []
        for order in range(1, ORDER + 1):
            keys = _union([m[order - 1][0].keys for m in models])
            joint.append(_Table(keys, np.stack([np.log(_probability(m, keys, order)) for m in models], axis=1)
                                .astype(np.float32) if models else np.zeros((0, 0), np.float32)))
            contexts = _union([m[order - 1][1].keys for m in models])
            weights = np.zeros((len(contexts), len(models)), np.float32)
            for column, m in enumerate(models):
                at, found = m[order - 1][1].find(contexts)
                weights[found, column] = np.log(m[order - 1][1].values[at[found], 1])
            backoffs.append(_Table(contexts, weights))
        own = np.zeros((len(models), 3))
        for k, (m, (keys, times)) in enumerate(zip(models, singles)):
            logs = -np.log(_probability(m, keys, ORDER))
            own[k] = times.sum(), times @ logs, times @ logs ** 2
        return LanguageModels(block, self.blocks, joint, backoffs, own)


def train(counts: DataFrame, most_grams: int = 3_000_000) -> LanguageCounts:
    """Prepare models from ``count_grams``, whose n-grams all count.

    The models are cut into blocks of about ``most_grams`` n-grams, so that each fits into memory anywhere; every block
    is a pass over the texts to predict, and any number of blocks gives the same answers.  No rows give no languages.
    """
    return LanguageCounts(counts, most_grams)


def _union(arrays: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate(arrays)) if arrays else np.zeros(0, np.uint64)


def _kneser_ney(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray,
                pair_counts: np.ndarray) -> list[tuple[_Table, _Table]]:
    """By order, counts of n-grams, and the total and back-off weight of contexts.

    The highest order has plain counts; each lower one counts the different letters that come before an n-gram.  Those
    of pairs are given, as the n-grams may be those of one block.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        if order == 2:
            grams, counts = pairs, pair_counts
        contexts, at, kinds = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
        totals = np.bincount(at, counts)
        levels.append((_Table(grams, counts), _Table(contexts, np.stack([totals, DISCOUNT * kinds / totals], axis=1))))
        lower = grams & np.uint64((1 << 16 * (order - 1)) - 1)
        grams, counts = np.unique(lower, return_counts=True)
        counts = counts.astype(float)
    return levels[::-1]


def _probability(model: list[tuple[_Table, _Table]], grams: np.ndarray, order: int) -> np.ndarray:
    if order == 0:
        return np.full(len(grams), 1 / (1 << 12))
    counted, contexts = model[order - 1]
    if not len(counted.keys):
        return _probability(model, grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
    at, found = counted.find(grams)
    above = np.where(found, counted.values[at] - DISCOUNT, 0)
    at, known = contexts.find(grams >> np.uint64(16))
    lower = _probability(model, grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
    return np.where(known, above / contexts.values[at, 0] + contexts.values[at, 1] * lower, lower)


class _Score:
    """Adds one block's log-probabilities to those of earlier blocks; the last pass decides on the language.

    ``usual`` has the mean and spread of the negative log-probability in each language's own text, for the last pass.
    """

    def __init__(self, model: Broadcast, languages: list[str], usual: tuple[np.ndarray, np.ndarray] | None):
        self.model, self.languages, self.usual = model, languages, usual

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            grams, places, worded = text_grams(part.column("text"))
            sums = self.model.value.text_sums(grams, places)
            if part.column("sums").null_count == 0:
                sums += part.column("sums").flatten().to_numpy().reshape(sums.shape)
            if self.usual is None:
                ends = np.arange(len(part) + 1, dtype=np.int32) * sums.shape[1]
                yield part.set_column(2, "sums", pa.ListArray.from_arrays(ends, pa.array(sums.ravel())))
            else:
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *self._decide(sums, np.diff(places), worded)],
                                                 ["doc_id", "lang_pred", "score", "accepted"])

    def _decide(self, sums: np.ndarray, size: np.ndarray, worded: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Language, confidence and acceptance of each text."""
        if not self.languages:
            return pa.array([UNKNOWN] * len(size)), pa.array(np.zeros(len(size))), pa.array(np.zeros(len(size), bool))
        size = np.maximum(size, 1)
        entropy = -sums / size[:, None]
        best, (mean, spread) = entropy.argmin(axis=1), self.usual
        evidence = np.exp((entropy.min(axis=1, keepdims=True) - entropy) * np.minimum(size, EVIDENCE)[:, None])
        accepted = worded & (entropy.min(axis=1) <= mean[best] + 6 * spread[best] / np.sqrt(size) + 0.25)
        names = [self.languages[b] if w else UNKNOWN for b, w in zip(best, worded)]
        return pa.array(names, pa.string()), pa.array(np.where(worded, 1 / evidence.sum(axis=1), 0.0)), pa.array(accepted)


def predict_languages(docs: DataFrame, models: LanguageCounts, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language with the lowest cross-entropy a letter for each whole text: doc_id, lang_pred, score, accepted.

    ``und`` with score 0 is the answer for a null text, for one without letters, and where nothing was learned.
    ``accepted`` is false where even the best language finds the text far less likely than its own texts, so that callers
    can reject foreign ones.  Repeated rows each get their answer; an empty table gives none.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.lit(None).cast("array<double>").alias("sums"))
    own = np.zeros((len(models.languages), 3))
    for block in range(models.blocks):
        model = models.model(block)
        own += model.own
        if block < models.blocks - 1:
            rows = materialize(rows.mapInArrow(_Score(context.broadcast(model), models.languages, None), rows.schema))
    mean = own[:, 1] / own[:, 0]
    usual = mean, np.sqrt(np.maximum(own[:, 2] / own[:, 0] - mean ** 2, 0))
    return rows.mapInArrow(_Score(context.broadcast(model), models.languages, usual),
                           "doc_id long, lang_pred string, score double, accepted boolean")
