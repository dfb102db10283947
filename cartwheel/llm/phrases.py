"""Phrases whose words keep company: word n-grams counted by their fingerprints and scored against their parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.slices import mix, raw_text, text_slices, word_hashes, word_spans
from cartwheel.sources.storage import materialize

#: Text read at once, and fingerprints held before they are counted.
SLICE_BYTES, HELD = 4_000_000, 5_000_000
#: The filter of frequent fingerprints has 2**27 bits, 16 MB, whatever it holds.
FILTER_BITS = 27
#: Text whose fingerprints one task counts at a time.
BUCKET_BYTES = 1 << 26

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IS_GAP = IS_BREAK | np.isin(np.arange(256), list(b" \t"))


class _Words:
    """The words of a slice of texts: exact numbers, hashes, and which piece and language each is in."""

    def __init__(self, part: pa.RecordBatch):
        data, bounds = raw_text(part.column("text"))
        data = LOWER[data]
        starts, ends, first = word_spans(data, bounds, IS_GAP)
        self.n = len(starts)
        if not self.n:
            return
        text = np.repeat(np.arange(len(part)), np.diff(first))
        self.piece = np.cumsum(IS_BREAK[data], dtype=np.int32)[starts] + text
        self.lang = part.column("lang_key").to_numpy()[text]
        # Words and the gaps between them, by turns, so that equal words get one number without being copied.
        offsets = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
        turns = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = turns.dictionary_encode()
        self.number, self.words = coded.indices.to_numpy()[::2], coded.dictionary
        letters, ends = raw_text(self.words.cast(pa.string()))
        self.hashes = word_hashes(letters, ends[:-1], ends[1:])[self.number]

    def phrases(self, longest: int, counted: int, frequent: np.ndarray | None) -> Iterator[tuple]:
        """(length, places, fingerprints) of the phrases in which everything counted so far is frequent.

        Phrases of up to ``counted`` words are looked up in the filter ``frequent``.
        """
        alive = np.ones(self.n, bool)
        for n in range(1, min(longest, self.n) + 1):
            if n > 1:
                alive = alive[:-1] & alive[1:] & (self.piece[:self.n - n + 1] == self.piece[n - 1:])
            places = np.flatnonzero(alive)
            prints = mix(word_hashes(self.hashes, places, places + n) ^ self.lang[places].view(np.uint64))
            if n <= counted:
                slots = prints >> np.uint64(64 - FILTER_BITS)
                known = frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0
                alive[places[~known]] = False
                places, prints = places[known], prints[known]
            yield n, places, prints


class _Fingerprints:
    """How often fingerprints of phrases of ``counted`` + 1 to ``longest`` words occur in a task's texts.

    They go out in ``1 << spread`` buckets by their first bits, each with the next 32 bits, and counts of up to ``least``.
    """

    def __init__(self, longest: int, counted: int, frequent: Broadcast | None, spread: int, least: int):
        self.longest, self.counted, self.frequent = longest, counted, frequent
        self.spread, self.least = spread, least

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in text_slices(batches, "text", SLICE_BYTES):
            frequent = self.frequent and self.frequent.value
            held += [prints for n, _, prints in _Words(part).phrases(self.longest, self.counted, frequent)
                     if n > self.counted]
            if sum(map(len, held)) >= HELD:
                yield self._counts(held)
                held = []
        if held:
            yield self._counts(held)

    def _counts(self, held: list[np.ndarray]) -> pa.RecordBatch:
        prints, times = np.unique(np.concatenate(held), return_counts=True)
        buckets = np.arange(1 << self.spread)
        ends = np.searchsorted(prints >> np.uint64(64 - self.spread), np.append(buckets, len(buckets)).astype(np.uint64))
        prints, times = (prints >> np.uint64(32 - self.spread)).astype(np.uint32), enough(times, self.least)
        spans = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
        return pa.RecordBatch.from_arrays(
            [pa.array(buckets.astype(np.int32)), pa.array([packed(prints[a:b]) for a, b in spans], pa.binary()),
             pa.array([times[a:b].tobytes() for a, b in spans], pa.binary())], ["bucket", "prints", "times"])


def packed(prints: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as their steps, all first bytes before all second ones and so on, which compresses well."""
    return np.diff(prints, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint32).ravel(), dtype=np.uint32)


def enough(times: np.ndarray, least: int) -> np.ndarray:
    """Counts cut at ``least``, in the smallest type that holds it: their sum still tells what reaches it."""
    return np.minimum(times, least).astype(np.min_scalar_type(least))


def frequent_bits(bucket: pa.Table, spread: int, least: int) -> pa.Table:
    """The part of the filter that belongs to a bucket: a bit for each fingerprint counted ``least`` times or more."""
    prints = np.concatenate([unpacked(data) for data in bucket.column("prints").to_pylist()])
    times = np.frombuffer(b"".join(bucket.column("times").to_pylist()), np.min_scalar_type(least))
    order = np.argsort(prints, kind="stable")
    prints, first = np.unique(prints[order], return_index=True)
    total = np.add.reduceat(times[order], first, dtype=np.int64) if len(first) else first
    bits = np.zeros(1 << FILTER_BITS - spread, bool)
    bits[prints[total >= least] >> np.uint32(32 - FILTER_BITS + spread)] = True
    return pa.table({"bucket": bucket.column("bucket")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


class _Phrases:
    """The frequent phrases of each slice as text, with how often they occur there; and the number of all words."""

    def __init__(self, longest: int, frequent: Broadcast):
        self.longest, self.frequent = longest, frequent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            words = _Words(part)
            if not words.n:
                continue
            names = dict(zip(part.column("lang_key").to_pylist(), part.column("lang").to_pylist()))
            keys, totals = np.unique(words.lang, return_counts=True)
            yield self._rows(names, keys, pa.nulls(len(keys), pa.string()), totals)
            for n, places, prints in words.phrases(self.longest, self.longest, self.frequent.value):
                while len(places):
                    # Each fingerprint points to one of its occurrences; others count with it if they have its words.
                    _, first, group = np.unique(prints, return_index=True, return_inverse=True)
                    shown, own = places[first], places[first][group]
                    same = words.lang[places] == words.lang[own]
                    for k in range(n):
                        same &= words.number[places + k] == words.number[own + k]
                    texts = [words.words.take(pa.array(words.number[shown + k])) for k in range(n)]
                    yield self._rows(names, words.lang[shown], pc.binary_join_element_wise(*texts, b" ").cast(pa.string()),
                                     np.bincount(group[same], minlength=len(first)))
                    places, prints = places[~same], prints[~same]

    @staticmethod
    def _rows(names: dict[int, str], langs: np.ndarray, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([names[key] for key in langs.tolist()], pa.string()), phrases, pa.array(times.astype(np.int64))],
            ["lang", "phrase", "times"])


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4,
                     least: int = 30) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times in a language: lang, phrase, words, times.

    A row with 0 words and no phrase has the number of all words of a language.  A to Z count as lower case.  Phrases
    end at ``.,;:!?`` and at line ends, and their words are joined by one space.  Null languages are ``und``; null and
    empty texts have no words.  Repeated rows each count.

    Fingerprints of words are counted first, then those of pairs of frequent words, then longer ones made of frequent
    pairs.  What is frequent is kept in a filter of fixed size: where it lets rare phrases through, they are dropped in
    the end.  Last, occurrences with a frequent fingerprint are compared word by word, counted, and written as text.
    """
    name = F.coalesce(F.col(lang), F.lit("und"))
    texts = docs.select(F.col(text).alias("text"), name.alias("lang"), F.xxhash64(name).alias("lang_key"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = min(max(10, (size // BUCKET_BYTES).bit_length()), FILTER_BITS - 3)
    bits, shared, counted = np.zeros((1 << spread, 1 << FILTER_BITS - 3 - spread), np.uint8), None, 0

    def frequent(bucket: pa.Table) -> pa.Table:
        return frequent_bits(bucket, spread, least)

    for upto in sorted({min(n, longest) for n in (1, 2, longest)}):
        parts = texts.select("text", "lang_key").mapInArrow(_Fingerprints(upto, counted, shared, spread, least),
                                                            "bucket int, prints binary, times binary")
        for row in parts.groupBy("bucket").applyInArrow(frequent, "bucket int, bits binary").collect():
            bits[row.bucket] |= np.frombuffer(row.bits, np.uint8)
        shared, counted = docs.sparkSession.sparkContext.broadcast(bits.ravel().copy()), upto
    return (texts.mapInArrow(_Phrases(longest, shared), "lang string, phrase string, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
            .filter((F.col("times") >= least) | F.col("phrase").isNull())
            .select("lang", "phrase", F.when(F.col("phrase").isNull(), 0).otherwise(F.size(F.split("phrase", " "))).alias("words"),
                    "times"))


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often a phrase of two words or more occurs.  Of all ways to cut it in two, ``l`` and ``r`` are the
    counts of the parts for which the score, floor(2,000,000 * a / (l + r)), is lowest (ties: the shorter first part).
    ``n`` is the number of the language's words.  A phrase is left out if a longer one holds it in ``inside`` percent of
    its occurrences or more.  Ties in rank go to the higher ``a``, then to the smaller phrase.  See ``frequent_phrases``
    for odd rows; an empty table gives none.
    """
    counts = materialize(frequent_phrases(docs, text, lang, longest, least))
    known = counts.filter("words > 0").select("lang", "phrase", "times")
    found = counts.filter("words > 1").withColumn("parts", F.split("phrase", " "))
    joined = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", F.col("times").alias("a"), "k", joined(F.lit(1), F.col("k")).alias("left"),
                    joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
            .join(known.toDF("lang", "left", "l"), ["lang", "left"])
            .join(known.toDF("lang", "right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (l + r)")))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Every shorter phrase inside a longer one, with the longer one's count.
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: joined(start, size))))
    around = (found.filter("words > 2").select("lang", F.explode(spans).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    left = (lowest.join(around, ["lang", "phrase"], "left")
            .filter(F.expr(f"longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * {inside}")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l",
                                              "cut.r", "n", "cut.score")
