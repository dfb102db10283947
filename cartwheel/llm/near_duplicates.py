"""N-gram Jaccard join: banded MinHash candidates, Bayesian pruning, exact verification, linked classes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.slices import mix, raw_text, text_slices, word_hashes, word_spans
from cartwheel.sources.storage import materialize

BANDS, ROWS = 27, 5
HASHES = BANDS * ROWS
#: A task compares at most two blocks of so many texts or shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 2_000_000

_seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word windows; of the whole text if it is shorter."""
    data, bounds = raw_text(texts)
    starts, ends, first = word_spans(data, bounds)
    words = word_hashes(data, starts, ends)
    windows = np.zeros(len(words), np.uint64)
    for k in range(width):
        factor = np.uint64((2 * k + 3) * 0xD6E8FEB86659FD93 % 2**64)
        windows[:len(words) - k] += words[k:] * factor
    mix(windows)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(windows[a:b - width + 1]))
        else:
            sets.append(mix(np.array([(words[a:b] * np.arange(1, b - a + 1, dtype=np.uint64)).sum()], np.uint64))
                        if b > a else np.zeros(0, np.uint64))
    return sets


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``HASHES`` hash functions, as 32 bits."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 256):
        np.minimum(lowest, (_seeds[:, None] * shingles[at:at + 256]).min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    factors = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    return mix((mix(rows + np.uint64(1)) * factors).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[tuple[int, int], ...]:
    """After n hashes compared, the fewest matches with which a pair may still go on.

    With a uniform prior, the chance that the similarity is at least t after m of n matches is that of at most m
    successes in n + 1 throws with probability t.
    """
    steps = []
    for n in (15, 30, 60, HASHES):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        steps.append((n, m))
    return tuple(steps)


class _Bands:
    """(fingerprint, band keys, shingle count) of each text."""

    def __init__(self, width: int):
        self.width = width

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), self.width)
            keys = band_keys(np.stack([min_hashes(s) for s in sets])).view(np.int64)
            rows = [row if len(s) else None for row, s in zip(keys.tolist(), sets)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("print"), pa.array(rows, pa.list_(pa.int64())),
                 pa.array([len(s) for s in sets], pa.int64())], ["id", "print", "keys", "shingles"])


class _Payload:
    """Shingles and signature of each text that has a possible partner."""

    def __init__(self, width: int):
        self.width = width

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), self.width)
            yield pa.RecordBatch.from_arrays(
                [part.column("print"), part.column("copies"), pa.array([s.tobytes() for s in sets]),
                 pa.array([min_hashes(s).tobytes() for s in sets])], ["print", "copies", "set", "signature"])


class _Compare:
    """Links within each group of rows with one key: counts for each text, and edges that span what is linked."""

    def __init__(self, threshold: float, tolerance: float):
        self.threshold, self.tolerance = threshold, tolerance

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in ("bucket", "low", "high")]
            cuts = [0, *(np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(a, b - a)
                if held and any(held[0].column(c)[0] != part.column(c)[0] for c in ("bucket", "low", "high")):
                    yield self._links(held)
                    held = []
                if b > a:
                    held.append(part)
        if held:
            yield self._links(held)

    def _links(self, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        group = pa.Table.from_batches(parts)
        prints, band = group.column("print").to_pylist(), group.column("band")[0].as_py()
        block, copies = group.column("block").to_numpy(), group.column("copies").to_numpy()
        across = group.column("low")[0] != group.column("high")[0]
        signatures = np.stack([np.frombuffer(s, np.uint32) for s in group.column("signature").to_pylist()])
        sets = [np.frombuffer(s, np.uint64) for s in group.column("set").to_pylist()]
        sizes, keys = np.array([len(s) for s in sets]), band_keys(signatures)
        terms = np.unique(np.concatenate(sets), return_inverse=True)[1]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        marks, links, root = np.zeros(len(terms), bool), np.zeros(len(sets), np.int64), np.arange(len(sets))
        for i in range(len(sets) - 1):
            other = np.arange(i + 1, len(sets))
            if across:
                other = other[block[other] != block[i]]
            # Each pair counts in the first band that it shares, and nowhere else.
            other = other[~(keys[other, :band] == keys[i, :band]).any(axis=1)]
            ratio = np.minimum(sizes[other], sizes[i]) / np.maximum(sizes[other], sizes[i])
            other = other[ratio >= self.threshold]
            for n, least in least_matches(self.threshold, self.tolerance):
                other = other[(signatures[other, :n] == signatures[i, :n]).sum(axis=1) >= least]
            if not len(other):
                continue
            own = terms[bounds[i]:bounds[i + 1]]
            marks[own] = True
            both = np.array([np.count_nonzero(marks[terms[bounds[j]:bounds[j + 1]]]) for j in other])
            marks[own] = False
            linked = other[both >= self.threshold * (sizes[i] + sizes[other] - both) - 1e-9]
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            joined = np.unique(root[np.append(linked, i)])
            root[np.isin(root, joined)] = joined[0]
        found = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array([prints[i] for i in found], pa.string()), pa.array([prints[root[i]] for i in found], pa.string()),
             pa.array(links[found])], ["print", "to", "links"])


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                           threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row for each row of ``docs``: doc_id, print, class_id, class_print, n_links.

    Two texts are linked when the sets of their ``width``-word windows have a Jaccard similarity of at least
    ``threshold``.  Linked texts and their links' links form a class, named by its smallest doc_id.  ``n_links`` counts
    the other rows that a row is linked to, exact copies included.  ``print`` is the MD5 of the text and
    ``class_print`` that of the text chosen to stand for the class.  A text of fewer than ``width`` words is one window.
    Null texts and texts without a word have no links and a class of their own, named by the row's doc_id.  Null ids
    come last when a class is named.

    Copies of a text are one row from the start.  Texts that share a MinHash band are candidates; at similarity 0.8 a
    pair shares none with probability 2e-5, and far less above.  Of bands with the same members one is kept.  Large
    ones are cut into blocks, and every pair of blocks is a task's group of its own, so no group is collected whole.
    In it, signatures are compared in steps, pairs drop out once the posterior chance of reaching the threshold is
    below ``tolerance``, and the rest is verified on the sets themselves.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.md5(F.col(text)).alias("print"), F.col(text).alias("text"))
    seen = materialize(rows.mapInArrow(_Bands(width), "id long, print string, keys array<long>, shingles long"))
    texts = materialize(seen.filter(F.col("keys").isNotNull()).groupBy("print").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("keys").alias("keys"),
        F.first("shingles").alias("shingles")))
    members = texts.select("print", "shingles", F.posexplode("keys").alias("band", "bucket"))
    # Buckets with the same members would find the same pairs; the one of the lowest band is kept.
    full = (members.groupBy("bucket", "band")
            .agg(F.count("*").alias("n"), F.sum("shingles").alias("size"), F.min("print").alias("_a"),
                 F.bit_xor(F.xxhash64("print")).alias("_b"), F.bit_xor(F.xxhash64("print", F.lit(1))).alias("_c"))
            .filter("n > 1").groupBy("n", "size", "_a", "_b", "_c").agg(F.min(F.struct("band", "bucket")).alias("_k"))
            .select("_k.bucket", "_k.band",
                    F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("size") / BLOCK_SHINGLES)).alias("blocks")))
    chosen = materialize(members.select("print", "band", "bucket").join(full, ["bucket", "band"]))
    wanted = chosen.select("print").distinct().join(texts.select("print", "id", "copies"), "print")
    payload = (rows.join(wanted.withColumnRenamed("id", "_id"), "print")
               .filter(F.col("id").eqNullSafe(F.col("_id"))).select("print", "copies", "text")
               .mapInArrow(_Payload(width), "print string, copies long, set binary, signature binary")
               .dropDuplicates(["print"]))
    block = F.pmod(F.xxhash64("print", "bucket"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high")))
    compared = (chosen.withColumn("block", block).join(payload, "print")
                .withColumn("pair", F.explode(pairs)).select("*", "pair.low", "pair.high").drop("pair", "blocks")
                .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                .mapInArrow(_Compare(threshold, tolerance), "print string, to string, links long"))
    links = materialize(compared)
    classes = linked_classes(links.filter("print <> to").select(F.col("print").alias("a"), F.col("to").alias("b")))
    counted = links.groupBy("print").agg(F.sum("links").alias("links"))
    joined = (texts.select("print", "id", "copies").join(classes, "print", "left").join(counted, "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    order = F.struct(F.col("id").isNull().alias("n"), F.col("id").alias("id"), F.col("print").alias("print"))
    named = joined.groupBy("root").agg(F.min(order).alias("first"))
    labelled = joined.join(named, "root").select(
        "print", F.col("first.id").alias("class_id"), F.col("first.print").alias("class_print"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (seen.select("id", "print", F.col("keys").isNotNull().alias("worded"))
            .join(labelled, "print", "left")
            .select(F.col("id").alias("doc_id"), "print",
                    F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
                    F.coalesce("class_print", "print").alias("class_print"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def linked_classes(edges: DataFrame) -> DataFrame:
    """The connected component of every vertex in ``edges`` (a, b): columns print and root, its smallest vertex.

    Each step points every vertex to its smallest neighbour, follows the pointers twice, and contracts the edges to
    what they point to; the number of edges falls until none is left.
    """
    labels = None
    edges = materialize(edges.distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        for _ in range(2):
            ahead = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
            step = step.join(ahead, "to").select("a", F.col("next").alias("to"))
        step = materialize(step)
        if labels is None:
            labels = step.select(F.col("a").alias("print"), F.col("to").alias("root"))
        else:
            moved = step.select(F.col("a").alias("root"), F.col("to").alias("next"))
            labels = materialize(labels.join(moved, "root", "left")
                                 .select("print", F.coalesce("next", "root").alias("root")))
        edges = materialize(
            edges.join(step.withColumnRenamed("to", "ta"), "a")
            .join(step.select(F.col("a").alias("b"), F.col("to").alias("tb")), "b")
            .filter("ta <> tb").select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct())
        if edges.isEmpty():
            return labels


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                     threshold: float = 0.8) -> DataFrame:
    """The documents with one row left of each near-duplicate class, columns unchanged.

    The row that stays has the smallest doc_id.  Texts without a word are no copies of each other and all stay.
    """
    classes = near_duplicate_classes(docs, doc_id, text, width, threshold)
    stays = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("print") == F.col("class_print"))
    # Joined by id as well as text, so that the copies of one text are spread over all tasks.
    keys = {"_id": F.coalesce(F.col("doc_id"), F.lit(0)), "_no_id": F.col("doc_id").isNull(), "_print": F.col("print")}
    linked = materialize(classes.filter("n_links > 0").select(stays.alias("_stays"), *[c.alias(k) for k, c in keys.items()])
                         .distinct())
    marked = (docs.select(F.struct("*").alias("row"), F.coalesce(F.col(doc_id), F.lit(0)).alias("_id"),
                          F.col(doc_id).isNull().alias("_no_id"), F.md5(F.col(text)).alias("_print"))
              .join(linked, [*keys], "left").filter(F.coalesce("_stays", F.lit(True))))
    # Repeated rows of the one that stays are told apart from rows without a partner, which are never merged.
    own = F.when(F.col("_stays").isNull(), F.monotonically_increasing_id())
    return marked.withColumn("_own", own).dropDuplicates([*keys, "_own"]).select("row.*")
