"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a learned codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.exact_search import quantize
from cartwheel.sources.storage import materialize

BLOCK_ROWS = 32_768
#: Rows whose distances to all entries are held at once.
CHUNK_ROWS = 8192
#: Integer components beyond this count as this, so that all sums stay exact in 64 bits.
LARGEST = 1 << 24


class Codebook:
    """The entries for one part position, and for each entry all others by their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.gaps = squared_distances(entries, entries)
        self.near = np.argsort(self.gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(self.gaps, self.near, axis=1)

    def assign(self, parts: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part (ties to the lower number) and its squared distance, starting from entries ``old``.

        The parts of one old entry form a ball around it.  Another entry can be as near to a part only if it lies
        within twice the part's own distance, by the triangle inequality.  So the ball's radius limits the entries that
        matter; the core, parts with no entry in reach, keeps its entry; and the rest is searched ring by ring, each
        against the entries in reach of its outer edge.
        """
        own = ((parts - self.entries[old]) ** 2).sum(axis=1)
        best, distance = old.copy(), own.copy()
        order = np.lexsort((own, old))
        starts = np.searchsorted(old[order], np.arange(len(self.entries) + 1))
        for entry in np.flatnonzero(np.diff(starts)):
            ball = order[starts[entry]:starts[entry + 1]]
            neighbours = self.gaps[entry, :np.searchsorted(self.gaps[entry], 4 * own[ball[-1]], side="right")]
            in_reach = np.searchsorted(neighbours, 4 * own[ball], side="right")
            inner, size = np.searchsorted(in_reach, 1, side="right"), 2
            while inner < len(ball):
                outer = np.searchsorted(in_reach, size, side="right")
                candidates = np.sort(self.near[entry, :min(size, len(neighbours))])
                for at in range(inner, outer, CHUNK_ROWS):
                    ring = ball[at:min(at + CHUNK_ROWS, outer)]
                    far = squared_distances(parts[ring], self.entries[candidates])
                    chosen = far.argmin(axis=1)
                    best[ring], distance[ring] = candidates[chosen], far[np.arange(len(ring)), chosen]
                inner, size = outer, 2 * size
        return best, distance


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows; floating-point products are used where they are exact too."""
    peak = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    exact = np.float64 if 4 * rows.shape[1] * int(peak) ** 2 < 1 << 53 else np.int64
    rows, entries = rows.astype(exact), entries.astype(exact)
    return ((rows ** 2).sum(axis=1)[:, None] + (entries ** 2).sum(axis=1) - 2 * (rows @ entries.T)).astype(np.int64)


def compress_vectors(vectors: DataFrame, keep: tuple[str, ...] = ("vec_id",), vec_id: str = "vec_id",
                     vector: str = "vector", parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks by exact k-means on integer vectors and encode all: columns ``keep``, codes, error; and the books.

    ``vector`` holds longs.  Each of the ``parts`` equal parts has its own codebook, which starts as that part of the
    ``entries`` smallest ids (null ids last).  Each round assigns every part to the nearest entry and moves each entry
    to the floor of its parts' mean; entries without parts stay.  ``codes`` are the final entry numbers and ``error``
    the summed squared distance.  The books are an array (part, entry, place).

    Rows with a null or empty vector are left out, and so are vectors that are not as long as that of the smallest id.
    Zeros fill up a length that ``parts`` doesn't divide.  Repeated rows each count.  Components beyond ``LARGEST``
    count as that.  An empty table gives no rows and empty books.

    Vectors travel in blocks that carry their codes from round to round, written to the checkpoint folder each time.
    Only sums for each entry reach the driver.
    """
    usable = vectors.filter(F.size(vector) > 0).select(
        F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]).alias("kept"), F.col(vector).alias("v"),
        F.col(vec_id).alias("id"))
    by_id = [F.col("id").asc_nulls_last(), "v"]
    smallest = usable.orderBy(*by_id).select(F.size("v").alias("size")).first()
    size = smallest.size if smallest else parts
    usable = usable.filter(F.size("v") == size)
    width = -(-size // parts)
    first = np.array([r.v for r in usable.orderBy(*by_id).select("v").limit(entries).collect()], np.int64).reshape(-1, size)
    start = _padded(first, parts * width).reshape(-1, parts, width).swapaxes(0, 1)
    kinds = f"kept array<{usable.schema['kept'].dataType.simpleString()}>"
    blocks = usable.select("kept", "v").mapInArrow(
        _Pack(parts, width), f"{kinds}, vectors binary, codes binary")
    books = start
    for _ in range(rounds if start.size else 0):
        blocks = materialize(blocks.select("kept", "vectors", "codes").mapInArrow(
            _Assign(books), f"{kinds}, vectors binary, codes binary, sums array<struct<part int, entry int, n bigint, "
                            "total array<bigint>>>"))
        books = _moved(books, blocks)
    coded = blocks.select("kept", "vectors", "codes").mapInArrow(
        _Encode(books), f"{kinds}, found array<struct<codes array<int>, error bigint>>")
    rows = coded.select(F.explode(F.arrays_zip("kept", "found")).alias("r"))
    return rows.select(*[F.col(f"r.kept.k{i}").alias(c) for i, c in enumerate(keep)], "r.found.codes",
                       "r.found.error"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components, written as decimal numbers by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_embeddings(embeddings: DataFrame) -> DataFrame:
    """Four-byte codes of embeddings: vec_id, code (hex), error, label_error (summed over a label), codebooks_sha256."""
    vectors = embeddings.select("vec_id", "label", quantize(F.col("embedding")).alias("vector"))
    coded, books = compress_vectors(vectors, keep=("vec_id", "label"))
    coded = materialize(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    two_digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(two_digits, "").alias("code"), "error", "label_error",
        F.lit(digest(books)).alias("codebooks_sha256"))


def _moved(books: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Each entry at the floor of the mean of its parts."""
    width = books.shape[2]
    sums = (blocks.select(F.explode("sums").alias("s")).groupBy("s.part", "s.entry")
            .agg(F.sum("s.n").alias("n"), F.array(*[F.sum(F.col("s.total")[i]) for i in range(width)]).alias("total")))
    books = books.copy()
    for row in sums.collect():
        books[row.part, row.entry] = np.array(row.total) // row.n
    return books


def _padded(rows: np.ndarray, size: int) -> np.ndarray:
    return np.pad(np.clip(rows, -LARGEST, LARGEST), ((0, 0), (0, size - rows.shape[1])))


class _Pack:
    """Blocks of up to ``BLOCK_ROWS`` vectors, all starting at entry 0."""

    def __init__(self, parts: int, width: int):
        self.parts, self.width = parts, width

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                held.append(self._rows(batch.slice(at, BLOCK_ROWS)))
                n += len(held[-1][1])
                if n >= BLOCK_ROWS:
                    yield self._block(held)
                    held, n = [], 0
        if n:
            yield self._block(held)

    def _rows(self, batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        return batch.column(0), _padded(values, self.parts * self.width).astype(np.int32)

    def _block(self, held: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
        vectors = np.concatenate([v for _, v in held])
        return pa.RecordBatch.from_pydict({
            "kept": _one_list(pa.concat_arrays([k for k, _ in held])), "vectors": pa.array([vectors.tobytes()]),
            "codes": pa.array([bytes(2 * self.parts * len(vectors))])})


class _Blocks:
    """Assigns the parts of every block to the entries of ``books``."""

    def __init__(self, books: np.ndarray):
        self.books = books

    def assigned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts, _, width = self.books.shape
        codebooks = [Codebook(b) for b in self.books]
        for batch in batches:
            for i in range(batch.num_rows):
                vectors = np.frombuffer(batch.column(1)[i].as_buffer(), np.int32).reshape(-1, parts, width)
                old = np.frombuffer(batch.column(2)[i].as_buffer(), np.uint16).reshape(-1, parts)
                values = [vectors[:, p].astype(np.int64) for p in range(parts)]
                found = [book.assign(v, old[:, p].astype(np.int64)) for p, (book, v) in enumerate(zip(codebooks, values))]
                yield batch.slice(i, 1), values, np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


class _Assign(_Blocks):
    """The blocks with new codes, and for each entry the number and sum of its parts."""

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = self.books.shape[1]
        for block, values, codes, _ in self.assigned(batches):
            sums = []
            for part, rows in enumerate(values):
                n = np.bincount(codes[:, part], minlength=size)
                totals = np.stack([np.bincount(codes[:, part], column, size) for column in rows.T], axis=1).astype(np.int64)
                sums += [{"part": part, "entry": int(e), "n": int(n[e]), "total": totals[e]} for e in np.flatnonzero(n)]
            kind = pa.list_(pa.struct({"part": pa.int32(), "entry": pa.int32(), "n": pa.int64(),
                                       "total": pa.list_(pa.int64())}))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(1), pa.array([codes.astype(np.uint16).tobytes()]), pa.array([sums], kind)],
                ["kept", "vectors", "codes", "sums"])


class _Encode(_Blocks):
    """Codes and error of each vector of a block."""

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, codes, error in self.assigned(batches):
            each = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32),
                                            pa.array(codes.ravel().astype(np.int32)))
            found = pa.StructArray.from_arrays([each, pa.array(error)], ["codes", "error"])
            yield pa.RecordBatch.from_arrays([block.column(0), _one_list(found)], ["kept", "found"])


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
