"""Exact top-k inner-product search: term-at-a-time accumulation over blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.storage import materialize

BLOCK_ROWS = 4096


def quantize(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component as a long; null where the vector or a component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(True)),
                  F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
          vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row: query_id, rank, vec_id, score.

    Every other row is a candidate.  Ties go to the smaller id; a query with fewer candidates gets them all.  Rows
    with a null id or vector take no part, and vectors of different lengths meet only their own kind.  Repeated rows of
    a candidate each count.  Rows that repeat a query id with the same vector give one answer, and never each other.

    Queries and candidates are packed into blocks of at most ``BLOCK_ROWS`` rows.  Every query block meets every
    candidate block once: Spark broadcasts the query blocks if they are small and pairs partitions otherwise.  A task
    holds one pair of blocks and returns ``k`` rows a query, which a grouped merge brings together.
    """
    usable = vectors.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    packed = "n int, ids binary, data binary"
    asked = materialize(usable.filter("q").select("id", "v").distinct().mapInArrow(_pack, packed)
                        .toDF("qn", "qids", "qdata"))
    held = materialize(usable.select("id", "v").mapInArrow(_pack, packed))
    # These products pass 32 bits where both blocks are full.
    same_length = (F.octet_length("data").cast("long") * F.col("qn")
                   == F.octet_length("qdata").cast("long") * F.col("n"))
    found = held.crossJoin(asked).filter(same_length)
    partial = found.mapInArrow(_Scorer(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length, stored by component: each row of ``data`` is one term's posting list."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            ids, lists = part.column(0).to_numpy(zero_copy_only=False), part.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                block = values[starts[rows][:, None] + np.arange(size)].T
                yield pa.RecordBatch.from_pydict({
                    "n": pa.array([len(rows)], pa.int32()), "ids": pa.array([ids[rows].astype(np.int64).tobytes()]),
                    "data": pa.array([np.ascontiguousarray(block, np.int64).tobytes()])})


class _Scorer:
    """Scatter the weighted postings of each query term into dense score rows, then select each row's best."""

    def __init__(self, k: int, rows: int = 16):  # few enough for their scores to stay in the cache
        self.k, self.rows = k, rows

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, ids, data, qn, qids, qdata in zip(*(c.to_pylist() for c in batch.columns)):
                ids, qids = np.frombuffer(ids, np.int64), np.frombuffer(qids, np.int64)
                postings = np.frombuffer(data, np.int64).reshape(-1, n)
                queries = np.frombuffer(qdata, np.int64).reshape(-1, qn)
                for at in range(0, qn, self.rows):
                    yield self._best(ids, postings, qids[at:at + self.rows], queries[:, at:at + self.rows])

    def _best(self, ids: np.ndarray, postings: np.ndarray, qids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        scores = np.zeros((len(qids), len(ids)), np.int64)
        for term, weights in zip(postings, queries):
            hit = np.flatnonzero(weights)
            if len(hit) == len(qids):
                scores += weights[:, None] * term
            elif len(hit):
                scores[hit] += weights[hit, None] * term
        allowed = ids != qids[:, None]
        k = min(self.k, len(ids))
        lowest = np.iinfo(np.int64).min
        scores[~allowed] = lowest
        # All that reach the k-th score stay in, so that ties are settled by id and not by place.
        bar = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        rows, cols = np.nonzero((scores >= bar[:, None]) & allowed)
        order = np.lexsort((ids[cols], -scores[rows, cols], rows))
        rows, cols = rows[order], cols[order]
        first = np.searchsorted(rows, np.arange(len(qids)))
        keep = np.arange(len(rows)) - first[rows] < self.k
        rows, cols = rows[keep], cols[keep]
        return pa.RecordBatch.from_pydict({"query_id": pa.array(qids[rows]), "vec_id": pa.array(ids[cols]),
                                           "score": pa.array(scores[rows, cols])})
