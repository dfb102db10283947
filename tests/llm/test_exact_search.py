import random
from math import floor, inf, nan

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import exact_search
from cartwheel.llm.exact_search import quantize, top_k


def brute_force(rows, k):
    usable = [(i, [floor(x * 1024) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and abs(x) < inf for x in v)]
    found = []
    for q, a in {(i, tuple(v)) for i, v in usable if i % 5 == 0}:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def search(spark, rows, k):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    vectors = vectors.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return sorted(map(tuple, top_k(vectors, F.col("vec_id") % 5 == 0, k).collect()))


def test_agrees_with_brute_force_over_several_blocks(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(i, [draw.choice([0.0, 0.25, -0.5, draw.random()]) for _ in range(6)]) for i in range(300)]
    rows += [(301, None), (302, [nan] * 6), (305, [inf] + [0.0] * 5), (310, [None] * 6), (None, [1.0] * 6),
             rows[7], rows[8], (315, [1.0, 2.0]), (316, [0.5, 0.5])]
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 32)
    assert search(spark, rows, 10) == brute_force(rows, 10)


def test_ties_go_to_the_smaller_id_and_few_candidates_all_return(spark):
    rows = [(i, [1.0, 0.0]) for i in range(6)]
    assert search(spark, rows, 10) == brute_force(rows, 10)
    assert search(spark, rows, 2) == [(0, 1, 1, 1048576), (0, 2, 2, 1048576), (5, 1, 0, 1048576), (5, 2, 1, 1048576)]
    assert search(spark, [(0, [1.0])], 3) == []


def test_large_blocks_of_queries_meet_large_blocks_of_candidates(spark):
    n, size = 1000, 300
    vectors = spark.range(n).coalesce(1).select(
        F.col("id").alias("vec_id"), F.expr(f"transform(sequence(1, {size}), x -> id * x * x % 101)").alias("vector"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, F.lit(True), 2).collect()}
    rows = np.arange(n)[:, None] * np.arange(1, size + 1) ** 2 % 101
    scores = rows @ rows.T
    np.fill_diagonal(scores, -1)
    order = np.argsort(-scores, axis=1, kind="stable")
    assert found == {(q, k + 1): (order[q, k], scores[q, order[q, k]]) for q in range(n) for k in range(2)}
