import random
from collections import defaultdict
from math import floor, inf, nan

import numpy as np

from cartwheel.llm import vector_codes
from cartwheel.llm.vector_codes import Codebook, compress_vectors, digest, encode_embeddings

EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def brute_force(rows, parts=4, entries=256, rounds=4):
    """Plain k-means of each part over Python integers: rows of (vec_id, code, error, label_error) and all entries."""
    kept = sorted((i, [floor(x * 1024) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and abs(x) < inf for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min((far(x, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for row in cut:
                members[nearest(row[p], book)[1]].append(row[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e
                        for k, e in enumerate(book)]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    by_label = defaultdict(int)
    for (_, _, label), f in zip(kept, found):
        by_label[label] += sum(d for d, _ in f)
    return sorted((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), by_label[label])
                  for (i, _, label), f in zip(kept, found)), books


def embeddings(n, seed=11):
    """Vectors in a few groups, with many equal parts."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    return [(i, [x + draw.choice([0.0, 0.01, draw.gauss(0, 0.1)]) for x in draw.choice(centres)],
             draw.choice([None, 1, 1, 1, 2])) for i in range(n)]


def test_agrees_with_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 100)
    rows = embeddings(700)
    rows += [(900, None, 1), (901, [nan] * 8, 1), (902, [inf] + [0.0] * 7, 2), (903, [None] * 8, None), rows[500]]
    draw = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), EMBEDDINGS).repartition(3)
    found = encode_embeddings(draw).collect()
    expected, books = brute_force(rows)
    assert sorted(tuple(r)[:4] for r in found) == expected
    assert {r.codebooks_sha256 for r in found} == {digest(np.array(books))}


def test_few_rows_equal_rows_and_no_rows(spark):
    rows = [(i, [0.5, -0.25, 0.1, 1.0], None) for i in range(5)]
    found = encode_embeddings(spark.createDataFrame(rows, EMBEDDINGS)).collect()
    assert sorted(tuple(r)[:4] for r in found) == [(i, "00000000", 0, 0) for i in range(5)]
    assert encode_embeddings(spark.createDataFrame([], EMBEDDINGS)).collect() == []
    assert encode_embeddings(spark.createDataFrame([(1, None, 1)], EMBEDDINGS)).collect() == []


def test_odd_lengths_ids_and_columns(spark):
    rows = [(1, [3, 4, 5, 6, 7], "a"), (None, [3, 4, 5, 6, 8], "b"), (2, [1], "c"), (3, [], "d"), (4, None, "e"),
            (5, [1 << 60, 0, 0, 0, 0], "f")]
    table = spark.createDataFrame(rows, "id long, v array<long>, k0 string")
    coded, books = compress_vectors(table, keep=("k0", "id"), vec_id="id", vector="v", parts=2, entries=2, rounds=1)
    assert sorted((r.k0, r.id) for r in coded.collect()) == [("a", 1), ("b", None), ("f", 5)]
    assert books.shape == (2, 2, 3)


def test_balls_give_the_same_entries_as_all_distances():
    draw = np.random.default_rng(4)
    entries = draw.integers(-50, 50, (40, 3))
    entries[7] = entries[3]  # a tie for every part near them
    parts = draw.integers(-60, 60, (3000, 3))
    best, distance = Codebook(entries).assign(parts, draw.integers(0, 40, 3000))
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (best == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
