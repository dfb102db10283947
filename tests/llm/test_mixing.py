import re

import pytest

from cartwheel.llm.mixing import mix_sources, source_targets


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share by weight, cap, and hand the excess on until no target is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100, None: 7}, {"b": 5}, {"a": 0, "b": 10, "c": 900},
                                   {f"s{i:02}": (i * 37) % 101 + 1 for i in range(23)}])
def test_targets_fill_like_water(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(expected_targets(sizes))


def test_taken_words_come_near_the_targets_and_reruns_agree(documents, odd_texts):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), f"s{i % 4}" if i % 3 else "hot") for i in range(1500)]
    rows += [(2000 + i, t, None) for i, t in enumerate(odd_texts)] + rows[:5]
    got = mix_sources(documents(rows)).collect()
    again = mix_sources(documents(rows, parts=7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    largest, taken, target = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        assert r.size == sizes[r.doc_id] and r.taken == r.copies * r.size <= 2 * r.size
        largest[s], taken[s], target[s] = max(largest.get(s, 0), r.size), taken.get(s, 0) + r.taken, r.target
    for s in target:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6


def test_better_documents_enter_more_often(documents):
    rows = [(i, ("word " if i % 2 else "wo## ") * 10, "s") for i in range(2000)]
    copies = {r.doc_id: r.copies for r in mix_sources(documents(rows), share=0.5).collect()}
    assert sum(copies[i] for i in range(1, 2000, 2)) > 1.3 * sum(copies[i] for i in range(0, 2000, 2))


def test_empty_table(documents):
    assert mix_sources(documents([(1, "a", "s")]).limit(0)).count() == 0
