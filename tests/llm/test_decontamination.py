import random
import re

import pytest

from cartwheel.llm import decontamination
from cartwheel.llm.decontamination import find_passages, remove_passages

ITEMS = "item_id long, text string"


def brute_force(texts, items, window):
    """Every occurrence of every window, by comparing word lists."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(str(i), w[k:k + window]) for i, t in items if (w := cut(t)) for k in range(max(1, len(w) - window + 1))]
    for text in texts:
        words, hit, found = cut(text), set(), set()
        for item, w in windows:
            for at in range(len(words) - len(w) + 1):
                if words[at:at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    found.add(item)
        yield len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [5_000_000, 300])
def test_agrees_with_brute_force(spark, monkeypatch, odd_texts, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["a", "b", "C", "é", "d.", "x1"]) for _ in range(n))
    items = [(i, text(draw.randint(1, 14))) for i in range(60)] + [(70, None), (71, ""), (72, "..."), (5, text(9)), (8, "a b")]
    texts = [text(draw.randint(0, 60)) for _ in range(80)] + [t for t in odd_texts if t is None or len(t) < 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = find_passages(docs, spark.createDataFrame(items, ITEMS), window=4).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == list(brute_force(texts, items, 4))


def test_long_texts_and_no_items(spark, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    longest = max(filter(None, odd_texts), key=len)
    found = find_passages(docs, spark.createDataFrame([(1, longest[500:60_000])], ITEMS)).collect()
    assert [r["items"] for r in found if r.n_hit > 9_000] == [["1"]]
    none = find_passages(docs, spark.createDataFrame([], ITEMS)).collect()
    assert len(none) == len(odd_texts) and not any(r.n_hit for r in none)
    assert find_passages(docs.limit(0), spark.createDataFrame([(1, "a")], ITEMS)).collect() == []


def test_removal_keeps_columns_and_cuts_only_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    own = " ".join(f"own{i}" for i in range(20))
    rows = [(1, f"{own}. One TWO three, four five six seven eight nine ten! {own}", "x", 7), (2, item, "y", 8), (3, None, None, None),
            (4, own, "z", 9), (4, own, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, n_hit int")
    left = remove_passages(docs, spark.createDataFrame([(1, item)], ITEMS))
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=lambda r: r.doc_id) == [(1, f"{own}. ! {own}", "x", 7), rows[2], rows[3], rows[4]]
