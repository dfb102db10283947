import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from cartwheel.llm import phrases
from cartwheel.llm.phrases import mine_phrases

DOCS = "text string, lang string, n int"


def brute_force(rows, least, top, longest=4):
    counts, words = {}, Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    for lang, f in sorted(counts.items()):
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, words[lang], -score


def texts(draw, n):
    """Texts with set phrases among random words, made up for the test."""
    some = ["new york", "of the", "in the middle of", "a", "B", "é", "漢字", "lamp", "x\x1cy", "the"]
    for _ in range(n):
        yield "".join(draw.choice(some) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(40))


def test_agrees_with_brute_force(spark, odd_texts):
    draw = random.Random(6)
    rows = [(t, draw.choice(["en", "en", "de", None, "und"]), 1) for t in texts(draw, 150)]
    rows += [(t, "en", None) for t in odd_texts if t is None or len(t) < 1000]
    found = mine_phrases(spark.createDataFrame(rows, DOCS).repartition(3), least=6, top=30).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == list(brute_force(rows, 6, 30))


def test_phrases_with_one_fingerprint_are_told_apart(monkeypatch):
    monkeypatch.setattr(phrases, "mix", lambda prints: prints * np.uint64(0))
    everything = SimpleNamespace(value=np.full(1 << phrases.FILTER_BITS - 3, 255, np.uint8))
    part = pa.RecordBatch.from_pydict({"text": ["a b a b", "a c"], "lang": ["en", "de"], "lang_key": [1, 2]})
    counts = Counter()
    for rows in phrases._Phrases(2, everything)([part]):
        for r in rows.to_pylist():
            counts[r["lang"], r["phrase"]] += r["times"]
    assert +counts == {("en", None): 4, ("en", "a"): 2, ("en", "b"): 2, ("en", "a b"): 2, ("en", "b a"): 1,
                       ("de", None): 2, ("de", "a"): 1, ("de", "c"): 1, ("de", "a c"): 1}


def test_one_long_text_and_no_rows(spark, odd_texts):
    longest = max(filter(None, odd_texts), key=len)
    found = mine_phrases(spark.createDataFrame([(longest, "en", 1)], DOCS), least=200).orderBy("rank").collect()
    assert [tuple(r) for r in found] == list(brute_force([(longest, "en", 1)], 200, 2000))
    assert mine_phrases(spark.createDataFrame([], DOCS)).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, None, 1), ("a b", "en", 1)], DOCS)).collect() == []


def test_packed_numbers_come_back():
    prints = np.sort(np.random.default_rng(2).integers(0, 1 << 32, 1000, dtype=np.uint32))
    assert (phrases.unpacked(phrases.packed(prints)) == prints).all() and not len(phrases.unpacked(phrases.packed(prints[:0])))
