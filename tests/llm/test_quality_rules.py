import re
from collections import Counter

from cartwheel.llm.quality_rules import Rule, score_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i:i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_metrics_agree_with_a_plain_count(documents, odd_texts):
    rows = score_rules(documents([(i, t, "s") for i, t in enumerate(odd_texts)])).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == measures(odd_texts[row.doc_id]), row.doc_id
        assert row.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (row.base_failed and row.kept)


def test_clean_prose_stays_and_broken_rules_are_named(documents):
    prose = " ".join(f"the river{i} and stone{i} to house{i}" for i in range(20))
    shouted = " ".join(f"RIVER{i}!!" for i in range(80))
    rows = {r.doc_id: r for r in score_rules(documents([(1, prose, "s"), (2, shouted, "s")])).collect()}
    assert rows[1].kept and rows[1].failed_rules == []
    assert not rows[2].kept and rows[2].failed_rules == ["emphasis", "stop_words"]


def test_thresholds_come_from_the_table(documents):
    docs = documents([(1, "one two three", "s")])
    strict = score_rules(docs, rules=(Rule("long", "n_words", low=4),), min_words=1).first()
    loose = score_rules(docs, rules=(Rule("long", "n_words", low=3),), min_words=1).first()
    assert strict.failed_rules == ["long"] and not strict.kept and loose.kept


def test_other_columns_may_share_names(documents):
    docs = documents([(1, "a b", "s")]).withColumnsRenamed({"source": "n_words", "lang": "_text"})
    assert score_rules(docs).first().n_words == 2
    assert score_rules(docs.limit(0)).count() == 0


def test_stop_words_count_in_any_case_and_only_where_the_language_has_a_list(documents):
    russian = " ".join(f"слово{i} дом{i} река{i}" for i in range(30))
    docs = documents([(1, russian, "ru"), (2, russian, "en"), (3, russian, None),
                      (4, " ".join(f"THE HOUSE{i} OF STONE{i}" for i in range(30)), "en")])
    kept = {r.doc_id: r.kept for r in score_rules(docs, lang="source").collect()}
    assert kept == {1: True, 2: False, 3: False, 4: True}
