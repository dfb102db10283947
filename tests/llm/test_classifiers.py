import random

import pytest

from cartwheel.llm import language_id, quality_model, toxicity
from cartwheel.llm.labelled import labelled_sample
from pyspark.sql import functions as F

SYLLABLES = ["ri", "ver", "sto", "ne", "la", "mp", "win", "dow", "ta", "ble", "gar", "den"]


def prose(draw, words=60, syllables=SYLLABLES):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words))


def test_toxicity_catches_gapped_insults_and_leaves_clean_texts(documents, odd_texts):
    draw = random.Random(4)
    insults = ["numbskull", "dimwitted", "blockhead", "nitwitted"]  # made up for the test
    insult = lambda text, words: " ".join([text[:100], words[0], text[100:], words[1]])
    examples = [(prose(draw), 0) for _ in range(150)]
    examples += [(insult(prose(draw), draw.sample(insults, 2)), 1) for _ in range(60)]
    model = toxicity.train(examples)
    rows = [(i, insult(prose(draw), draw.sample(insults, 2)), "s") for i in range(20)]
    rows += [(100 + i, insult(prose(draw), w), "s") for i, w in enumerate(
        [["n.u.m.b.s.k.u.l.l", "b1ockhead"], ["d i m w i t t e d", "numb-skull"], ["numbxskull", "blockheaad"]])]
    rows += [(200 + i, prose(draw), "s") for i in range(40)] + [(300 + i, t, "s") for i, t in enumerate(odd_texts)]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(rows), model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all(s >= 0.5 for i, s in scores.items() if i < 200)
    assert all(s < 0.5 for i, s in scores.items() if i >= 200)


def toxicity_of(documents, insults, texts):
    """Scores of texts under a model learned from prose with two of the insults in each toxic text."""
    draw = random.Random(4)
    examples = [(prose(draw), 0) for _ in range(150)]
    examples += [(" ".join([prose(draw), *draw.sample(insults, 2)]), 1) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    scored = toxicity.score_toxicity(documents(rows), toxicity.train(examples)).collect()
    return [r.score for r in sorted(scored, key=lambda r: r.doc_id)]


def test_insults_far_into_a_run_without_spaces_are_found(documents):
    draw = random.Random(8)
    insults = ["numbskull", "dimwitted", "blockhead", "nitwitted"]  # made up for the test
    runs = [sign.join([*prose(draw, 20).split(), *draw.sample(insults, 2)]) for sign in "/-.," for _ in range(5)]
    scores = toxicity_of(documents, insults, runs + [sign.join(prose(draw, 20).split()) for sign in "/-.," for _ in range(5)])
    assert all(s >= 0.5 for s in scores[:20]) and all(s < 0.5 for s in scores[20:])


def test_short_insults_with_a_letter_put_in_are_found(documents):
    draw = random.Random(3)
    insults = ["fzok", "quzzy", "jyfik", "zupfok", "bohux"]  # made up for the test
    changed = lambda w: (at := draw.randint(1, len(w) - 1)) and w[:at] + draw.choice("abehknprsuxy") + w[at:]
    texts = [" ".join([prose(draw), *map(changed, draw.sample(insults, 2))]) for _ in range(60)]
    scores = toxicity_of(documents, insults, texts + [prose(draw) for _ in range(60)])
    found = sum(s >= 0.5 for s in scores[:60])
    assert found >= 54 and all(s < 0.5 for s in scores[60:]), found


def test_one_insult_is_enough(documents):
    draw = random.Random(5)
    insults = ["numbskull", "dimwitted", "blockhead", "nitwitted"]  # made up for the test
    texts = [" ".join([prose(draw), draw.choice(insults), prose(draw)]) for _ in range(40)]
    scores = toxicity_of(documents, insults, texts + [prose(draw, 120) for _ in range(60)])
    assert all(s >= 0.5 for s in scores[:40]) and all(s < 0.5 for s in scores[40:])


def test_quality_is_learned_from_the_look_of_texts(documents, odd_texts):
    draw = random.Random(6)
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "### "),
             lambda t: " ".join(w for w in t.split()[:6] for _ in range(9))]
    examples = [(prose(draw).capitalize(), 1) for _ in range(120)] + [(draw.choice(spoil)(prose(draw)), 0) for _ in range(60)]
    model = quality_model.train(examples)
    rows = [(i, prose(draw, syllables=["öl", "été", "no", "ja"]), "s") for i in range(20)]
    rows += [(100 + i, spoil[i % 4](prose(draw)), "s") for i in range(20)]
    rows += [(200 + i, t, "s") for i, t in enumerate(odd_texts)]
    scores = {r.doc_id: r.score for r in quality_model.score_quality(documents(rows), model).collect()}
    assert all(scores[i] >= 0.5 for i in range(20)) and all(scores[100 + i] < 0.5 for i in range(20))
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())


@pytest.mark.parametrize("module", [toxicity, quality_model])
def test_one_sided_or_missing_labels(module):
    for examples in ([], [("a b c", 0)], [("a b c", 1), ("d", 1)]):
        module.train(examples)


def test_languages_are_told_apart(spark, documents, odd_texts):
    draw = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ein", "ung"], "cc": ["漢", "字", "文"]}
    rows = [(i, prose(draw, 50, syllables[lang]), lang) for i, lang in enumerate(list(syllables) * 20)]
    learned = documents([(i, t, "s") for i, t, _ in rows]).drop("lang").join(
        spark.createDataFrame([(i, lang) for i, _, lang in rows] + [(7000, None)], "doc_id long, lang string"), "doc_id")
    models = language_id.train(language_id.count_grams(learned))
    unseen = [(100 * k + i, prose(draw, 8, s), "s") for k, s in enumerate(syllables.values()) for i in range(10)]
    unseen += [(1000 + i, t, "s") for i, t in enumerate(odd_texts)] + [(2000, "Привет, мир! " * 9, "s")]
    got = {r.doc_id: r for r in language_id.predict_languages(documents(unseen), models).collect()}
    assert [got[100 * k + i].lang_pred for k in range(3) for i in range(10)] == [x for x in syllables for _ in range(10)]
    assert [got[1000 + i].lang_pred == "und" for i in range(3)] == [True] * 3 and got[1009].lang_pred != "und"
    assert not got[2000].accepted and got[5].accepted and len(got) == len(unseen)
    in_blocks = language_id.train(language_id.count_grams(learned), most_grams=100)
    assert in_blocks.blocks > 2
    for row in language_id.predict_languages(documents(unseen), in_blocks).collect():
        one = got[row.doc_id]
        assert (row.lang_pred, row.accepted) == (one.lang_pred, one.accepted) and abs(row.score - one.score) < 1e-4
    nothing = language_id.train(language_id.count_grams(learned.limit(0)))
    assert {r.lang_pred for r in language_id.predict_languages(documents(unseen), nothing).collect()} == {"und"}
    assert language_id.predict_languages(learned.limit(0), models).isEmpty()


def test_kneser_ney_probabilities_sum_to_one():
    import numpy as np
    import pyarrow as pa

    grams, _, _ = language_id.text_grams(pa.array(["abcab cabba", "bacab"]))
    triples = np.unique(grams & np.uint64((1 << 48) - 1))
    counted = [np.unique(g, return_counts=True) for g in (grams, triples & np.uint64((1 << 32) - 1))]
    model = language_id._kneser_ney(*[x.astype(t) for c in counted for x, t in zip(c, (np.uint64, float))])
    context = grams[5] >> np.uint64(16) << np.uint64(16)
    letters = np.arange(1 << 12, dtype=np.uint64)
    known = language_id._probability(model, context | letters, language_id.ORDER).sum()
    assert abs(known - 1) < 1e-9


def test_samples_are_bounded_and_repeatable(spark, documents):
    docs = documents([(i, f"text {i}", "s") for i in range(50)] + [(3, None, "s")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    draw = lambda: labelled_sample(docs, labels, "toxic", F.col("doc_id") > 9, 5, seed=1)
    assert draw() == draw() and sorted(y for _, y in draw()) == [0] * 5 + [1] * 5
    assert all(int(t.split()[1]) > 9 and int(t.split()[1]) % 2 == y for t, y in draw())
