import random

from cartwheel.llm import near_duplicates
from cartwheel.llm.near_duplicates import keep_one_of_each, least_matches, near_duplicate_classes


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Class and link count of each row, from all pairs."""
    sets = [shingles(t or "") for _, t, _ in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    first = {}
    for r, (i, _, _) in zip(root, rows):
        first[r] = min(first.get(r, i), i)
    return sorted((i, first[r], n) for (i, _, _), r, n in zip(rows, root, links))


def near_copies(draw, base, count, most):
    copies = []
    for _ in range(count):
        words = list(base)
        for _ in range(draw.randint(0, most)):
            words[draw.randrange(len(words))] = f"changed{draw.random()}"
        copies.append(" ".join(words))
    return copies


def corpus(odd_texts):
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(4000)}"
    passage = [word() for _ in range(40)]
    texts = list(odd_texts)
    for size in (30, 120, 400):
        texts += near_copies(draw, [word() for _ in range(size)], 25, size // 40)
    texts += [" ".join(passage + [word() for _ in range(120)]) for _ in range(40)]
    return [(i, t, "s") for i, t in enumerate(texts)]


def test_classes_and_links_agree_with_all_pairs(documents, odd_texts):
    rows = corpus(odd_texts)
    got = near_duplicate_classes(documents(rows)).select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    draw = random.Random(2)
    rows = [(i, t, "s") for i, t in enumerate(near_copies(draw, [f"b{i}" for i in range(90)], 120, 3))]
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    got = near_duplicate_classes(documents(rows)).select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_one_row_of_each_class_stays(documents, odd_texts):
    rows = corpus(odd_texts)
    docs = documents(rows + rows[12:15] + [(None, "no id here but five words", "s"), (None, None, None)])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for _, c, _ in brute_force(rows)})
    assert ids.count(None) == 2
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_pruning_lets_through_what_may_reach_the_threshold():
    for n, least in least_matches(0.8, 1e-6):
        assert 0 < least < 0.8 * n
