import re

from cartwheel.llm.pii import (base_spans, find_personal_data, learn_patterns, mask_personal_data, masked, passes_luhn)

# All addresses and numbers here are made up for the tests.
TEXTS = [
    "write to a.b@mail.example.com, b@c or @x.y z@d.e@f.g q@@r.s", "hosts 10.0.0.1 256.1.1.1 1.2.3.4.5 and 007.8.9.10",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 12", "call +1 (988) 555-2485 now, not +12 34 or + 123456789",
    "é漢🙂 +49 30 1234567 x@y.zz", "", "a" * 5000 + "@" + "b." * 3000 + "c",
]


def expected(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) < 256 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 13 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_base_spans_agree_with_the_patterns():
    for text in TEXTS:
        assert base_spans(text) == expected(text), text[:60]
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_contexts_of_seeds_reveal_unseen_identifiers(documents):
    rows = [(i, f"The lamp {i} is here. Telephone: +49 30 55512{i:02} and the river", "s") for i in range(20)]
    rows += [(50, "Telephone: 030 5551299 rings", "s"), (51, "The lamp weighs the 030 5551299 grams", "s"), (52, None, "s")]
    docs = documents(rows)
    patterns = learn_patterns(docs)
    assert patterns["telephone:"] == "phone" and "the" not in patterns
    found = {r.doc_id: r for r in find_personal_data(docs, patterns).collect()}
    assert [tuple(s) for s in found[50].added] == [("phone", 11, 22)] and found[50].base == []
    assert found[51].added == [] and found[52].base == [] and len(found[0].base) == 1
    texts = {r.doc_id: r.text for r in mask_personal_data(docs, patterns).collect()}
    assert texts[50] == "Telephone: [PHONE] rings" and texts[51] == rows[21][1] and texts[52] is None


def test_repeated_identifiers_count_each_time(documents):
    rows = [(i, f"Telephone: +49 30 55512{i:02} rings", "s") for i in range(6)]
    rows += [(100 + i, "Telephone: +49 30 5550000 rings", "s") for i in range(60)] + [(200, "Telephone: 030 5551299", "s")]
    for parts in (1, 7):
        patterns = learn_patterns(documents(rows, parts))
        assert patterns["telephone:"] == "phone"
    joined = [(i, t.replace(": ", ":"), s) for i, t, s in rows]
    assert learn_patterns(documents(joined))["telephone:"] == "phone"


def test_no_pattern_is_lost_where_they_are_too_many_to_broadcast(documents):
    rows = [(i, f"see +49 30 55512{i:02} or see x and see y. Telephone: +49 30 55513{i:02}", "s") for i in range(9)]
    rows += [(20 + i, f"see +49 30 55514{i:02} or see x, see y. Mobile: +49 30 55515{i:02}", "s") for i in range(6)]
    rows += [(50, "Telephone: 030 5551299 rings", "s"), (51, "Mobile: 030 5551298 rings", "s"), (52, None, "s")]
    docs = documents(rows * 2)
    few, many = learn_patterns(docs), learn_patterns(docs, most_broadcast=1)
    assert {r.pattern: r.kind for r in many.collect()} == few and {"telephone:", "mobile:"} <= few.keys()
    for use in (find_personal_data, mask_personal_data):
        assert sorted(map(str, use(docs, many).collect())) == sorted(map(str, use(docs, few).collect()))
    texts = {r.doc_id: r.text for r in mask_personal_data(docs, many).collect()}
    assert texts[50] == "Telephone: [PHONE] rings" and texts[51] == "Mobile: [PHONE] rings" and texts[52] is None


def test_nothing_to_learn(documents, odd_texts):
    docs = documents([(i, t, "s") for i, t in enumerate(odd_texts)])
    assert learn_patterns(docs) == {} and learn_patterns(docs.limit(0)) == {}
    assert find_personal_data(docs, {}).count() == len(odd_texts)


def test_overlapping_spans_are_masked_once():
    assert masked("ab12cd", [("card", 2, 4), ("phone", 1, 5)]) == "a[PHONE]d"
