import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text, source) rows."""
    def build(rows, parts=3):
        full = [(i, t, "en", s, len(t) if t is not None else None) for i, t, s in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(parts)
    return build


@pytest.fixture
def odd_texts():
    """Texts made up for the tests: null, empty, blank, long, repeated and with unusual characters."""
    draw = random.Random(5)
    words = ["lamp", "the", "river", "of", "Stone", "and", "é", "漢字", "to", "window", "🙂x"]
    long_text = " ".join(draw.choice(words) for _ in range(30_000))
    return [None, "", " \t\n\r ", "one", "one two three", long_text, "a b c\x1cd", "\n\nx\n\nx \nx\n",
            "the lamp of the lamp of the lamp of the", "### $$$ a | b < c >", "same text here", "same text here"]
