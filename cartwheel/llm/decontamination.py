"""Finds passages of benchmark items in training texts, with a suffix automaton of the items, and cuts them out."""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.slices import text_slices
from cartwheel.sources.storage import materialize

#: Items of so many characters share one automaton (about 50 bytes a character); a larger benchmark takes more passes.
BLOCK_CHARACTERS = 5_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: A to Z in lower case, and a space for every byte that is no part of a word.
NORMAL = bytes(c if c in b"abcdefghijklmnopqrstuvwxyz0123456789" or c > 0x7F else c + 32 if c in range(0x41, 0x5B) else 32
               for c in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return text.encode().translate(NORMAL).split() if text else []


class PassageAutomaton:
    """Generalised suffix automaton over the words of items; knows which items hold each stretch of ``window`` words.

    State 0 is the start.  ``link`` leads to the longest suffix that occurs elsewhere too, ``longest`` is the length of
    a state's longest stretch.  An item shorter than ``window`` counts only where all of it occurs.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window, self.numbers = window, {}
        self.link, self.longest, steps = [-1], [0], [{}]
        coded = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for item, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(steps, last, word)
        self.steps = {state << 32 | word: to for state, out in enumerate(steps) for word, to in out.items()}
        self.shortest = min([window, *[len(words) for _, words in coded]])
        self._place_items(coded)

    def _new(self, steps: list[dict], longest: int, out: dict, link: int) -> int:
        steps.append(out)
        self.longest.append(longest)
        self.link.append(link)
        return len(steps) - 1

    def _extend(self, steps: list[dict], last: int, word: int) -> int:
        """The state of the item's words so far plus ``word``."""
        if word in steps[last]:
            return self._split(steps, last, word)
        state, at = self._new(steps, self.longest[last] + 1, {}, 0), last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._split(steps, at, word)
        return state

    def _split(self, steps: list[dict], at: int, word: int) -> int:
        """Where ``word`` leads from ``at``, as a state whose longest stretch is just one word longer."""
        to = steps[at][word]
        if self.longest[to] == self.longest[at] + 1:
            return to
        copy = self._new(steps, self.longest[at] + 1, dict(steps[to]), self.link[to])
        self.link[to] = copy
        while at >= 0 and steps[at].get(word) == to:
            steps[at][word] = copy
            at = self.link[at]
        return copy

    def _place_items(self, coded: list[tuple[str, list[int]]]) -> None:
        order = np.argsort(self.longest, kind="stable").tolist()
        #: For each state, the state of its last ``window`` words (0 if it has fewer).
        self.tail = [0] * len(order)
        for state in order[1:]:
            if self.longest[state] >= self.window:
                self.tail[state] = self.tail[self.link[state]] or state
        self.items: dict[int, set[str]] = {}
        for item, words in coded:
            state = 0
            for word in words:
                state = self.steps[state << 32 | word]
                if self.tail[state]:
                    self.items.setdefault(self.tail[state], set()).add(item)
            if len(words) < self.window:
                self.items.setdefault(state, set()).add(item)
        #: For each state, the next state among itself and its suffixes that is a whole short item (0 if none).
        self.whole = [0] * len(order)
        for state in order[1:]:
            short = state in self.items and self.longest[state] < self.window
            self.whole[state] = state if short else self.whole[self.link[state]]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of ``words`` (first, end) that occur in items, merged where they touch, and those items."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(numbers >= 0, prepend=False, append=False)).reshape(-1, 2)
        spans: list[tuple[int, int]] = []
        states: set[int] = set()
        for first, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            self._follow(numbers[first:end].tolist(), first, spans, states)
        return spans, set().union(*[self.items[state] for state in states])

    def _follow(self, numbers: list[int], first: int, spans: list[tuple[int, int]], states: set[int]) -> None:
        """Track the longest stretch that ends at each word and occurs in an item."""
        steps, link, longest, tail, whole = self.steps, self.link, self.longest, self.tail, self.whole
        state = length = 0
        for end, word in enumerate(numbers, first + 1):
            while (to := steps.get(state << 32 | word)) is None:  # every known word leads on from the start
                state = link[state]
                length = longest[state]
            state, length, reach = to, length + 1, 0
            if length >= self.window:
                reach = length
                states.add(tail[state])
            short = whole[state]
            while short:
                if longest[short] <= length:
                    reach = max(reach, longest[short])
                    states.add(short)
                short = whole[link[short]]
            if reach:
                add_span(spans, end - reach, end)


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends last, merged with those that it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def find_passages(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Where each text repeats ``window`` words of an item: columns ``keep``, n_words, n_hit, items, spans.

    Words are runs of letters, digits and characters beyond ASCII, with A to Z in lower case.  An item with fewer words
    than ``window`` is found where all of it occurs.  ``n_hit`` counts the words in any such passage, ``spans`` holds
    the passages as character positions (start, end), merged where they touch, and ``items`` the ids, as text, of the
    items found, sorted.  Rows that share an id are one item; a null id is the empty text.  Null texts and texts or
    items without a word have no passages.  Repeated rows each get their result; an empty table gives none.

    The items are cut into blocks of about ``BLOCK_CHARACTERS``.  Tasks build an automaton from each, which is then
    broadcast.  Every block is a pass over the texts, without a shuffle; one does for a benchmark of usual size.
    """
    ids = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(i) for c, i in zip(keep, ids)], F.col(text).alias("text"),
                       F.lit(None).cast("array<string>").alias("items"), F.lit(None).cast("array<int>").alias("hits"))
    kept = "".join(f"{i} {rows.schema[i].dataType.simpleString()}, " for i in ids)
    automata = _automata(items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                                      F.col(item_text).alias("text")), window)
    for number, automaton in enumerate(automata):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        if number:
            rows = materialize(rows.mapInArrow(_Find(earlier), kept + "text string, items array<string>, hits array<int>"))
        earlier = shared
    found = rows.mapInArrow(_Find(earlier, last=True), kept + "n_words long, n_hit long, items array<string>, "
                                                              "spans array<struct<start: int, end: int>>")
    return found.select(*[F.col(i).alias(c) for c, i in zip(keep, ids)], "n_words", "n_hit", "items", "spans")


def _automata(items: DataFrame, window: int) -> Iterator[PassageAutomaton]:
    """The automata of all blocks of items (id, text), one at a time."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARACTERS + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        coded = [(item, normal_words(text)) for item, text in zip(rows["id"], rows["text"])]
        return pd.DataFrame({"automaton": [pickle.dumps(PassageAutomaton(coded, window))]})

    built = items.filter("text is not null").groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks))).applyInPandas(
        build, "automaton binary")
    empty = True
    for row in materialize(built).toLocalIterator():
        yield pickle.loads(row.automaton)
        empty = False
    if empty:
        yield PassageAutomaton([], window)


class _Find:
    """Adds what one automaton finds in each text; the ``last`` pass gives counts and positions in place of the text."""

    def __init__(self, automaton: Broadcast, last: bool = False):
        self.automaton, self.last = automaton, last

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts, before = part.column("text").to_pylist(), part.column("hits").to_pylist()
            found = [self._with_earlier(normal_words(text), hits, items)
                     for text, hits, items in zip(texts, before, part.column("items").to_pylist())]
            kept = {name: part.column(name) for name in part.schema.names[:-3]}
            items = pa.array([items for _, _, items in found], pa.list_(pa.string()))
            if self.last:
                kept |= {"n_words": pa.array([n for n, _, _ in found], pa.int64()),
                         "n_hit": pa.array([sum(b - a for a, b in spans) for _, spans, _ in found], pa.int64()),
                         "items": items, "spans": pa.array([in_characters(text, spans) for text, (_, spans, _) in
                                                            zip(texts, found)], SPANS)}
            else:
                kept |= {"text": part.column("text"), "items": items, "hits": pa.array(
                    [[x for span in spans for x in span] for _, spans, _ in found], pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(kept)

    def _with_earlier(self, words: list[bytes], hits: list[int] | None,
                      items: list[str] | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        spans, new = self.automaton.value.find(words)
        if hits:
            both: list[tuple[int, int]] = []
            for start, end in sorted([*spans, *zip(hits[::2], hits[1::2])], key=lambda s: s[1]):
                add_span(both, start, end)
            spans = both
        return len(words), spans, sorted(new.union(items or ()))


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def in_characters(text: str, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans of words as spans of characters."""
    if not spans:
        return []
    places = [m.span() for m in WORD.finditer(text)]
    return [{"start": places[first][0], "end": places[end - 1][1]} for first, end in spans]


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = 10, coverage: float = 0.5) -> DataFrame:
    """The documents without the passages that ``find_passages`` finds in them; columns unchanged.

    A document goes altogether if more than the share ``coverage`` of its words lies in such passages.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = find_passages(rows, items, ("row", "text"), "text", item_id, item_text, window)
    # What lies between the end of one passage and the start of the next.
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), "spans.end").alias("a"),
                        F.concat("spans.start", F.array(F.length("text"))).alias("b"))
    cut = F.array_join(F.transform(gaps, lambda g: F.col("text").substr(g["a"] + 1, g["b"] - g["a"])), "")
    left = F.when(F.size("spans") > 0, cut).otherwise(F.col("text"))
    return found.filter(F.col("n_hit") <= coverage * F.col("n_words")).select(
        *[(left if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
