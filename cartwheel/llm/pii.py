"""Personal data: base patterns plus bootstrapped extraction from the words around what they find."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.slices import text_slices
from cartwheel.sources.storage import materialize

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Starts only where a run of digits does, which finds the same and stays linear on long runs.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What an identifier that the base patterns miss may look like, by kind, and how many digits it has.
UNSEEN = (
    ("email", re.compile(r"[\w.%+-]+\x20?[(\[]at[)\]]\x20?[\w-]+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]+)+", re.I), 0, 99),
    ("card", re.compile(r"[0-9](?:[\x20./-]?[0-9]){11,}"), 12, 19),
    ("phone", re.compile(r"[(0-9][\x20()./0-9-]{5,}[0-9]"), 7, 15),
)
DISGUISED = re.compile(r"[(\[]at[)\]]", re.I)
WINDOW = 80
#: Slots of the marks by which texts are searched for any number of patterns.
SLOTS = 1 << 24
#: Columns for the patterns of a text while they are joined to it.
KEY, ANNOUNCED = "_text_key", "_announced"


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four base patterns as (kind, start, end), leftmost and without overlap within a kind."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:  # from each @ backwards, which stays linear on long runs of letters
        start, domain = at, DOMAIN.match(text, at)
        while domain and start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            last = domain.end()
            spans.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def unseen_candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans that look like an identifier of some kind and touch none in ``taken``."""
    found = []
    for kind, pattern, least, most in UNSEEN:
        if kind == "email" and not DISGUISED.search(text):
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            stands_alone = not re.match(r"[\w.+-]", text[start - 1:start]) and not re.match(r"[\w-]", text[end:end + 1])
            if stands_alone and least <= sum(c in "0123456789" for c in match[0]) <= most and all(
                    end <= a or start >= b for _, a, b in [*taken, *found]):
                found.append((kind, start, end))
    return found


def contexts(text: str, start: int) -> list[str]:
    """The lexical patterns in front of a span: its last word, and its last two, in lower case."""
    words = text[max(0, start - WINDOW):start].lower().split()[-2:]
    return [words[-1], " ".join(words)][:len(words)] if words else []


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern-instance edges: (pattern, kind, instance, seed), how often each occurs, and how often without a gap."""
    for part in text_slices(batches, "text"):
        rows, joined = Counter(), Counter()
        for text in part.column("text").to_pylist():
            seeds = base_spans(text or "")
            for known, spans in ((True, seeds), (False, unseen_candidates(text or "", seeds))):
                for kind, start, end in spans:
                    found = [(p, kind, text[start:end], known) for p in contexts(text, start)]
                    rows.update(found)
                    if found and not text[start - 1].isspace():
                        joined.update(found)
        columns = [*(zip(*rows) if rows else [()] * 4), list(rows.values()), [joined[r] for r in rows]]
        types = (pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["pattern", "kind", "instance", "seed", "n", "joined"])


class _Occurrences:
    """How often the texts have each word and pair of words whose slot is marked, whatever follows.

    The marks are of a fixed size and let all wanted patterns through, with a few others.
    """

    def __init__(self, marks: Broadcast):
        self.marks = marks

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = self.marks.value
        for part in text_slices(batches, "text"):
            single, double = Counter(), Counter()
            for text in part.column("text").to_pylist():
                words = (text or "").lower().split()
                single.update(words)
                double.update(zip(words, words[1:]))
            times = {w: n for w, n in single.items() if marks[crc32(w.encode()) % SLOTS]}
            times.update((p, n) for (a, b), n in double.items() if marks[crc32((p := f"{a} {b}").encode()) % SLOTS])
            yield pa.RecordBatch.from_arrays([pa.array(list(times), pa.string()), pa.array(list(times.values()), pa.int64())],
                                             ["pattern", "times"])


def learn_patterns(docs: DataFrame, text: str = "text", least_seeds: int = 5, confidence: float = 0.5,
                   rounds: int = 3, most_broadcast: int = 50_000) -> dict[str, str] | DataFrame:
    """Lexical patterns that announce a kind of identifier, as pattern to kind.

    The base patterns give seeds, and the words in front of them the lexical patterns.  A pattern's confidence is the
    belief in what follows it, over all its occurrences in the corpus; an unseen instance is believed as much as the
    best pattern that leads to it.  Both are computed in turns over the graph of patterns and instances.  Only patterns
    with ``least_seeds`` different seeds are in it.  Up to ``most_broadcast`` patterns are broadcast and returned as a
    dictionary; more are joined and returned as a table (pattern, kind).
    """
    texts = docs.select(F.col(text).alias("text"))
    edges = materialize(
        texts.mapInArrow(_edges, "pattern string, kind string, instance string, seed boolean, n long, joined long")
        .groupBy("pattern", "kind", "instance")
        .agg(F.max("seed").alias("seed"), F.sum("n").alias("n"), F.sum("joined").alias("joined")))
    supported = materialize(edges.filter("seed").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
                            .filter(F.col("seeds") >= least_seeds))
    number = supported.count()
    if not number:
        return {}
    small = F.broadcast if number <= most_broadcast else lambda table: table
    marks = np.zeros(SLOTS, bool)
    slots = supported.select((F.crc32(F.col("pattern").cast("binary")) % SLOTS).cast("int").alias("slot")).distinct()
    marks[slots.toArrow().column("slot").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    # A pattern that an identifier follows without a gap, as in "tel:030", is no word of its own there.
    times = (texts.mapInArrow(_Occurrences(shared), "pattern string, times long")
             .unionByName(edges.filter("joined > 0").select("pattern", F.col("joined").alias("times")))
             .groupBy("pattern").agg(F.sum("times").alias("times")))
    graph = materialize(edges.join(small(supported.join(times, "pattern")), ["pattern", "kind"]))
    belief = F.when(F.col("seed"), 1.0).otherwise(0.0)
    scored = graph.withColumn("belief", belief)
    for _ in range(rounds):
        patterns = materialize(scored.groupBy("pattern", "kind").agg(
            F.least(F.lit(1.0), F.sum(F.col("belief") * F.col("n")) / F.first("times")).alias("confidence")))
        best = (graph.join(small(patterns), ["pattern", "kind"]).groupBy("kind", "instance")
                .agg(F.max("confidence").alias("best")))
        scored = graph.join(best, ["kind", "instance"]).withColumn("belief", F.greatest(belief, F.col("best")))
    trusted = materialize(patterns.filter(F.col("confidence") >= confidence).groupBy("pattern")
                          .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")))
    if number > most_broadcast and trusted.count() > most_broadcast:
        return trusted
    return {r.pattern: r.kind for r in trusted.collect()}


def added_spans(text: str, base: list[tuple[str, int, int]], patterns: dict[str, str]) -> list[tuple[str, int, int]]:
    """Unseen identifiers of the kind that the words in front of them announce."""
    if not patterns:
        return []
    return [s for s in unseen_candidates(text, base) if any(patterns.get(p) == s[0] for p in contexts(text, s[1]))]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The patterns in front of what may be an unseen identifier of some kind, with the key of their text."""
    for part in text_slices(batches, "text"):
        rows = {(key, p, kind) for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist()) if text
                for kind, start, _ in unseen_candidates(text, base_spans(text)) for p in contexts(text, start)}
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [()] * 3)],
                                         ["key", "pattern", "kind"])


def _with_announced(docs: DataFrame, patterns: DataFrame, text: str) -> DataFrame:
    """The documents, each with those of the patterns that stand in its text before a possible identifier."""
    key = F.sha2(F.col(text).cast("binary"), 256)
    found = docs.select(key.alias("key"), F.col(text).alias("text")).mapInArrow(
        _contexts, "key string, pattern string, kind string").distinct()
    announced = (found.join(patterns, ["pattern", "kind"]).groupBy(F.col("key").alias(KEY))
                 .agg(F.collect_list(F.struct("pattern", "kind")).alias(ANNOUNCED)))
    return docs.withColumn(KEY, key).join(announced, KEY, "left").select(*[f"`{c}`" for c in docs.columns], ANNOUNCED)


def _patterns_by_text(part: pa.RecordBatch, shared: Broadcast | None) -> Iterator[dict[str, str]]:
    """The patterns to look for in each text: the shared ones, or the text's own."""
    if shared is not None:
        return repeat(shared.value, len(part))
    return ({p["pattern"]: p["kind"] for p in own or ()} for own in part.column(ANNOUNCED).to_pylist())


def _prepare(docs: DataFrame, patterns: dict[str, str] | DataFrame, text: str) -> tuple[DataFrame, Broadcast | None]:
    if isinstance(patterns, dict):
        return docs, docs.sparkSession.sparkContext.broadcast(patterns)
    return _with_announced(docs, patterns, text), None


class _Find:
    """Base and added spans of each text, sorted by kind and start."""

    def __init__(self, patterns: Broadcast | None):
        self.patterns = patterns

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            base, added = [], []
            for text, patterns in zip(part.column("text").to_pylist(), _patterns_by_text(part, self.patterns)):
                spans = base_spans(text or "")
                base.append(as_rows(spans))
                added.append(as_rows(added_spans(text or "", spans, patterns)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(base, SPANS), pa.array(added, SPANS)],
                                             ["doc_id", "base", "added"])


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint>>"


def as_rows(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]


def find_personal_data(docs: DataFrame, patterns: dict[str, str] | DataFrame, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Where each whole text holds personal data: doc_id, base and added spans (kind, start, end) in code points.

    ``base`` has the matches of the four base patterns; ``added`` has identifiers that only their context gives away.
    A null text is empty.
    """
    texts, shared = _prepare(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), patterns, "text")
    return texts.mapInArrow(
        _Find(shared), f"doc_id {docs.schema[doc_id].dataType.simpleString()}, base {SPANS_SQL}, added {SPANS_SQL}")


def mask_personal_data(docs: DataFrame, patterns: dict[str, str] | DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets; other columns as they are."""
    texts, shared = _prepare(docs, patterns, text)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return texts.mapInArrow(_Mask(shared, text), kinds)


class _Mask:
    def __init__(self, patterns: Broadcast | None, column: str):
        self.patterns, self.column = patterns, column

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, self.column):
            texts = [t and masked(t, (base := base_spans(t)) + added_spans(t, base, patterns)) for t, patterns in
                     zip(part.column(self.column).to_pylist(), _patterns_by_text(part, self.patterns))]
            part = part.select([name for name in part.schema.names if name != ANNOUNCED])
            place = part.schema.get_field_index(self.column)
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Overlapping spans of different kinds become one, named by the first."""
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])
