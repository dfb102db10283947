"""Pack tokenised documents into fixed-length sequences with a grouping genetic algorithm on islands."""

from __future__ import annotations

import json
import os
import random
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.slices import text_slices
from cartwheel.sources.storage import materialize

#: How the vocabulary splits text before merging byte pairs.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ISLAND_PIECES = 16_384
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Text to the ids of the byte-level BPE vocabulary in a tokenizer's JSON file.

    Ranks and ids coincide in such vocabularies, so the faster rank-based encoder gives the same ids.  Its splitting
    gives up on very long runs of white space; those texts go to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"] for t in described.get("added_tokens", ())}
    as_byte = byte_characters()
    ranks = {bytes(as_byte[c] for c in token): i for token, i in described["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(value: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(value, disallowed_special=())
        except ValueError:
            plain = Tokenizer.from_file(path)
            plain.encode_special_tokens = True
            return np.array(plain.encode(value, add_special_tokens=False).ids, np.uint32)

    return encode


class _Tokenize:
    """Pieces of at most ``capacity`` ids for each document: (doc_id, piece, start, length, ids_crc32)."""

    def __init__(self, path: str, capacity: int, end_id: int):
        self.path, self.capacity, self.end_id = path, capacity, end_id

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(self.path)
        for part in text_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.append(encode(text or ""), self.end_id)
                ids = ids.astype("<u4")
                start = 0
                stop = len(ids) % self.capacity or self.capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop, piece = stop, stop + self.capacity, piece + 1
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])


def tokenize_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token pieces of every document, each ended by ``end_id``: doc_id, piece, start, length, ids_crc32.

    Only a document of more than ``capacity`` ids is cut, into full pieces after a first one that may be shorter.  A
    null or empty text is the end id alone.  Strings of special tokens in a text are ordinary text.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _Tokenize(path, capacity, end_id), PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text", epochs: int = 3) -> DataFrame:
    """Place the pieces of all documents in as few sequences of ``capacity`` ids as the search finds.

    Adds sequence_id and offset to ``tokenize_pieces``.  Full pieces are sequences of their own.  The others are dealt
    at random to islands of about ``ISLAND_PIECES``; each evolves groupings of its pieces into sequences.  After each
    epoch the elite, the sequences with next to no room left, is final, and the pieces of all others migrate to fewer
    islands to be grouped anew, so that unfilled sequences remain only in the few islands of the last epoch.  Repeated
    rows are packed each; an empty table packs to nothing.
    """
    pieces = materialize(tokenize_pieces(docs, tokenizer, capacity, end_id, doc_id, text))
    columns = [*pieces.columns, "sequence_id", "offset"]
    # Sequence ids of full pieces are negative, those of islands are not.
    packed = (pieces.filter(F.col("length") == capacity)
              .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
    loose = pieces.filter(F.col("length") < capacity)
    for epoch in range(epochs):
        islands = max(1, -(-loose.count() // ISLAND_PIECES))
        dealt = loose.repartition(islands, F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(epoch)))
        slack = 0 if epoch < epochs - 1 else capacity
        grouped = materialize(dealt.mapInArrow(
            _Island(capacity, epoch, slack), PIECES + ", sequence_id long, offset long, final boolean"))
        packed = packed.unionByName(grouped.filter("final").select(*columns))
        loose = grouped.filter(~F.col("final")).select(*pieces.columns)
    return packed


class _Island:
    """Group the pieces of one partition; sequences with at most ``slack`` free places are final."""

    def __init__(self, capacity: int, epoch: int, slack: int):
        self.capacity, self.epoch, self.slack = capacity, epoch, slack

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        island = TaskContext.get().partitionId()
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = table.column("length").to_numpy()
        groups = evolve(lengths.tolist(), self.capacity, seed=self.epoch)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        final = np.empty(len(lengths), bool)
        for number, group in enumerate(groups):
            sizes = lengths[group]
            sequence[group] = (self.epoch << 56) + (island << 28) + number
            offset[group] = np.cumsum(sizes) - sizes
            final[group] = self.capacity - sizes.sum() <= self.slack
        for name, values in (("sequence_id", sequence), ("offset", offset), ("final", final)):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches()


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: list[list[int]]) -> list[list[int]]:
    """Put items, in the given order, each in the open bin that it fills best; new bins where none has room."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has r free places
    for group in bins:
        room = capacity - sum([lengths[i] for i in group])
        by_room[room].append(group)
        open_rooms |= 1 << room
    made = list(bins)
    for item in order:
        size = lengths[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            group = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, group = capacity, []
            made.append(group)
        group.append(item)
        by_room[room - size].append(group)
        open_rooms |= 1 << (room - size)
    return made


def evolve(lengths: list[int], capacity: int, population: int = 4, generations: int = 6, seed: int = 0) -> list[list[int]]:
    """Group items into few bins: best-fit starts, then crossover that injects whole well-filled bins.

    A child takes the fullest bins of one parent, keeps the other's bins that share no item with them, and best-fits
    the displaced items by falling size.  Fewer bins win, then fuller ones.  The search ends early at the lower bound.
    """
    if not lengths:
        return []
    draw = random.Random(seed)
    bound = -(-sum(lengths) // capacity)

    def worth(bins: list[list[int]]) -> tuple[int, int]:
        return len(bins), -sum([sum([lengths[i] for i in group]) ** 2 for group in bins])

    falling = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    people = [best_fit(falling, lengths, capacity, [])]
    for _ in range(population - 1):
        near = sorted(range(len(lengths)), key=lambda i: -lengths[i] * draw.uniform(0.9, 1.0))
        people.append(best_fit(near, lengths, capacity, []))
    people = sorted([(worth(p), p) for p in people], key=lambda x: x[0])
    for _ in range(generations):
        if people[0][0][0] <= bound:
            break
        (_, base), (_, giver) = draw.sample(people, 2)
        full = [group for group in giver if sum([lengths[i] for i in group]) == capacity]
        taken = {i for group in draw.sample(full, len(full) // 2) for i in group}
        injected = [list(group) for group in full if group[0] in taken]
        kept = [list(group) for group in base if taken.isdisjoint(group)]
        placed = taken.union(*kept)
        child = best_fit([i for i in falling if i not in placed], lengths, capacity, injected + kept)
        people = sorted([*people, (worth(child), child)], key=lambda x: x[0])[:population]
    return people[0][1]
