import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import packing
from cartwheel.llm.packing import best_fit, evolve, pack_documents


def tokenizer():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    return plain


def test_every_id_has_one_place(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 20)
    draw = random.Random(1)
    texts = odd_texts + ["a<|endoftext|>b", "x" * 3000, *(" ".join(["stone"] * draw.randrange(1500)) for _ in range(60))]
    rows = pack_documents(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()
    plain, by_document, by_sequence = tokenizer(), {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert sorted(by_document) == list(range(len(texts)))
    for doc_id, pieces in by_document.items():
        ids = np.array([*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 1024 for r in pieces[1:]) and sum(r.length for r in pieces) == len(ids)
        start = 0
        for r in pieces:
            assert r.start == start and r.ids_crc32 == zlib.crc32(ids[start:start + r.length])
            start += r.length
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 1024) + 8


def test_long_white_space_has_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " " * 1_000_000 + "x"
    assert packing.load_encoder(path)(text).tolist() == tokenizer().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("count", [0, 1, 700])
def test_search_places_each_item_once_and_is_never_worse_than_best_fit(count):
    draw = random.Random(count)
    lengths = [draw.randint(150, 500) for _ in range(count)]
    groups = evolve(lengths, 1000)
    assert sorted(i for g in groups for i in g) == list(range(count))
    assert all(sum(lengths[i] for i in g) <= 1000 for g in groups)
    falling = sorted(range(count), key=lambda i: -lengths[i])
    assert len(groups) <= len(best_fit(falling, lengths, 1000, []))


def test_empty_table(documents):
    assert pack_documents(documents([(1, "a", "s")]).limit(0)).count() == 0
