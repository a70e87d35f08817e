import os
from collections import defaultdict
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from souk.llm.packing import bpe_encoder, least_sequences, pack_documents, plan_sequences

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def fewest(lengths, capacity):
    """The least number of sequences, by trying every placement."""
    def fits(left, rooms):
        if not left:
            return True
        tried = set()
        for i, room in enumerate(rooms):
            if room >= left[0] and room not in tried:
                tried.add(room)
                if fits(left[1:], [*rooms[:i], room - left[0], *rooms[i + 1:]]):
                    return True
        return False

    lengths = sorted(lengths, reverse=True)
    return next(n for n in count() if fits(lengths, [capacity] * n))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_plan_uses_every_piece_and_is_close_to_the_least(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=21)
    plan = plan_sequences(counts)
    used = np.zeros(21, int)
    for times, parts in plan:
        assert sum(length * per for length, per in parts) <= 20
        for length, per in parts:
            used[length] += times * per
    assert (used == counts).all()
    best = fewest(lengths, 20)
    assert least_sequences(counts) <= best <= sum(times for times, _ in plan) <= best + 1


def test_plan_for_many_pieces_meets_the_bound_closely():
    counts = np.bincount(np.random.default_rng(5).integers(1, 1025, 300_000), minlength=1025)
    assert sum(times for times, _ in plan_sequences(counts)) <= 1.001 * least_sequences(counts)


def test_round_trip(documents):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = pack_documents(documents, RANKS).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length and 1 <= row.length <= 1024
        texts[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for row in documents.collect():
        pieces = sorted(texts.pop(row.doc_id), key=lambda x: x.piece)
        assert [x.piece for x in pieces] == list(range(len(pieces)))
        assert all(x.length == 1024 for x in pieces[1:])
        ids = np.frombuffer(b"".join(x.ids for x in pieces), "<u4").tolist()
        assert [x.start for x in pieces] == np.cumsum([0, *[x.length for x in pieces[:-1]]]).tolist()
        assert ids == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2]
    assert not texts
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


@pytest.mark.parametrize("block", range(0, 0x30000, 0x4000))
def test_encoder_agrees_with_the_tokenizer_on_every_character(block):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = bpe_encoder(RANKS)
    texts = [f"a{chr(c)}1  {chr(c)}b {chr(c)}" for c in range(block, block + 0x4000) if not 0xD800 <= c < 0xE000]
    expected = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [encode(text) for text in texts] == expected


def test_added_tokens_have_their_own_id():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = bpe_encoder(RANKS)
    for text in ("one  <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a <|endoftext|", "x<|endoftext|>'s  "):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encode("<|endoftext|>") == [50256]


def test_very_long_blanks():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = bpe_encoder(RANKS)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_200_000):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_odd_rows(odd):
    rows = pack_documents(odd, RANKS, with_ids=False).collect()
    assert {(row.piece, row.start, row.length) for row in rows if row.doc_id in (4, 5)} == {(0, 0, 1)}
    assert sum(row.doc_id == 3 for row in rows) == 2
    assert sum(row.length for row in rows if row.doc_id == 8) > 60_000
    assert pack_documents(odd.limit(0), RANKS).count() == 0
