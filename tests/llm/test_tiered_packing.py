"""Tiered packing on small made-up documents: every id is placed once, and windows are full."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from campuslake.llm import tiered_packing
from campuslake.llm.tiered_packing import Piece, balanced_steps, full_windows, tiered_sequences

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, window string, ids string, step int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts of very different lengths, with nulls, white space alone, repeats and one very long text."""
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choice("abcde ") for _ in range(6)) for _ in range(n))
    texts = [text(rng.choice([1, 3, 50, 400, 900])) for _ in range(60)] + [text(9000), None, "", " \n ", "Same Words", "same\n\nWORDS"]
    return [(7 * i % 101, t, "x", None, 1) for i, t in enumerate(texts)] + [(None, "no id", None, None, None), (500, texts[0], None, None, None)]


def test_every_id_is_placed_once_and_only_one_window_is_padded(spark, rows):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    ids = {r[0]: np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], dtype="<u4") for r in rows}
    pieces = tiered_sequences(spark.createDataFrame(rows, SCHEMA).repartition(5), WORD_BPE).collect()

    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(ids)
    for doc, found in by_doc.items():
        at = 0
        for p in sorted(found, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids[doc])
            assert p.ids_crc32 == zlib.crc32(ids[doc][at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids[doc])
    padded = 0
    for found in by_sequence.values():
        at = 0
        for p in sorted(found, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= found[0].window and found[0].window in tiered_packing.TIERS
        padded += at < found[0].window
    assert padded <= 1


def test_no_documents_give_no_sequences(spark):
    assert tiered_sequences(spark.createDataFrame([], SCHEMA), WORD_BPE).collect() == []


def _pieces(lengths):
    return [Piece(n, i, 0, i, n, memoryview(bytes(4 * n))) for i, n in enumerate(lengths)]


def test_gaps_of_long_windows_take_shorter_documents_first():
    windows, left = full_windows(_pieces([10, 6, 3, 3, 2]), tiers=(4, 8, 16))
    # The last document is cut to fill both windows of the shortest tier.
    assert [[(p.doc_id, p.length) for p in w] for w in windows] == [[(0, 10), (1, 6)], [(3, 3), (4, 1)], [(2, 3), (4, 1)]]
    assert left == []


def test_steps_get_equal_shares_of_every_tier():
    lengths = [16] * 8 + [8] * 16 + [4] * 32
    steps = balanced_steps([_pieces([n]) for n in lengths], step_tokens=96)
    for tier, share in ((16, 2), (8, 4), (4, 8)):
        counts = [sum(s == step and n == tier for s, n in zip(steps, lengths)) for step in range(4)]
        assert max(counts) - min(counts) <= 1 and sum(counts) == 4 * share
