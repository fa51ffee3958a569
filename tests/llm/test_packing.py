"""Packed sequences against the tokenizer's own ids of whole texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticketlens.llm.packing import balanced, pack, packed


def made_up_texts():
    draw = random.Random(3)
    odd = [None, "", " \n\t ", "It's 2,500.5% of l'été; ÉTÉ!", "a\x1cb\x1f c d e", "<|endoftext|> <|ENDOFTEXT|>.", "don'T...stop?!x", "Straße İ Σας ΣΑΣ é", "日本語 テスト。"]
    words = ["the", "Quality", "of", "naïve", "unbelievably", "x1y2", "(and)", "so,", "end."]
    return odd + [" ".join(draw.choices(words, k=draw.choice([3, 200, 900, 4000]))) for _ in range(60)]


def test_every_id_lies_in_one_piece_of_a_gapless_sequence(spark, texts):
    made = made_up_texts()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(made)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack(texts(*[(i, t, "a") for i, t in enumerate(made)]).coalesce(1)).collect():
        ids = want[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert row.doc_tokens == len(want[row.doc_id])
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, ids in want.items():
        assert gapless(pieces[i]) == len(ids)
    sizes = [gapless(s) for s in sequences.values()]
    assert max(sizes) <= 2048 and len(sizes) == -(-sum(map(len, want.values())) // 2048)


def gapless(parts):
    end = 0
    for start, length in sorted(parts):
        assert start == end and length > 0
        end += length
    return end


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(0).integers(1, 400, 500)
    windows = balanced(sizes, 20)
    assert sorted(i for w in windows for i in w) == list(range(500))
    sums = [sizes[w].sum() for w in windows]
    assert len(windows) == 20 and max(sums) - min(sums) <= 20


@pytest.mark.parametrize("lengths", [[], [1], [8], [9, 1, 1], [7] * 9, [24, 3, 5], [1] * 17])
def test_no_sequence_exceeds_its_size_and_only_what_is_left_is_padded(lengths):
    sequences = packed(lengths, 8)
    assert all(0 < sum(n for _, _, n in s) <= 8 for s in sequences)
    assert len(sequences) == -(-sum(lengths) // 8)


def test_rows_without_id_and_empty_tables(spark, texts):
    rows = pack(texts((None, "a b", "x"), (None, "a b", "x"), (2**60 + 1, "c", "x")).coalesce(1)).collect()
    assert [(r.doc_id, r.length) for r in sorted(rows, key=lambda r: str(r.doc_id))] == [(2**60 + 1, 2), (None, 3), (None, 3)]
    assert pack(texts((1, "a", "x")).limit(0)).count() == 0
