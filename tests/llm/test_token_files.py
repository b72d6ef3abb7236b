"""Token files: ids equal the tokenizer's own, exact round trips, checkpoints and damage."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from mailmetrics.llm import token_files as files
from mailmetrics.llm import tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "\n", "a\tb  c", "x y", "  lead", "trail  ", "a\n\n b", "<|endoftext|> x", "é è\x85 f", "don't  we'll\r\n x",
         "1 000  000", "“q” x", "日本 語", "a \n b\x1c c", "😀 😀 x", "#", "long " * 40000]


def test_documents_come_back_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    rows = [(i, t) for i, t in enumerate(TEXTS * 3, -4)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int").repartition(5)
    files.write_tokens(frame, str(tmp_path / "corpus"), TOKENIZER, 2)
    got = sorted(files.read_tokens(spark, str(tmp_path / "corpus")).collect())
    encode, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(got) == len(rows)
    for r, (i, text) in zip(got, sorted(rows, key=lambda x: x[0])):
        ids = np.array(encode.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (i, start, len(ids), ids.tobytes())
        start += len(ids)


def test_ranges_start_and_end_anywhere(spark, tmp_path):
    rows = [(i, f"{i} " + "one two three " * n) for i, n in enumerate([5, 200_000, 0, 40, 90_000, 7])]
    path = str(tmp_path / "corpus")
    files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, TOKENIZER, 2)
    whole = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(files.read_tokens(spark, path).collect())])
    n = len(whole)
    assert n > 2 * files.CHECKPOINT_STEPS * files.LANES
    for first, end in ((0, n), (0, 1), (n - 1, n + 9), (262_143, 262_145), (300_001, 300_700), (590_000, 640_000), (-5, 3), (7, 7), (9, 2), (n, n + 1)):
        found, at = sorted(files.read_token_range(spark, path, first, end).collect()), max(first, 0)
        for r in found:
            assert r.start == at
            at += len(r.ids) // 4
        got = b"".join(bytes(r.ids) for r in found)
        assert got == whole[max(first, 0):max(end, 0)].tobytes()


def test_a_text_with_more_pieces_than_are_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_PIECES", 50)
    encoder = tokens.PieceTokenizer(TOKENIZER)
    for text in (" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 30), (10, 200), (150, 190), (0, 90))):
        ids, rows = encoder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and rows.tolist() == [0, len(ids)]


def test_empty_corpus(spark, tmp_path):
    files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), TOKENIZER, 2)
    assert files.read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 1024, 1025, 700_001])
def test_blocks_decode_from_every_checkpoint(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n) * 7, 70_000).astype(np.uint32)
    table = files.shared_frequencies(*np.unique(ids, return_counts=True))
    words, states, places = files.encode_block(ids, table)
    assert (files.decode_block(words, states, places, n, table) == ids).all()
    lanes = min(files.LANES, max(n, 1))
    for i in range(len(places)):
        first = i * files.CHECKPOINT_STEPS * lanes
        assert (files.decode_block(words, states, places, n, table, checkpoint=i, steps=3) == ids[first:first + 3 * lanes]).all()
    if n > 100_000:
        assert words.nbytes < 1.3 * n
