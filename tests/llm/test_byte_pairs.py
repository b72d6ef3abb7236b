"""Replayed merges against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest

from mailmetrics.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize(("most_words", "batch"), [(6_000_000, 1 << 21), (40, 30)])
def test_ids_equal_the_librarys_and_decode_to_the_text(spark, monkeypatch, most_words, batch):
    import tiktoken

    monkeypatch.setattr(byte_pairs, "MOST_WORDS", most_words)
    monkeypatch.setattr(byte_pairs, "BATCH", batch)
    rng = random.Random(4)
    letters = "aaaabbben  \n\n\t'sé漢字ß🙂١٢12__--"
    texts = [None, "", " ", "<|endoftext|>", "aaaaaaa", "a" * 3000, "the cat " * 20_000, *("".join(rng.choices(letters, k=rng.randrange(90))) for _ in range(400))]
    rows = [(i if i % 50 else None, t, 7) for i, t in enumerate([*texts, texts[9]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, tokens int").coalesce(2)
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    got = byte_pairs.decode_tokens(byte_pairs.encode_texts(frame, RANKS), RANKS).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, encoding.encode_ordinary(t or ""), (t or "").encode())) for i, t, _ in rows)


def test_merges_whose_ranks_run_against_their_order():
    """A pair made late may rank before the merge that made it; then words are still merged lowest first."""
    rng = random.Random(1)
    for _ in range(60):
        made = {"".join(rng.choices("abc", k=rng.randrange(2, 6))).encode() for _ in range(30)}
        merges = byte_pairs.Merges({token: i for i, token in enumerate([*(bytes([i]) for i in range(256)), *rng.sample(sorted(made), len(made))])})
        words = ["".join(rng.choices("abc", k=rng.randrange(1, 25))).encode() for _ in range(40)]
        ids, cuts = byte_pairs.replay(words, merges)
        assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [merges.encode_word(w) for w in words]


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(frame, RANKS), RANKS).count() == 0
