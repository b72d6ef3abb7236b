"""Aligned tokens and link counts against whole-text encodings and plain loops."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from mailmetrics.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [None, "", " ", "  ", "\n", "a", "trail ", " lead", "a  b   c", "a \n b\t c", "x▁y", "<s> </s> <|endoftext|>", "é 漢字 😀", "　 x\xa0 y", "a" * 700]


def _expected(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    texts = []
    for i, text in rows:
        data = f" {text or ''}".encode()
        a, b = a_model.encode(data.decode(), add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [len(a_model.id_to_token(x)) for x in a]
        pieces = [bytes([int(p[3:5], 16)]) if b_model.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, map(b_model.id_to_piece, b))]
        groups = []
        if text and b"".join(pieces) == data:
            a_ends, b_ends = np.cumsum(a_bytes).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
            low = 0
            for end in sorted({*a_ends} & {*b_ends}):
                groups.append(([x for x, e in zip(a, a_ends) if low < e <= end], [x for x, e in zip(b, b_ends) if low < e <= end]))
                low = end
        texts.append((i, groups))
    count = Counter(pair for _, groups in texts for pair in {(x, y) for a, b in groups for x in a for y in b})
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    out = []
    for i, groups in texts:
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), sum(count[x] == most[x[0]] for x in links),
                    sum(count[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize(("range_bytes", "large"), [(1 << 16, 4096), (7, 1), (150, 3)])
def test_links_match_plain_loops(spark, monkeypatch, range_bytes, large):
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    rng = random.Random(range_bytes)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randrange(1, 12))) for _ in range(60)] + ["ß漢字", "　", "\n\n", "1234", "don't", "(x)", "😀😀"]
    texts = ODD + ["".join(rng.choice(["", " ", " ", "  "]) + rng.choice(words) for _ in range(rng.randrange(80))) for _ in range(40)] + ["to and fro " * 900]
    rows = [(i if i % 9 else None, t) for i, t in enumerate([*texts, texts[20], texts[20]])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, a int").repartition(3)
    got = alignment.link_statistics(frame, *PATHS, range_bytes=range_bytes).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows)))


def test_joining_fragments_is_associative():
    rng = np.random.default_rng(1)
    parts = [alignment.Fragment(rng.integers(9, size=s[:, 0].sum()), rng.integers(9, size=s[:, 1].sum()), s[:, 0], s[:, 1])
             for s in (rng.integers(3, size=(rng.integers(1, 4), 2)) for _ in range(7))]
    left = reduce(alignment.join_fragments, parts)
    right = reduce(lambda y, x: alignment.join_fragments(x, y), parts[::-1])
    assert all((x == y).all() for x, y in zip(left, right))


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_statistics(frame, *PATHS).count() == alignment.align_tokens(frame, *PATHS).count() == 0


@pytest.mark.parametrize("range_bytes", [9, 1000])
def test_groups_hold_all_tokens(spark, range_bytes):
    frame = spark.createDataFrame([(1, "don't stop; 漢字 stops"), (2, None), (2, "x▁y")], "doc_id long, text string")
    got = sorted(map(tuple, alignment.align_tokens(frame, *PATHS, range_bytes=range_bytes).collect()))
    assert got[1:] == [(2, [], [], [], [])] * 2
    _, a, b, a_sizes, b_sizes = got[0]
    assert sum(a_sizes) == len(a) > len(a_sizes) == len(b_sizes) > 1 and sum(b_sizes) == len(b)
