"""Removed passages against a comparison of every start, with short spans and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from mailmetrics.llm import repeats


def _expected(rows, span):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(x[k:k + span] for x in data.values() for k in range(len(x) - span + 1))
    out = []
    for i, x in data.items():
        gone = [False] * len(x)
        for k in range(len(x) - span + 1):
            if seen[x[k:k + span]] > 1:
                gone[k:k + span] = [True] * span
        runs = sum(a and not b for a, b in zip(gone, [False, *gone]))
        kept = bytes(c for c, g in zip(x, gone) if not g)
        out.append((i, len(x), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize(("span", "crowd"), [(21, 64), (8, 3), (200, 64)])
def test_removed_bytes_match_a_full_comparison(spark, monkeypatch, span, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(span)
    passages = ["".join(rng.choices("abcé \n", k=rng.randrange(span // 2, 4 * span))) for _ in range(12)]
    texts = [None, "", "é" * 150, "ab" * 400, "x" * (span - 1), "x" * span, passages[0], passages[0]]
    for _ in range(160):
        own = ["".join(rng.choices("abcdé", k=rng.randrange(2 * span))) for _ in range(4)]
        part = rng.choice([passages[1], *passages])
        texts.append(own[0] + part[rng.randrange(9):] + own[1] + rng.choice(passages)[:rng.randrange(5 * span)] + own[2])
    rows = list(enumerate(texts, -2))
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, low int").repartition(5)
    got = [(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), r.kept_sha256)
           for r in repeats.remove_repeats(frame, span).collect()]
    assert sorted(got) == _expected(rows, span)


def test_crowded_passage_whose_other_holders_all_have_copies(spark):
    """One text of the crowd shares more than the popular passage, and only with a pair of exact copies."""
    rng = random.Random(2)
    own = lambda n: "".join(rng.choices("abcdefghij", k=n))
    popular, more = own(260), own(30)
    crowd = [own(150) + popular + own(150) for _ in range(repeats.CROWD + 20)]
    crowd[40] = own(150) + popular + more + own(150)
    pair = own(150) + popular + more + own(150)
    rows = list(enumerate([*crowd, crowd[0], pair, pair, *[""] * (len(crowd) - 3)]))
    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")  # the crowd is one half
    got = [(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), r.kept_sha256)
           for r in repeats.remove_repeats(frame).collect()]
    assert sorted(got) == _expected(rows, repeats.SPAN)


def test_equal_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "q" * 50 + "r" * 200)] * 2, "doc_id long, text string")
    assert [(r.n_bytes, r.kept) for r in repeats.remove_repeats(frame).collect()] == [(250, b"")] * 2
    assert repeats.remove_repeats(frame.limit(0)).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(5)
    own = lambda n: "".join(rng.choices("abcdefghij", k=n))
    passage = own(230)
    rows = [(7, own(900) + passage + own(90)), (7, passage + own(10)), (7, own(300)), (None, own(40) + passage), (None, own(5)), (8, own(400))]
    got = {(r.doc_id, r.n_bytes): r.kept.decode() for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # A start shared by chance just before or after the passage would belong to it too.
    assert {k: len(v) for k, v in got.items()} == {(i, len(t)): len(t.replace(passage, "")) for i, t in rows}


def test_buckets_of_later_offsets_tell_strings_apart():
    rng = random.Random(9)
    data = np.array(rng.choices(b"ab", k=4000), np.uint8)
    first = repeats.first_buckets(data, 3)
    for reach in (3, 5, 12):
        ids = repeats.refine(first, 3, reach)
        text = [data[i:i + reach].tobytes() for i in range(len(data) - reach + 1)]
        assert len(ids) == len(text) and len(set(zip(ids.tolist(), text))) == len(set(text)) == len(set(ids.tolist()))
