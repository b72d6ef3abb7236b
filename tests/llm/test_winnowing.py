"""Benchmark hits against a search of every window in every document."""

from __future__ import annotations

import random
import re

from mailmetrics.llm.winnowing import benchmark_overlap


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, items):
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    out = []
    for i, text in documents:
        w, hit, found = _words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        out.append((i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def test_hits_match_a_search_of_every_window(spark):
    rng = random.Random(8)
    vocabulary = ["a", "b", "é", "c9", "Dd", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(13, 40)))) for i in range(25)]
    items += [(100, None), (101, "?!"), (102, "solo"), (103, "x1 x2 x3"), (104, "y " * 12), (105, items[0][1]), (106, "q " * 30)]
    documents = [(0, None), (1, ""), (2, "Solo"), (3, "a x1, X2; x3 b"), (4, "y " * 11), (5, "y " * 12), (6, "q-" * 500)]
    for i in range(10, 120):
        text = " ".join(rng.choices(vocabulary, k=rng.randrange(60)))
        w = rng.choice(items[:25])[1].split()
        at = rng.randrange(len(w))
        documents.append((i, f"{text} {'. '.join(w[at:at + rng.randrange(8, 30)])} {text}"))
    documents.append((200, "z " * 30000 + items[3][1]))
    got = benchmark_overlap(spark.createDataFrame([(i, t, "n") for i, t in documents], "doc_id long, text string, items string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == _expected(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(documents, items).collect()] == [(1, 2, 0, [], False)]
    assert benchmark_overlap(documents.limit(0), items).count() == 0
