"""Near-duplicate groups against all-pairs Jaccard similarity, with odd rows."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from mailmetrics.llm import minhash
from mailmetrics.llm.minhash import near_duplicates


def _expected(rows, size=2):
    sets, parent = {}, {}
    for i, text in rows:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        parent[i] = i

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = list(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            both = len(sets[i] & sets[j])
            if both and 5 * both >= 4 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def _copies(rng, n, edits):
    base = [f"w{rng.randrange(500)}" for _ in range(80)]
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randrange(edits)):
            text[rng.randrange(80)] = f"x{rng.randrange(9999)}"
        yield " ".join(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "Ünë two", "ünë two", "a b", "A  B\n", "word " * 3000]
    texts += [t for _ in range(12) for t in _copies(rng, 15, 7)] + list(_copies(rng, 150, 12))
    rows = list(enumerate(texts, 5))
    rng.shuffle(rows)
    frame = spark.createDataFrame([(i, t, "src", 1) for i, t in rows], "doc_id long, text string, label string, n_shingles int")
    got = near_duplicates(frame, shingle_words=2, similarity=Fraction(4, 5))
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = near_duplicates(spark.createDataFrame([(4, "a b c")] * 2 + [(2, "a b c")], schema)).collect()
    assert sorted(tuple(r) for r in got) == [(2, 1, 2, True), (4, 1, 2, False), (4, 1, 2, False)]


def test_short_texts_that_share_a_word_pair(spark, monkeypatch):
    """Many small sets meet in a bucket without being alike; they are compared in blocks of few members."""
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 20)
    common = [f"all the same {i}" for i in range(900)]
    longer = [f"one two three four five six seven {'eight' if i % 2 else 'nine'} {i % 5}" for i in range(60)]
    rows = list(enumerate(common + longer))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(frame, shingle_words=2, similarity=Fraction(4, 5))
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows)
