"""Pattern spans against plain expressions, and what the tagger learns. All data is made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from mailmetrics.llm import personal_data as pd
from mailmetrics.llm.words import slices


def _luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(digits)) % 10 == 0


def _expected(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= sum(map(str.isdigit, m[0])) <= 19 and _luhn(m[0])]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(pd.KINDS[k], a, b) for a, k, b in sorted(found)]


def _texts(rng):
    parts = ["a.b@c.de", "x@y", "@", "é", "q@r.s.t@u.v", "10.0.0.255", "1.2.3.256", "001.2.3.4.5", "4111 1111-1111 1111", "4111111111111112",
             "+49 (30) 123.456-78", "+1", "+1+2 3456789012", " ", ".", "-", "7", "日本", "\n", "%a+b@c-d.ef-", "1.2.3.4@h.io", "0" * 40, "word"]
    return [None, "", "@" + "x" * 5000, "1" * 4000 + ".1.1.1", "+" * 5000] + [
        rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1500)]


def test_patterns_and_positions(spark):
    texts = _texts(random.Random(1))
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    model = pd.train(np.zeros((0, pd.EXCERPT), np.int64), np.zeros((0, pd.EXCERPT), np.int64))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pd.personal_data(frame, model).collect()}
    assert got == {i: _expected(t or "") for i, t in enumerate(texts)}


def test_tagger_learns_spans_and_finds_variants(spark):
    rng = random.Random(2)

    def text(address):
        word = lambda: "".join(rng.choices("abcdeinorst", k=rng.randrange(2, 8)))
        return " ".join([*(word() for _ in range(15)), address or f"{word()}@{word()}.{word()}", *(word() for _ in range(15))])

    frame = spark.createDataFrame([(i, text(None)) for i in range(400)], "doc_id long, text string")
    model = pd.fit(frame)
    data = next(slices(pa.array([text(None) for _ in range(200)])))[1:]
    base, tagged = pd.pattern_spans(*data), pd._added(model, *data, [])
    assert len(set(base) & set(tagged)) > 0.8 * len(base)
    variants = spark.createDataFrame([(i, text("tina@intern")) for i in range(50)], "doc_id long, text string")
    found = [r for r in pd.personal_data(variants, model).collect() if any(s.kind == "email" and not s.by_pattern for s in r.spans)]
    assert len(found) > 25


def test_windows_agree_on_joined_tags():
    model = pd.train(np.zeros((0, pd.EXCERPT), np.int64), np.zeros((0, pd.EXCERPT), np.int64))
    for n in (1, 31, 64, 65, 511, 512, 513, 5000):
        assert len(pd.tag_characters(model, np.full(n, 97))) == n


def test_spans_do_not_depend_on_neighbours():
    """Texts of many lengths with an address at both ends, made up for the test."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeinorst", k=rng.randrange(2, 8)))
    text = lambda n: " ".join([f"{word()}@{word()}", *(word() for _ in range(n)), f"{word()}@{word()}"])
    excerpts = [text(9).ljust(pd.EXCERPT)[:pd.EXCERPT] for _ in range(400)]
    tags = [[int(m[0].count("@") > 0) for m in re.finditer(r"\S+|\s", t) for _ in m[0]] for t in excerpts]
    model = pd.train(np.array([list(t.encode()) for t in excerpts]), np.array(tags), rounds=150)

    def spans(column):
        _, data, offsets = next(slices(pa.array(column)))
        found = pd._added(model, data, offsets, [])
        return [[(k, a - x, b - x) for k, a, b in found if x <= a < y] for x, y in zip(offsets[:-1], offsets[1:])]

    texts = [text(n) for n in [*range(40), 90, 91, 92, 200, 400]] + [""]
    alone = [spans([t])[0] for t in texts]
    assert spans(texts) == alone and spans(texts[::-1]) == alone[::-1]
    assert sum(map(len, alone)) > len(texts)


def test_tagged_addresses_may_have_few_digits(monkeypatch):
    text = b"at 10. 0. 0. 1 now"
    for kind, expected in ((1, [(1, 3, 14)]), (2, []), (3, [])):
        tags = np.array([kind + 1 if 3 <= i < 14 else 0 for i in range(len(text))], np.int8)
        monkeypatch.setattr(pd, "tag_characters", lambda *_: tags)
        assert pd._added(None, np.frombuffer(text, np.uint8), np.array([0, len(text)]), []) == expected


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert pd.personal_data(frame, pd.fit(frame)).count() == 0
