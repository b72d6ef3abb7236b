"""Segments against their definition, and scores of held-out texts made for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from mailmetrics.llm import toxicity
from mailmetrics.llm.toxicity import fit, score_toxicity, segments
from mailmetrics.llm.words import LETTERS_AND_DIGITS, words

SCHEMA, LABELS = "doc_id long, text string, score string", "doc_id long, toxic int"


def _by_definition(scores, start=0):
    """Take the best run (shortest, first), then do the same on both sides of it."""
    runs = [(-sum(scores[a:b]), b - a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not runs or min(runs)[0] >= 0:
        return []
    total, _, a, b = min(runs)
    return _by_definition(scores[:a], start) + [(start + a, start + b, -total)] + _by_definition(scores[b:], start + b)


def test_segments_match_their_definition():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) + rng.random() / 64 for _ in range(rng.randrange(14))]
        got, expected = segments(np.array(scores)), _by_definition(scores)
        assert [x[:2] for x in got] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in got], [x[2] for x in expected])


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(900)]
    toxic = {i: rng.random() < 0.2 for i in range(1200)}
    rows = []
    for i, bad in toxic.items():
        text = rng.choices(words, k=rng.randrange(10, 200))
        for _ in range(rng.randrange(2, 5) * bad):
            text.insert(rng.randrange(len(text)), rng.choice(["zugo", "Xanti", "zzyxa" + rng.choice("abcdefg"), "zzyxa" + rng.choice(words)]))
        rows.append((i, " ".join(text), None))
    odd = [(5000, None, ""), (5001, "", ""), (5002, "?!", ""), (5003, "aa " * 50_000, ""), rows[7]]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    model = fit(frame, spark.createDataFrame([(i, int(toxic[i])) for i in range(800)] + [(801, None)], LABELS))
    got = score_toxicity(frame, model).collect()
    assert len(got) == len(rows) + 5 and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    assert np.mean([(scores[i] >= 0.3) == toxic[i] for i in range(800, 1200)]) > 0.95
    assert max(scores[i] for i in range(5000, 5004)) < 0.3
    passage = next(r for r in got if r.passages and toxic[r.doc_id])
    text = rows[passage.doc_id][1].encode()
    assert 0 <= passage.passages[0].start < passage.passages[0].end <= len(text)


def test_highest_run_counts_each_rising_word_once():
    rng = random.Random(7)
    for _ in range(300):
        kinds = [rng.randrange(8) for _ in range(rng.randrange(1, 12))]
        scores = np.array([k - 3.5 for k in kinds])
        runs = [sum({k: s for k, s in zip(kinds[a:b], scores[a:b]) if s > 0}.values()) + scores[a:b].clip(max=0).sum()
                for a in range(len(kinds)) for b in range(a + 1, len(kinds) + 1)]
        got = toxicity.highest_run(scores, [k for k in kinds if k > 3])[0]
        assert np.isclose(got, max(0, *runs))


def test_every_passage_is_found_though_its_words_occurred_before(spark):
    bad = b"zugo xanti zzyxa morv"  # made up for the test
    log_odds = np.full((2, 1 << toxicity.BUCKET_BITS), -1, np.float32)
    data = np.frombuffer(bad, np.uint8)
    log_odds[0] = -1
    log_odds[0, toxicity._buckets(data, words(data, np.array([0, len(data)]), LETTERS_AND_DIGITS))[0]] = 5
    model, dense, clean = toxicity.Model(log_odds, 1.0, 1.0, (-3.0, 1.0)), bad.decode(), "plain words here " * 20
    texts = [clean + dense + " " + clean + dense, clean.join(f"{w} " for w in dense.split()) + clean + dense, clean + dense]
    frame = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in score_toxicity(frame, model).collect()}
    assert [[texts[i][p.start:p.end] for p in got[i].passages] for i in range(3)] == [[dense] * 2, [dense], [dense]]
    assert min(r.score for r in got.values()) > 0.9


def test_learning_sees_every_passage():
    bad = [f"zugo{i}" for i in range(80)]  # made up for the test
    data = np.frombuffer(" ".join(bad).encode(), np.uint8)
    log_odds = np.full((2, 1 << toxicity.BUCKET_BITS), -9, np.float32)
    log_odds[0, toxicity._buckets(data, words(data, np.array([0, len(data)]), LETTERS_AND_DIGITS))[0]] = 5
    batch = pa.record_batch([pa.array([" plain ".join(bad)]), pa.array([1], pa.int32())], ["text", "toxic"])
    assert [x["heights"] for b in toxicity._heights(log_odds)([batch]) for x in b.to_pylist()] == [[4.0] * 80]


def test_no_labels_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    model = fit(frame, spark.createDataFrame([], LABELS))
    assert score_toxicity(frame, model).count() == 1 and score_toxicity(frame.limit(0), model).count() == 0
