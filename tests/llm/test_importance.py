"""Quality selection: held-out texts, odd rows and the k-th largest value."""

from __future__ import annotations

import random

import numpy as np

from mailmetrics.llm.importance import importance_sample, kth_largest

SCHEMA, LABELS = "doc_id long, text string, good int", "doc_id long, quality int"


def _text(rng, good):
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(words[:1] * 60), " | ".join(words)])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(6)
    good = {i: rng.random() < 0.8 for i in range(900)}
    rows = [(i, _text(rng, g), 5) for i, g in good.items()]
    odd = [(1000, None, 0), (1001, "", 0), (1002, "a", 0), rows[0]]
    labels = [(i, int(good[i])) for i in range(400)] + [(1, None), (5000, 1)]
    got = importance_sample(spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(rows) + 4
    kept = {r.doc_id: r.kept for r in got}
    assert np.mean([kept[i] == good[i] for i in range(400, 900)]) > 0.99 and all(kept[i] for i in (1000, 1001, 1002))


def test_held_out_texts_in_sentence_form_are_told_apart_by_their_words(spark):
    """All texts are made up for the test; the bad ones have the punctuation and case of the good ones."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdeinorst", k=rng.randrange(2, 9))) for _ in range(1500)]
    bad_words = ["buy cheap deal offer discount order today shipping bargain sale".split(),
                 "lorem ipsum dolor sit amet consectetur adipiscing elit sed eiusmod".split(),
                 "fÃ¼r Ã¼ber schÃ¶n mÃ¼ssen kÃ¶nnen grÃ¶ÃŸe hÃ¤tte wÃ¤re nÃ¤chste spÃ¤ter".split()]

    def text(good):
        special, sentences = rng.choice(bad_words), []
        for _ in range(rng.randrange(3, 12)):
            words = [rng.choice(plain if good or rng.random() < 0.5 else special) for _ in range(rng.randrange(5, 12))]
            sentences.append(" ".join(words).capitalize() + ".")
        return " ".join(sentences)

    good = {i: rng.random() < 0.8 for i in range(1200)}
    documents = spark.createDataFrame([(i, text(g), 0) for i, g in good.items()], SCHEMA)
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(600)], LABELS)
    kept = {r.doc_id: r.kept for r in importance_sample(documents, labels).collect()}
    assert np.mean([kept[i] for i in range(600, 1200) if good[i]]) > 0.97
    assert np.mean([kept[i] for i in range(600, 1200) if not good[i]]) < 0.05


def test_no_labels_and_no_rows(spark):
    documents, labels = spark.createDataFrame([(1, "a b", 0)], SCHEMA), spark.createDataFrame([], LABELS)
    assert [tuple(r) for r in importance_sample(documents, labels).collect()] == [(1, 0.0, True)]
    assert importance_sample(documents.limit(0), labels).count() == 0


def test_kth_largest(spark):
    values = sorted((random.Random(1).gauss(0, 1) ** 5 for _ in range(25_000)), reverse=True)
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_largest(frame, "v", k) for k in (1, 777, 20_000, 25_000)] == [values[k - 1] for k in (1, 777, 20_000, 25_000)]
