"""Spelling variants against comparisons of all word pairs."""

from __future__ import annotations

import random

import pytest

from mailmetrics.llm.spelling import count_words, spelling_variants, word_runs


def _near(x, y):
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    short, long = sorted((x, y), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(words):
    near = {x: [y for y in words if _near(x, y)] for x in words}
    best = {x: min(near[x], key=lambda y: (-words[y], y), default=None) for x in words}
    form = {x: y if y and words[y] >= 2 * words[x] else None for x, y in best.items()}

    def root(x):
        while form[x]:
            x = form[x]
        return x

    return {(x, form[x], root(x), words[x], len(near[x]), words.get(form[x])) for x in words}


@pytest.mark.parametrize("letters", ["ab", "abcéß"])
def test_variants_match_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randrange(1, 8))): rng.choice([1, 1, 2, 3, 4, 8, 9, 30, 1000]) for _ in range(150)}
    words |= {"stepp": 1, "steppe": 2, "steppes": 4, "stepses": 8, "stopses": 16, "x" * 400: 5, "x" * 401: 2}
    frame = spark.createDataFrame([(w, n, "-") for w, n in words.items()] + [(None, 3, "-"), ("abab", None, "-")], "word string, n int, near string")
    assert {tuple(r) for r in spelling_variants(frame).collect()} == _expected(words)


def test_words_of_texts(spark):
    texts = ["Straße STRASSE straße, x_straße1", None, "", "Éclair éclair Éclair", "tiny tiny tiny"]
    runs = word_runs(spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, run string"))
    assert sorted(r.run for r in runs.where("id = 3").collect()) == ["Éclair", "Éclair", "éclair"]
    words = count_words(runs.withColumnRenamed("run", "word"), least_length=5, least_count=2)
    assert sorted(map(tuple, words.collect())) == [("straße", 3), ("Éclair", 2)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_forms_must_be_twice_as_frequent(spark):
    with pytest.raises(ValueError, match="twice"):
        spelling_variants(spark.createDataFrame([("a", 1)], "word string, n long"), times=1)
