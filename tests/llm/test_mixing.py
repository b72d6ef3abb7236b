"""Targets against a plain water-filling loop, and the sampled words against the targets."""

from __future__ import annotations

import random

import pytest

from mailmetrics.llm.mixing import mix_sources, water_fill


def _targets(sizes: dict, weights: dict, most=3) -> dict:
    total, full = float(sum(sizes.values())), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        if not rest:
            return full
        level = (total - sum(full.values())) / sum(rest.values())
        over = {s: most * sizes[s] for s in rest if level * weights[s] > most * sizes[s]}
        if not over:
            return full | {s: level * w for s, w in rest.items()}
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    names = ["Z", "a", "é", "b", "", "zz", None]
    rows = [(i, " w\n" * rng.randrange(1, 40), names[min(int(rng.expovariate(0.7)), 6)], 1) for i in range(6000)]
    rows += [(9001, None, "a", 1), (9002, "", None, 1), (9003, " \t", "empty", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = {r.doc_id: r for r in mix_sources(frame).collect()}
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = _targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken = dict.fromkeys(sizes, 0)
    for i, text, source, _ in rows:
        r = got[i]
        assert (r.size, r.source_size) == (len((text or "").split()), sizes[source])
        assert r.target == pytest.approx(expected[source]) and r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 20 for s in sizes)
    assert {i: r.taken for i, r in got.items()} == {r.doc_id: r.taken for r in mix_sources(frame.repartition(7)).collect()}


def test_weights_of_zero_and_empty_tables(spark):
    sources = spark.createDataFrame([("a", 10, 0), ("b", 5, 1), ("c", 0, 2), (None, 100, None)], "source string, source_size long, weight int")
    assert {r.source: r.target for r in water_fill(sources).collect()} == {"a": 0, "b": 15, "c": 0, None: 0}
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
