"""Toxic passages by maximum-scoring segments over word log-odds.

Every word has the log-odds of coming from a toxic text. They are smoothed by Dirichlet
priors in two steps: a word leans on the words that start alike, and those on the share of
toxic texts, so new endings of a known stem score like the stem. Less a small drift, the
scores of clean text fall on average, and a linear scan finds all maximal segments that
rise: the candidate passages.

A word that a passage repeats counts once in its height, so repetition alone never makes
one. Of two passages with words in common, the lower adds only what the higher lacks to the
document's evidence; each is still found by its own height.

How high segments rise by chance follows an extreme-value law that depends on the length
of the text. Its two parameters are fitted on clean labelled texts. A document's evidence
is the sum, over its passages, of how unlikely each is, and a logistic curve turns that
into a probability. Words are counted on one half of the labelled sample and the laws are
fitted on the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.llm.words import LETTERS_AND_DIGITS, Words, mix, slices, span_hashes, prefix_hashes, words

LABELLED_SAMPLE = 20_000
BUCKET_BITS = 21
STEM_BYTES = 5
WORD_PRIOR = 8.0
STEM_PRIOR = 16.0
DRIFT = 1.0
_SHIFT = np.uint64(64 - BUCKET_BITS)


class Model(NamedTuple):
    """Log-odds of word and stem buckets, the extreme-value law and the logistic curve."""

    log_odds: np.ndarray
    rate: float
    scale: float
    curve: tuple[float, float]


def _buckets(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each word and one for its first bytes."""
    stems = span_hashes(prefix_hashes(data | ((data >= 0x41) & (data <= 0x5A)) * np.uint8(0x20)),
                        found.starts, np.minimum(found.ends, found.starts + STEM_BYTES))
    return tuple((x >> _SHIFT).astype(np.int64) for x in (found.hashes, mix(stems + np.uint64(1))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic documents that hold each word bucket, with the bucket of the word's stem."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, data, offsets in slices(batch.column("text")):
            found = words(data, offsets, LETTERS_AND_DIGITS)
            word, stem = _buckets(data, found)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(found.rows))
            _, once = np.unique(word + (row << BUCKET_BITS), return_index=True)
            pairs, n = np.unique((word[once] << BUCKET_BITS + 1) + (stem[once] << 1) + toxic[first + row[once]], return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])


def fit_log_odds(word: np.ndarray, stem: np.ndarray, toxic: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Smoothed log-odds, first for word buckets, then for the stems of unseen words."""
    size = 1 << BUCKET_BITS
    seen, bad = np.bincount(stem, n, size), np.bincount(stem, n * toxic, size)
    by_stem = (bad + STEM_PRIOR * share) / (seen + STEM_PRIOR)
    owner = np.zeros(size, np.int64)
    owner[word] = stem
    seen, bad = np.bincount(word, n, size), np.bincount(word, n * toxic, size)
    by_word = np.where(seen > 0, (bad + WORD_PRIOR * by_stem[owner]) / (seen + WORD_PRIOR), np.nan)
    chance = np.stack([by_word, by_stem])
    return (np.log(chance / (1 - chance)) - np.log(share / (1 - share))).astype(np.float32)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in linear time."""
    rises = np.flatnonzero(scores > 0)
    if not len(rises):
        return []
    total = np.append(0.0, np.cumsum(scores))
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    below: list[int] = []  # the nearest earlier segment that starts lower
    for at, before, after in zip(rises.tolist(), total[rises].tolist(), total[rises + 1].tolist()):
        start = at
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                # An earlier segment that starts higher can never be joined again.
                lower = below[lower]
            if lower < 0 or found[lower][3] >= after:
                break
            start, before = found[lower][0], found[lower][2]
            del found[lower:]
            del below[lower:]
        found.append((start, at + 1, before, after))
        below.append(lower)
    return [(a, b, high - low) for a, b, low, high in found]


def highest_run(scores: np.ndarray, rising: list[int]) -> tuple[float, int, int]:
    """The run that rises most if each rising word counts once: height, first and last rise.

    ``rising`` has the words with scores above 0.
    """
    rises = np.flatnonzero(scores > 0)
    fallen = np.append(0.0, np.cumsum(np.minimum(scores, 0)))[rises]
    gain, seen, best = -fallen, {}, (0.0, 0, 0)  # gain: by the rise that a run starts with
    for i, (word, score, fall) in enumerate(zip(rising, scores[rises].tolist(), fallen.tolist())):
        first = seen.get(word, -1) + 1
        part = gain[first:i + 1]
        part += score
        start = int(part.argmax())
        if part[start] + fall > best[0]:
            best = float(part[start] + fall), first + start, i
        seen[word] = i
    return best


def weigh(found: list[tuple[int, int, float]], scores: np.ndarray, word: np.ndarray) -> list[tuple[int, int, float, float]]:
    """Segments with their height and the part of it that no higher segment of the text has told."""
    rises = np.flatnonzero(scores > 0)
    if len(np.unique(word[rises])) == len(rises):
        return [(a, b, s, s) for a, b, s in found]
    rising, gains, runs = word[rises].tolist(), scores[rises].tolist(), []
    for (a, b, s), (x, y) in zip(found, np.searchsorted(rises, [x[:2] for x in found]).tolist()):
        if len(set(rising[x:y])) < y - x:
            s, first, last = highest_run(scores[a:b], rising[x:y])
            x, y = x + first, x + last + 1
        runs.append((a, b, s, x, y))
    told, added = set(), [0.0] * len(runs)
    for i in sorted(range(len(runs)), key=lambda i: -runs[i][2]):
        _, _, s, x, y = runs[i]
        own = dict(zip(rising[x:y], gains[x:y]))
        added[i] = s - sum(own[w] for w in own.keys() & told)
        told.update(own)
    return [(a, b, s, new) for (a, b, s, _, _), new in zip(runs, added)]


def _passages(data: np.ndarray, offsets: np.ndarray, log_odds: np.ndarray):
    """Words and weighed maximal segments of each row of a slice."""
    found = words(data, offsets, LETTERS_AND_DIGITS)
    word, stem = _buckets(data, found)
    scores = log_odds[0, word]
    scores = np.where(np.isnan(scores), log_odds[1, stem], scores) - DRIFT
    for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist()):
        yield found.starts[a:b], found.ends[a:b], weigh(segments(scores[a:b]), scores[a:b], word[a:b])


def evidence(heights: np.ndarray | list[float], n_words: int, rate: float, scale: float) -> float:
    """How unlikely segments of such heights are in clean text of that length, as a sum of logarithms."""
    chance = np.log(scale * max(n_words, 1)) - rate * np.array(heights)
    return float(-np.minimum(chance, 0).sum())


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, by Newton steps with a light ridge."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * beta), -2, 2)
    return float(beta[0]), float(max(beta[1], 0))


def _heights(log_odds: np.ndarray):
    def heights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(starts), [new for *_, new in found])
                    for _, data, offsets in slices(batch.column("text")) for starts, _, found in _passages(data, offsets, log_odds)]
            yield pa.record_batch([batch.column("toxic"), pa.array([n for n, _ in rows], pa.int64()),
                                   pa.array([s for _, s in rows], pa.list_(pa.float64()))], ["toxic", "n_words", "heights"])
    return heights


def fit(documents: DataFrame, labels: DataFrame, seed: int = 5, id_column: str = "doc_id",
        text_column: str = "text", toxic_column: str = "toxic") -> Model:
    """Learn from at most ``LABELLED_SAMPLE`` labelled documents, chosen by hash.

    ``labels`` has the id and 1 for toxic or 0 for clean; NULL labels are ignored.
    """
    sample = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(toxic_column).cast("int").alias("toxic"))
              .dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
              .withColumn("draw", F.xxhash64(F.lit(seed), "id")).orderBy("draw", "id").limit(LABELLED_SAMPLE))
    texts = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(sample), "id"))
    first = F.pmod("draw", F.lit(2)) == 0
    size = 1 << BUCKET_BITS
    counted = (texts.where(first).select("text", "toxic").mapInArrow(_count, "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pair, n = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.float64)
    totals = dict(sample.where(first).groupBy("toxic").count().collect())
    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    log_odds = fit_log_odds(pair >> BUCKET_BITS + 1, pair >> 1 & size - 1, pair & 1, n, share)

    rows = texts.where(~first).select("text", "toxic").mapInArrow(
        _heights(log_odds), "toxic int, n_words long, heights array<double>").toArrow()
    toxic, n_words = (rows[c].to_numpy() for c in ("toxic", "n_words"))
    heights = [x.values.to_numpy() for x in rows["heights"]]
    clean = [(h.max(initial=0.0), np.log(n)) for h, n, bad in zip(heights, n_words, toxic) if not bad and n]
    rate, scale = 1.0, 1.0
    if len(clean) > 1:
        top, length = np.array(clean).T
        # The spread of a Gumbel variable gives the rate, its mean the scale.
        rate = float(np.pi / np.sqrt(6) / max(top.std(), 0.3))
        scale = float(np.exp(np.mean(rate * top - length) - np.euler_gamma))
    x = np.array([evidence(h, n, rate, scale) for h, n in zip(heights, n_words)])
    y = toxic.astype(np.float64)
    return Model(log_odds, rate, scale, _fit_curve(x, y) if len(x) else (-3.0, 1.0))


def _score(spark, model: Model):
    shared = spark.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_odds, rate, scale, (base, slope) = shared.value
        for batch in batches:
            scores, passages = [], []
            for _, data, offsets in slices(batch.column("text")):
                for offset, (starts, ends, found) in zip(offsets, _passages(data, offsets, log_odds)):
                    x = evidence([new for *_, new in found], len(starts), rate, scale)
                    scores.append(1 / (1 + np.exp(-np.clip(base + slope * x, -30, 30))))
                    passages.append([{"start": int(starts[a] - offset), "end": int(ends[b - 1] - offset), "score": s}
                                     for a, b, s, _ in found if rate * s > np.log(scale * len(starts))])
            yield pa.record_batch([batch.column("id"), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(
                pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))], ["id", "score", "passages"])
    return score


def score_toxicity(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that each document is toxic, with its significant passages.

    Returns per row the id, ``score`` and ``passages`` (byte ``start`` and ``end`` in the
    UTF-8 text, and ``score``). NULL, empty and wordless texts have no passages and the
    lowest score. Other columns are not read. An empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_score(documents.sparkSession, model),
                            "id long, score double, passages array<struct<start:long,end:long,score:double>>").withColumnRenamed("id", id_column)
