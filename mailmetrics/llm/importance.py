"""Quality selection by importance resampling of hashed n-gram models.

Two bags of hashed n-grams are counted, one over labelled good texts (the target) and one
over the whole corpus. The log of their ratio, summed over a document, is its importance
weight: near or above zero for texts like the target, far below for texts made of things
the target hardly has. Documents are then drawn without replacement by the Gumbel top-k
rule: weight plus seeded Gumbel noise, largest first.

The n-grams describe form and wording. Form is four successive kinds of character (runs of
letters or digits count once, every mark for itself), and for two successive words whether
they repeat one of the three before. Wording is single words and pairs of successive
words, each counted once a document, so a topic's own terms do not outweigh the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.llm.words import LETTERS_AND_DIGITS, mix, slices, words
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

BUCKET_BITS = 16
#: Buckets of words and word pairs; they follow those of form.
WORD_BITS = 20
#: Labelled documents that the target model and the cut are fitted on.
LABELLED_SAMPLE = 20_000
#: Weight of the corpus model in the target model, in n-grams of form.
PRIOR = 1000.0
#: Documents by which each word's ratio leans towards none; rare words say little.
WORD_PRIOR = 8.0

_KIND = np.array([0 if b >= 0x80 or 0x61 <= b <= 0x7A else 1 if 0x41 <= b <= 0x5A else 2 if 0x30 <= b <= 0x39 else 3 + b
                  for b in range(256)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FORMS = 1 << BUCKET_BITS
_SIZE = _FORMS + (1 << WORD_BITS)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a slice's n-grams of form and the row of each."""
    kinds = _KIND[data]
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    new = np.ones(len(kinds), bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] > 2) | (rows[1:] != rows[:-1])
    kinds, rows = kinds[new], rows[new]
    n = max(0, len(kinds) - 3)
    grams = kinds[:n].copy()
    for i in (1, 2, 3):
        grams = grams * _STEP + kinds[i:i + n]
    whole = rows[:n] == rows[3:3 + n]
    grams, rows = grams[whole], rows[:n][whole]

    found = words(data, offsets)
    word_rows = np.repeat(np.arange(len(offsets) - 1), np.diff(found.rows))
    repeats = np.zeros(len(found.hashes), np.uint64)
    for lag in (3, 2, 1):
        same = (found.hashes[lag:] == found.hashes[:-lag]) & (word_rows[lag:] == word_rows[:-lag])
        repeats[lag:][same] = lag
    pairs = repeats + np.uint64(1 << 40)
    pairs[1:] += np.uint64(4) * repeats[:-1]
    buckets = mix(np.concatenate([grams, pairs])) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([rows, word_rows])


def wording(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs that each row of a slice holds, and the row of each."""
    found = words(data, offsets, LETTERS_AND_DIGITS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(found.rows))
    together = rows[1:] == rows[:-1]
    pairs = (found.hashes[:-1] * _STEP + found.hashes[1:])[together]
    buckets = mix(np.concatenate([found.hashes, pairs])) >> np.uint64(64 - WORD_BITS)
    held = np.unique((np.concatenate([rows, rows[1:][together]]) << WORD_BITS) + buckets.astype(np.int64))
    return _FORMS + (held & (1 << WORD_BITS) - 1), held >> WORD_BITS


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(map(np.concatenate, zip(ngrams(data, offsets), wording(data, offsets))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, _SIZE), np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False) == 1
        for first, data, offsets in slices(batch.column("text")):
            buckets, rows = _features(data, offsets)
            total[0] += np.bincount(buckets, minlength=total.shape[1])
            total[1] += np.bincount(buckets[good[first + rows]], minlength=total.shape[1])
    seen = np.flatnonzero(total[0])
    yield pa.record_batch([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], ["bucket", "raw", "target"])


def fit_ratios(buckets: np.ndarray, raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratios of target and corpus by bucket, for other texts and for those of the target.

    A text of the target is weighed by the words of the others there, as if it were new.
    """
    ratios = np.zeros((2, _SIZE))
    form = buckets < _FORMS
    if target[form].sum():
        share = raw[form] / raw[form].sum()
        ratios[:, buckets[form]] = np.log((target[form] + PRIOR * share) / (target[form].sum() + PRIOR) / share)
    if target[~form].sum():
        expected = raw[~form] * (target[~form].sum() / raw[~form].sum()) + WORD_PRIOR
        for own in (0, 1):
            ratios[own, buckets[~form]] = np.log((np.maximum(target[~form] - own, 0) + WORD_PRIOR) / expected)
    return ratios


def _weigh(spark, ratios: np.ndarray):
    shared = spark.sparkContext.broadcast(ratios)  # of fixed size

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (batch.column("good").to_numpy(zero_copy_only=False) == 1).astype(np.int64)
            weights = [np.bincount(rows, shared.value[own[first + rows], buckets], minlength=len(offsets) - 1)
                       for first, data, offsets in slices(batch.column("text")) for buckets, rows in [_features(data, offsets)]]
            yield pa.record_batch([batch.column("id"), batch.column("good"),
                                   pa.array(np.concatenate([np.zeros(0), *weights]))], ["id", "good", "log_weight"])
    return weigh


def separating_weight(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that best splits good from bad examples, in the middle of the gap there."""
    if not len(good) or not len(bad):
        return -np.inf
    at = np.unique(np.concatenate([good, bad]))
    right = np.searchsorted(np.sort(bad), at) / len(bad) - np.searchsorted(np.sort(good), at) / len(good)
    best = int(right.argmax())
    return float(at[best] if best == 0 else (at[best - 1] + at[best]) / 2)


def kth_largest(frame: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, narrowed down by counting ranges of values."""
    if k < 1:
        return np.inf
    while True:
        low, high, n = frame.agg(F.min(column), F.max(column), F.count(column)).first()
        if k >= n:
            return low if n else -np.inf
        if n <= 10_000:
            return sorted((r[0] for r in frame.select(column).collect()), reverse=True)[k - 1]
        if low == high:
            return low
        place = F.least(F.floor((F.col(column) - low) / (high - low) * 1000), F.lit(999))
        counts = dict(frame.groupBy(place.alias("place")).count().collect())
        for i in sorted(counts, reverse=True):
            if k <= counts[i]:
                break
            k -= counts[i]
        frame = frame.where(place == i)


def importance_sample(documents: DataFrame, labels: DataFrame, seed: int = 23, id_column: str = "doc_id",
                      text_column: str = "text", good_column: str = "quality") -> DataFrame:
    """Draw the documents that are most like the labelled good ones.

    ``labels`` has the id and 1 for good or 0 for bad; NULL labels are ignored. At most
    ``LABELLED_SAMPLE`` labelled documents, chosen by hash, serve as the target and set
    where good and bad part; counts and weights cover every document. As many are drawn as
    weigh more than that. Returns per row the id, ``log_weight`` and ``kept``. NULL and
    empty texts have no n-grams and a weight of 0. Repeated rows are drawn
    together. Without good or without bad examples all documents are kept. Other columns
    are not read. An empty table gives no rows.
    """
    spark = documents.sparkSession
    sample = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(good_column).cast("int").alias("good"))
              .dropna().groupBy("id").agg(F.min("good").alias("good"))
              .orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(LABELLED_SAMPLE))
    texts = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(sample), "id", "left"))
    counts = (texts.select("text", "good").mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    ratios = fit_ratios(*(counts[c].to_numpy() for c in ("bucket", "raw", "target")))

    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    weighed = write_once(texts.mapInArrow(_weigh(spark, ratios), "id long, good int, log_weight double")
                         .withColumn("draw", F.col("log_weight") + noise), f"{new_run_dir(spark, 'importance')}/weights")
    known = weighed.where("good is not null").toPandas()
    cut = separating_weight(*(known["log_weight"][known["good"] == x].to_numpy() for x in (1, 0)))
    k = weighed.where(F.col("log_weight") >= cut).count()
    return weighed.select(F.col("id").alias(id_column), "log_weight",
                          (F.col("draw") >= kth_largest(weighed.select("draw"), "draw", k)).alias("kept"))
