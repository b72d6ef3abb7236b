"""Find benchmark passages in training documents by winnowing.

Every run of ``SPAN_WORDS`` words that a document shares with a benchmark item counts. Of
the k-word grams in a span the one with the smallest hash is its fingerprint. The choice
depends on the span's words alone, so a shared span always has a shared fingerprint.
Documents and items are joined on fingerprints, each with the words around it, and a match
is extended word by word from there; what is shorter than a span is no hit.

An item of fewer words is one span of its own length, with grams of half that length.

Before the join, documents drop the fingerprints that no item can have. A bit map of fixed
size says which those are: a larger benchmark fills it and lets more through, and the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.llm.words import LETTERS_AND_DIGITS, mix, slices, words
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

SPAN_WORDS = 13
LEAST_SHARE = Fraction(1, 20)
FILTER_BITS = 24

_PRINTS = "array<struct<print:long,span:int,at:int,around:array<long>>>"
_PRINT_TYPE = pa.list_(pa.struct([("print", pa.int64()), ("span", pa.int32()), ("at", pa.int32()), ("around", pa.list_(pa.int64()))]))


def gram_words(span: int) -> int:
    return (span + 1) // 2


def fingerprints(hashes: np.ndarray, span: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gram hashes and word positions chosen from every ``span`` consecutive words."""
    k = gram_words(span)
    if len(hashes) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.full(len(hashes) - k + 1, span, np.uint64)
    for i in range(k):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - k + 1 + i]
    grams = mix(grams)
    held = None
    if known is not None:
        held = _held(known, grams)
        if not held.any():
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, span - k + 1)
    chosen = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    if held is not None:
        chosen = chosen[held[chosen]]
    return grams[chosen], chosen


def _held(known: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bit = grams & np.uint64((1 << FILTER_BITS) - 1)
    return (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _prints(span_words: int, spans: tuple[int, ...] | None, known: np.ndarray | None):
    """Rows of id, number of words and fingerprints; items (no ``spans``) choose their own span."""
    reach = span_words - gram_words(span_words)
    around = np.arange(-reach, reach + gram_words(span_words))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows = [], []
            for _, data, offsets in slices(batch.column("text")):
                found = words(data, offsets, LETTERS_AND_DIGITS)
                for a, b in zip(found.rows[:-1], found.rows[1:]):
                    own, row = found.hashes[a:b], []
                    counts.append(len(own))
                    for span in (min(len(own), span_words),) if spans is None else spans:
                        if not span:
                            continue
                        grams, at = fingerprints(own, span, known)
                        place = at[:, None] + around
                        inside = (place >= 0) & (place < len(own))
                        near = np.where(inside, own[np.clip(place, 0, max(0, len(own) - 1))], np.uint64(spans is None))
                        row += [{"print": g, "span": span, "at": p, "around": n} for g, p, n in zip(
                            grams.view(np.int64).tolist(), at.tolist(), near.view(np.int64))]
                    rows.append(row)
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(rows, _PRINT_TYPE)],
                                  ["id", "n_words", "prints"])
    return prints


def _extend(span_words: int):
    """Extend each match from its fingerprint to both sides and keep runs of a whole span."""
    reach = span_words - gram_words(span_words)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            width = 2 * reach + gram_words(span_words)
            same = (batch.column("around").flatten().to_numpy().reshape(n, width)
                    == batch.column("item_around").flatten().to_numpy().reshape(n, width))
            span, at = (batch.column(c).to_numpy() for c in ("span", "at"))
            gram = (span + 1) // 2
            left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, reach:], axis=1).sum(axis=1)
            left, right = np.minimum(left, span - gram), np.minimum(right, span)
            hit = (right >= gram) & (left + right >= span)
            yield pa.record_batch([batch.column("id"), batch.column("item"), pa.array((at - left).astype(np.int32)),
                                   pa.array((at + right - 1).astype(np.int32))], ["id", "item", "first", "last"]).filter(pa.array(hit))
    return extend


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS,
                      least_share: Fraction = LEAST_SHARE, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Measure how much of each document occurs in benchmark items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    Returns one row per document row: the id, ``n_words``, ``n_hit`` (words inside a shared
    span), ``items`` (sorted ids, as strings, of the items hit) and ``contaminated`` (some
    hit, and hits make up ``least_share`` of the words or more). A text without words, an
    empty one or NULL has no hits, and such an item hits nothing. Repeated rows keep their
    repeats. Other columns are not read. With no items nothing is hit.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "benchmark-overlap")
    schema = f"id {{}}, n_words long, prints {_PRINTS}"
    items = write_once(
        benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
        .mapInArrow(_prints(span_words, None, None), schema.format("string")), f"{folder}/items")
    items = items.select(F.col("id").alias("item"), F.explode("prints").alias("p")).select(
        "item", "p.print", "p.span", F.col("p.around").alias("item_around")).distinct()

    spans = tuple(sorted(r.span for r in items.select("span").distinct().collect()))
    bit = F.col("print").bitwiseAND((1 << FILTER_BITS) - 1)
    known = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    for word, bits in items.groupBy(F.shiftright(bit, 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(print & 63 as int))")).alias("bits")).collect():
        known[word] = bits % (1 << 64)

    found = write_once(
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(_prints(span_words, spans, known), schema.format("long")), f"{folder}/documents")
    matches = (found.select("id", F.explode("prints").alias("p")).select("id", "p.*").distinct()
               .join(items.drop("span"), "print").select("id", "item", "span", "at", "around", "item_around")
               .mapInArrow(_extend(span_words), "id long, item string, first int, last int"))
    hits = matches.groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items")).withColumnRenamed("id", "hit_id")
    return (found.join(hits, F.col("id") == F.col("hit_id"), "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * least_share.denominator >= F.col("n_words") * least_share.numerator)))
