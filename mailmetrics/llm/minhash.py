"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document is the set of its distinct word shingles. Two permutations of the 32-bit
numbers give a whole signature: the first scatters the shingles, the second is applied
after a circular shift by 0, 1, 2, ... for one coordinate each. Documents that agree in
all coordinates of a band meet in a bucket, and their full sets are compared:

1. documents with equal sets are one text; the smallest id stands for them,
2. every member of a bucket is compared with the bucket's smallest id,
3. where members are still apart after that, those that the smallest id did not reach
   are compared with the whole bucket, block against block, as matrix products.

Only links come out of the third step, never pairs, and a large group of copies is
settled by the second. The links' connected components are the groups. At the default
30 bands of 5 coordinates a pair at similarity 0.8 misses every bucket with a chance of
7 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.llm.words import mix, slices, words
from mailmetrics.operators.components import connected_components
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
BANDS = 30
BAND_SIZE = 5
#: Shingles of one side of a block comparison.
BLOCK_SHINGLES = 1 << 18
#: Members of one side, which bound the matrix of their common shingles.
BLOCK_MEMBERS = 1024


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words count as one shingle."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = hashes[:len(hashes) - size + 1].copy()
    for i in range(1, size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mix(total + np.uint64(size)))


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """One minimum per circular shift of the second permutation."""
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(length, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(scattered), 1024):
        x = scattered[i:i + 1024] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def _sets(column, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in slices(column):
        found = words(data, offsets)
        for a, b in zip(found.rows[:-1], found.rows[1:]):
            yield shingle_set(found.hashes[a:b], size)


def _sketch(size: int, bands: int, band_size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            counts, keys, rows = [], [], []
            for shingles in _sets(batch.column("text"), size):
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                band = signature(shingles, bands * band_size).reshape(bands, band_size).astype(np.uint64)
                key = salt
                for i in range(band_size):
                    key = mix(key ^ band[:, i])
                rows.append(key.view(np.int64))
            offsets = np.arange(0, bands * len(rows) + 1, bands, dtype=np.int32)
            flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.ListArray.from_arrays(offsets, pa.array(flat))],
                                  ["id", "n_shingles", "set_key", "bands"])
    return sketch


def _only_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in _sets(batch.column("text"), size)]
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])
    return sets


def _similar(a: int, b: int, shared: int, least: Fraction) -> bool:
    return shared * least.denominator >= (a + b - shared) * least.numerator


def _confirm(least: Fraction):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(_similar(len(x), len(y), shared, least))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _links_between(ids, labels, sets, left, least: Fraction) -> list[tuple[int, int]]:
    """Links that join differently labelled members, one for each pair of labels."""
    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(codes, minlength=len(values)) > 1
    column = np.cumsum(often) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    held = often[codes]
    owner, column = owner[held], column[codes[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left, right = np.flatnonzero(left), np.arange(len(sets))
    shared = np.zeros((len(left), len(right)), np.float32)
    width = min(int(often.sum()), 4096)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds[left] @ holds.T
    total = sizes[left][:, None] + sizes[None, :] - shared
    linked = (shared * least.denominator >= total * least.numerator) & (labels[left][:, None] != labels[None, :])
    x, y = np.nonzero(linked)
    x, y = ids[left[x]], ids[y]
    label = dict(zip(ids.tolist(), labels.tolist()))
    first = {(label[a], label[b]): (a, b) for a, b in zip(x.tolist(), y.tolist())}
    return list(first.values())


def _compare_blocks(least: Fraction):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in batch.column("members"):
                members = row.values
                ids, labels = (members.field(k).to_numpy() for k in ("id", "label"))
                left = members.field("left").to_numpy(zero_copy_only=False)
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.field("shingles")]
                if left.any():
                    links += _links_between(ids, labels, sets, left, least)
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    return compare


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similarity: Fraction = SIMILARITY,
                    bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Words are separated by white space and compared with A-Z in lower case. Returns one
    row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id that can
    be reached over links) and ``kept`` (whether that is the row's own id). A text without
    words, an empty one or NULL has no shingles and stands alone. Repeated rows keep their
    repeats and share an id's result. Other columns are not read. An empty table gives none.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    folder = new_run_dir(spark, "near-duplicates")
    sketches = write_once(texts.mapInArrow(
        _sketch(shingle_words, bands, band_size), "id long, n_shingles long, set_key binary, bands array<long>"),
        f"{folder}/sketches")

    same = (sketches.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    chosen = sketches.where("n_shingles > 0").join(same, "set_key").where(F.col("id") == F.col("first"))
    members = chosen.select("id", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    buckets = members.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("n"),
                                            F.sum("n_shingles").alias("weight")).where("n > 1")
    members = write_once(members.join(buckets, "bucket"), f"{folder}/buckets")

    near = F.least("n_shingles", "center_shingles") * similarity.denominator >= (
        F.greatest("n_shingles", "center_shingles") * similarity.numerator)
    sizes = members.where("id = center").select(
        F.col("center").alias("c"), F.col("n_shingles").alias("center_shingles")).distinct()
    pairs = (members.where("id <> center").select("id", "center", "n_shingles").distinct()
             .join(sizes, F.col("center") == F.col("c")).where(near).select(F.col("center").alias("a"), F.col("id").alias("b")))
    wanted = members.select("id").distinct()
    sets = write_once(texts.join(wanted, "id").dropDuplicates(["id"]).mapInArrow(
        _only_sets(shingle_words), "id long, shingles binary"), f"{folder}/sets")
    links = write_once(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .mapInArrow(_confirm(similarity), "a long, b long"), f"{folder}/links")

    more = _links_left(members, sets, connected_components(links), similarity)
    copies = sketches.join(same.where("copies > 1"), "set_key").select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.union(more).union(copies))
    return (sketches.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("label", "id").alias("component_id"),
                    (F.coalesce("label", "id") == F.col("id")).alias("kept")))


def _links_left(members: DataFrame, sets: DataFrame, labels: DataFrame, similarity: Fraction) -> DataFrame:
    """Links inside buckets whose members the comparison with the smallest id left apart."""
    labelled = (members.join(labels, F.col("id") == F.col("node"), "left")
                .select("bucket", "id", "center", "n", "weight", F.coalesce("label", "id").alias("label")))
    apart = (labelled.groupBy("bucket").agg(
        F.min(F.when(F.col("id") != F.col("center"), F.col("label"))).alias("low"),
        F.max(F.when(F.col("id") != F.col("center"), F.col("label"))).alias("high"),
        F.max(F.when(F.col("id") == F.col("center"), F.col("label"))).alias("center_label"))
        .where("low < high").select("bucket", "center_label"))
    blocks = F.ceil(F.greatest(F.col("weight") / BLOCK_SHINGLES, F.col("n") / BLOCK_MEMBERS)).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    open_members = labelled.join(apart, "bucket").withColumn("unreached", F.col("label") != F.col("center_label"))
    # A member that the smallest id did not reach is the left side against every block,
    # and every member is on the right side against each block of those.
    sides = (open_members.where("unreached").select("bucket", "id", "label", own.alias("x"), F.explode(every).alias("y"), F.lit(True).alias("left"))
             .union(open_members.select("bucket", "id", "label", F.explode(every).alias("x"), own.alias("y"), F.lit(False).alias("left"))))
    return (sides.groupBy("bucket", "x", "y", "id").agg(F.max("left").alias("left"), F.max("label").alias("label"))
            .join(sets, "id").groupBy("bucket", "x", "y")
            .agg(F.collect_list(F.struct("id", "label", "left", "shingles")).alias("members"))
            .select("members").mapInArrow(_compare_blocks(similarity), "a long, b long"))
