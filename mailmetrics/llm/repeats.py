"""Remove repeated passages by refining buckets of suffixes through the buckets of later offsets.

A byte goes when some string of ``SPAN`` bytes that covers it starts anywhere else too.
Suffixes that start with the same eight bytes share a first bucket. A bucket is refined by
the buckets that its members' later offsets are in, which tells strings of twice the length
apart, and the refined buckets serve the next step in the same way. A bucket's id is a
fingerprint of the ids it was refined from, so it means the same in every task and only the
last word, how many members a bucket has, needs a shuffle. Shuffling a row for each byte
would still be far too much, so most suffixes are decided in groups:

1. Each string is represented by the half-length gram in it whose bucket id is smallest.
   Equal strings choose the same gram, and neighbouring strings mostly share theirs, so
   about one start in fifty is an anchor. Anchors with the same gram share a bucket.
2. That bucket is refined by the buckets of the first and the last string an anchor stands
   for. Two that agree there settle all their starts at once. That decides nearly everything
   inside long repeats and, as lone buckets, nearly all unique text.
3. What is left lies at the edges of repeats. There each start goes into the bucket of its
   own string, and the same step decides those.

Equal members of a bucket are combined before they are shuffled, and of very many unequal
ones a single row tells the others that they exist. So no task gathers the copies of a
popular passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailmetrics.llm.words import mix, slices
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

SPAN = 200
#: Unequal members of a bucket in one batch, beyond which they are refined at once.
CROWD = 64

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MEMBERS = "bucket long, outer long, id long, mark int, low int, high int, weight int, members int, covered boolean, open boolean"
_NAMES = [x.split()[0] for x in _MEMBERS.split(", ")]


def first_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket ids of the grams of up to eight bytes at every offset; different grams never share one."""
    padded = np.append(data, np.zeros(8, np.uint8))
    grams = np.ndarray(max(len(data) - length + 1, 0), "<u8", padded, strides=(1,))
    return mix(grams & np.uint64((1 << 8 * length) - 1))


def refine(ids: np.ndarray, length: int, reach: int) -> np.ndarray:
    """Bucket ids of the strings of ``reach`` bytes at every offset, from those of ``length`` bytes.

    Each step splits a bucket by the buckets its members' later offsets are in, as the step
    before left them.
    """
    while length < reach:
        later = min(length, reach - length)
        ids = mix(ids[:-later] * _FACTOR + ids[later:])
        length += later
    return ids


def anchors(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Bucket, refined bucket, row, first and last start (in the slice) of each anchor."""
    gram = (span + 1) // 2
    shortest = min(8, gram)
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    if len(data) < span:
        return none
    bucket = refine(first_buckets(data, shortest), shortest, gram)
    n = len(bucket)
    place = np.arange(n, dtype=np.uint64)
    low_bits = np.uint64((1 << int(n).bit_length()) - 1)
    lowest = (bucket & ~low_bits) | place
    width, size = span - gram + 1, 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < width:
        lowest = np.minimum(lowest[:size - width], lowest[width - size:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(lowest)]
    start = np.flatnonzero(np.arange(len(lowest)) + span <= offsets[row + 1])
    if not len(start):
        return none
    chosen, row = (lowest[start] & low_bits).astype(np.int64), row[start]
    first = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])))
    last = np.append(first[1:], len(start)) - 1
    chosen, low, high = chosen[first], start[first], start[last]
    whole = refine(bucket, gram, span)
    # The two strings overlap, so they and their distance fix all text in between.
    distances = ((high - low) * span + chosen - low).astype(np.uint64)
    outer = mix(mix(whole[low] * _FACTOR + whole[high]) + distances)
    return bucket[chosen], outer, row[first], low, high


def _combine(bucket: np.ndarray, outer: np.ndarray, ids: np.ndarray, marks: np.ndarray,
             low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Settle what one batch can, and leave one row each of what others must know.

    Equal members cover their starts whatever else there is. ``weight`` is how often a row's
    text occurs (2: at least twice), ``members`` how many rows of its bucket it speaks for.
    """
    n = len(bucket)
    _, first, kind, times = np.unique(outer, return_index=True, return_inverse=True, return_counts=True)
    _, home = np.unique(bucket, return_inverse=True)
    covered = times[kind] > 1
    alone = np.bincount(home, ~covered, minlength=1)
    crowded = ~covered & (alone[home] > CROWD)
    speaks = np.zeros(n, bool)
    speaks[first] = True
    _, leader = np.unique(np.where(crowded, home, -1), return_index=True)
    speaks[crowded] = False
    speaks[leader[crowded[leader]]] = True
    # Settled rows move to a bucket of their own and are spread over all tasks.
    own = mix(outer + ids.astype(np.uint64) * _FACTOR + low.astype(np.uint64))
    values = [np.where(speaks, bucket, own).view(np.int64), outer.view(np.int64), ids, marks, low.astype(np.int32), high.astype(np.int32),
              np.where(speaks, np.where(covered, 2, 1), 0).astype(np.int32),
              np.where(speaks, np.where(crowded, 2, 1), 0).astype(np.int32), covered, crowded]
    return pa.record_batch([pa.array(v) for v in values], _NAMES)


def _anchor_rows(span: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, found = batch.column("id").to_numpy(), batch.column("mark").to_numpy(), []
            for first, data, offsets in slices(batch.column("text")):
                bucket, outer, row, low, high = anchors(data, offsets, span)
                found.append((bucket, outer, ids[first + row], marks[first + row], low - offsets[row], high - offsets[row]))
            if found:
                yield _combine(*map(np.concatenate, zip(*found)))
    return rows


def _start_rows(span: int):
    """A row for every undecided start, in the bucket of its own string."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = min(8, span)
        for batch in batches:
            ids, marks, ranges = batch.column("id").to_numpy(), batch.column("mark").to_numpy(), batch.column("ranges")
            cuts = ranges.offsets.to_numpy()
            lows, highs = (ranges.values.field(k).to_numpy().astype(np.int64) for k in ("low", "high"))
            found, size = [], 0
            for first, data, offsets in slices(batch.column("text")):
                cut = cuts[first:first + len(offsets)]
                base = np.repeat(offsets[:-1], np.diff(cut))
                start = _starts(lows[cut[0]:cut[-1]] + base, highs[cut[0]:cut[-1]] + base)
                row = np.searchsorted(offsets, start, "right") - 1
                bucket = refine(first_buckets(data, length), length, span)[start]
                found.append((bucket, ids[first + row], marks[first + row], start - offsets[row]))
                size += len(start)
                if size > 500_000:
                    yield _own_buckets(found)
                    found, size = [], 0
            if found:
                yield _own_buckets(found)
    return rows


def _own_buckets(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    bucket, ids, marks, start = map(np.concatenate, zip(*found))
    return _combine(bucket, bucket, ids, marks, start, start)


def _starts(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Every start of some ranges, once."""
    sizes = high - low + 1
    return np.unique(np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum()))


def _share(rows: DataFrame) -> DataFrame:
    """Tell each row whether its text occurs again, and which rows of its bucket to refine."""
    rows = rows.repartition("bucket")
    same, bucket = Window.partitionBy("bucket", "outer"), Window.partitionBy("bucket")
    asks = F.col("weight") > 0
    rows = rows.withColumns({"times": F.sum("weight").over(same),
                             "place": F.row_number().over(same.orderBy("id", "mark", "low"))})
    rows = rows.withColumns({"together": F.sum("members").over(bucket), "fewest": F.min("times").over(bucket),
                             "crowded": F.max("open").over(bucket)})
    again = asks & (F.col("times") > 1)
    # One of each group of equal members stands witness for those that have none, also for a crowd's.
    refine = asks & ((F.col("fewest") == 1) | F.col("crowded")) & (F.col("together") > 1) & ((F.col("times") == 1) | (F.col("place") == 1))
    return rows.select("id", "mark", "low", "high", (F.col("covered") | again).alias("covered"), (F.col("open") | refine).alias("open"))


def _cut(span: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data, removed = np.frombuffer(text.as_buffer(), np.uint8), []
                if ranges.is_valid:
                    low, high = (ranges.values.field(k).to_numpy().astype(np.int64) for k in ("low", "high"))
                    order = np.argsort(low)
                    low, reach = low[order], np.maximum.accumulate(high[order] + span)
                    new = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
                    removed = list(zip(low[new].tolist(), np.append(reach[new[1:] - 1], reach[-1]).tolist()))
                keep = np.ones(len(data), bool)
                for a, b in removed:
                    keep[a:b] = False
                kept = data[keep].tobytes()
                out.append((len(data), [{"start": a, "end": b} for a, b in removed], kept))
            spans = pa.array([x[1] for x in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([batch.column("id"), pa.array([x[0] for x in out], pa.int64()), spans, pa.array([x[2] for x in out], pa.binary()),
                                   pa.array([hashlib.sha256(x[2]).hexdigest() for x in out])], ["id", "n_bytes", "removed", "kept", "kept_sha256"])
    return cut


def remove_repeats(documents: DataFrame, span: int = SPAN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every passage of ``span`` or more bytes that occurs elsewhere, in any document or the same.

    All copies go, the first included; strings are judged on the input. Returns per row the
    id, ``n_bytes`` (UTF-8), ``removed`` (``start`` and ``end`` byte of each maximal run),
    ``kept`` (the other bytes, joined; a cut may fall inside a character) and their
    ``kept_sha256``. A NULL text counts as empty, and a text shorter than ``span`` stays whole.
    Rows may share an id or have none; each is judged as a document, so equal rows repeat each other. Other columns are not read. An empty
    table gives no rows.
    """
    # An id that cannot be NULL keeps both joins below on the same rows, so they share one shuffle of the texts.
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-1 << 63)).alias("id")
    # Tells the texts of rows with the same id apart.
    mark = F.hash(F.coalesce(F.col(text_column), F.lit(""))).alias("mark")
    texts = documents.select(key, mark, F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    ranges = write_once(_share(
        documents.select(key, mark, F.col(text_column).alias("text")).mapInArrow(_anchor_rows(span), _MEMBERS))
        .where("covered or open"), f"{new_run_dir(documents.sparkSession, 'repeats')}/ranges")

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id", "mark").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    row, place = ["id", "mark"], ["id", "mark", "low", "high"]
    starts = texts.join(grouped(ranges.where("open")), row).select(*row, "text", "ranges").mapInArrow(_start_rows(span), _MEMBERS)
    covered = ranges.where("covered").select(*place).union(_share(starts).where("covered").select(*place))
    return (texts.join(grouped(covered), row, "left").select("id", "text", "ranges")
            .mapInArrow(_cut(span), "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary, kept_sha256 string")
            .select(F.when(F.col("id") > (-1 << 63), F.col("id")).alias(id_column), "n_bytes", "removed", "kept", "kept_sha256"))
