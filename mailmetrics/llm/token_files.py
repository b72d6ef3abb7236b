"""Token-id files compressed with a static range asymmetric numeral system (rANS).

A corpus is a folder of two Parquet tables:

* ``frequencies``: one row with the shared table, ``symbols`` and their ``frequencies``
  (32-bit little-endian integers; the frequencies add up to ``2 ** bits``),
* ``blocks``: whole documents in id order, about ``BLOCK_TOKENS`` ids a row, with document
  ids and lengths, the place of the block's first id in the corpus, the coded ``words``,
  ``checkpoints`` and a CRC-32 of the ids.

A block is coded on its own, by ``LANES`` interleaved coders that share one stream of
words: lane i has every id whose place leaves i. A checkpoint holds all lanes' states and
the place in the stream, so readers can take blocks in parallel and start inside one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailmetrics.llm.tokens import encode_column, forget_pieces
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

LANES = 1024
BLOCK_TOKENS = 1 << 19
#: Steps (ids a lane) between checkpoints.
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Frequencies(NamedTuple):
    symbols: np.ndarray
    counts: np.ndarray
    bits: int


def shared_frequencies(symbols: np.ndarray, counts: np.ndarray) -> Frequencies:
    """Scale counts to a power of two, with at least 1 for every symbol that occurs."""
    order = np.argsort(symbols)
    symbols, counts = symbols[order].astype(np.uint32), counts[order].astype(np.float64)
    bits = max(20, int(len(symbols)).bit_length() + 3)
    if not len(symbols):
        return Frequencies(symbols, np.zeros(0, np.uint32), bits)
    room = (1 << bits) - len(symbols)
    scaled = 1 + np.floor(counts / counts.sum() * room).astype(np.int64)
    scaled[counts.argmax()] += (1 << bits) - scaled.sum()
    return Frequencies(symbols, scaled.astype(np.uint32), bits)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coded words, and the lanes' states and stream places at each checkpoint."""
    code = np.searchsorted(table.symbols, ids)
    after = np.cumsum(table.counts, dtype=np.uint64)
    frequency = table.counts.astype(np.uint64)[code]
    start = after[code] - frequency
    bits = np.uint64(table.bits)
    lanes = min(LANES, max(1, len(ids)))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, _LOW)
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        f, c = frequency[step * lanes:(step + 1) * lanes], start[step * lanes:(step + 1) * lanes]
        x = state[:len(f)]
        full = x >= (f << (np.uint64(63) - bits))
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        state[:len(f)] = (whole << bits) + (x - whole * f) + c
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    words.reverse()
    places = np.cumsum([0, *map(len, words)])[:steps:CHECKPOINT_STEPS]
    return (np.concatenate(words) if words else np.zeros(0, np.uint32),
            np.concatenate(states[::-1]) if states else np.zeros(0, np.uint64), places.astype(np.int64))


def decode_block(words: np.ndarray, states: np.ndarray, places: np.ndarray, n_tokens: int, table: Frequencies,
                 slots: np.ndarray | None = None, checkpoint: int = 0, steps: int | None = None) -> np.ndarray:
    """Ids of a block from a checkpoint on, to its end or for a number of steps."""
    if not n_tokens:
        return np.zeros(0, np.uint32)
    slots = symbol_slots(table) if slots is None else slots
    after = np.cumsum(table.counts, dtype=np.uint64)
    frequency = table.counts.astype(np.uint64)
    start = after - frequency
    bits, low_bits = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    lanes = min(LANES, n_tokens)
    state = states[checkpoint * lanes:(checkpoint + 1) * lanes].copy()
    at, first = int(places[checkpoint]), checkpoint * CHECKPOINT_STEPS
    last = -(-n_tokens // lanes) if steps is None else min(first + steps, -(-n_tokens // lanes))
    out = np.empty((last - first) * lanes, np.int32)
    for step in range(first, last):
        x = state[:n_tokens - step * lanes]
        slot = x & low_bits
        code = slots[slot.astype(np.int64)]
        out[(step - first) * lanes:(step - first) * lanes + len(x)] = code
        x = frequency[code] * (x >> bits) + slot - start[code]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[at:at + len(short)]
        at += len(short)
        state[:len(x)] = x
    return table.symbols[out[:n_tokens - first * lanes]]


def symbol_slots(table: Frequencies) -> np.ndarray:
    """The symbol index for each of the ``2 ** bits`` slots."""
    return np.repeat(np.arange(len(table.symbols), dtype=np.int32), table.counts)


def _token_blocks(tokenizer: str, end_id: int):
    """Ids of whole documents in order, cut into blocks that know their place in the task."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, size, ids, documents, lengths = TaskContext.get().partitionId(), 0, 0, [], [], []
        end = np.array([end_id], np.uint32)

        def block():
            return pa.record_batch([pa.array([part]), pa.array([at], pa.int64()), pa.array([documents], pa.list_(pa.int64())),
                                    pa.array([lengths], pa.list_(pa.int32())), pa.array([np.concatenate(ids).tobytes()], pa.binary())],
                                   ["part", "at", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for i, found in zip(batch.column("id").to_pylist(), encode_column(batch.column("text"), tokenizer)):
                ids += [found, end]
                documents.append(i)
                lengths.append(len(found) + 1)
                size += len(found) + 1
                if size >= BLOCK_TOKENS:
                    yield block()
                    at, size, ids, documents, lengths = at + size, 0, [], [], []
        if documents:
            yield block()
    return blocks


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), np.uint32), minlength=len(total))
            found[:len(total)] += total
            total = found
    symbols = np.flatnonzero(total)
    yield pa.record_batch([pa.array(symbols), pa.array(total[symbols])], ["symbol", "n"])


def _encode(table: Frequencies):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), np.uint32)
                words, states, places = encode_block(ids, table)
                yield pa.record_batch([
                    row.column("start"), row.column("doc_ids"), row.column("lengths"), pa.array([words.tobytes()]),
                    pa.array([states.tobytes()]), pa.array([places.tolist()], pa.list_(pa.int64())), pa.array([zlib.crc32(ids)], pa.int64())],
                    ["start", "doc_ids", "lengths", "words", "states", "places", "crc32"])
    return encode


def _decode(table: Frequencies):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        slots = symbol_slots(table)
        for batch in batches:
            for row in range(batch.num_rows):
                start, documents, lengths, words, states, places, crc = (batch.column(c)[row] for c in (
                    "start", "doc_ids", "lengths", "words", "states", "places", "crc32"))
                lengths = lengths.values.to_numpy().astype(np.int64)
                ids = decode_block(np.frombuffer(words.as_buffer(), np.uint32), np.frombuffer(states.as_buffer(), np.uint64),
                                   places.values.to_numpy(), int(lengths.sum()), table, slots)
                if zlib.crc32(ids) != crc.as_py():
                    raise ValueError(f"the block that starts at token {start.as_py()} is damaged")
                after = np.cumsum(lengths)
                cuts = np.append(0, after * 4).astype(np.int32)
                yield pa.record_batch([
                    documents.values, pa.array(start.as_py() + after - lengths), pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])
    return decode


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts and write their ids to a new folder in ascending document order.

    ``tokenizer`` is a ``tokenizers`` file with a byte-level split that every executor can
    read; ``end_id`` follows each document. NULL and empty texts hold only that id.
    Repeated ids keep all their rows, side by side in an order of their own. A document is
    never split over blocks. Other columns are not read. An empty table gives an empty corpus.
    """
    spark = documents.sparkSession
    blocks = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
              .repartitionByRange("id").sortWithinPartitions("id")
              .mapInArrow(_token_blocks(tokenizer, end_id), "part long, at long, doc_ids array<long>, lengths array<int>, ids binary"))
    blocks = write_once(blocks, f"{new_run_dir(spark, 'tokens')}/plain")
    counts = (blocks.select("ids").mapInArrow(_count, "symbol long, n long")
              .groupBy("symbol").agg(F.sum("n").alias("n")).toPandas())
    table = shared_frequencies(counts["symbol"].to_numpy(), counts["n"].to_numpy())
    spark.createDataFrame([(bytearray(table.symbols.tobytes()), bytearray(table.counts.tobytes()), table.bits)],
                          "symbols binary, frequencies binary, bits int").coalesce(1).write.parquet(f"{path}/frequencies")

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    (blocks.join(F.broadcast(parts), "part")  # a row for each task of the sort
     .select((F.col("before") + F.col("at")).alias("start"), "doc_ids", "lengths", "ids")
     .mapInArrow(_encode(table), "start long, doc_ids array<long>, lengths array<int>, words binary, "
                                 "states binary, places array<long>, crc32 long")
     .write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token corpus: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are unsigned 32-bit little-endian integers. A block whose checksum differs
    raises an error.
    """
    row = spark.read.parquet(f"{path}/frequencies").first()
    table = Frequencies(np.frombuffer(row.symbols, np.uint32), np.frombuffer(row.frequencies, np.uint32), row.bits)
    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        _decode(table), "doc_id long, start long, n_tokens long, ids binary")


def _decode_range(table: Frequencies, first: int, end: int):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        slots = symbol_slots(table)
        for batch in batches:
            for row in range(batch.num_rows):
                start, size, words, states, places = (batch.column(c)[row] for c in ("start", "size", "words", "states", "places"))
                start, size = start.as_py(), size.as_py()
                low, high = max(first - start, 0), min(end - start, size)
                lanes = min(LANES, size)
                checkpoint = low // lanes // CHECKPOINT_STEPS
                skipped = checkpoint * CHECKPOINT_STEPS * lanes
                ids = decode_block(np.frombuffer(words.as_buffer(), np.uint32), np.frombuffer(states.as_buffer(), np.uint64),
                                   places.values.to_numpy(), size, table, slots, checkpoint, -(-(high - skipped) // lanes))
                yield pa.record_batch([pa.array([start + low]), pa.array([ids[low - skipped:high - skipped].tobytes()])], ["start", "ids"])
    return decode


def read_token_range(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """Ids of a token corpus from place ``first`` up to, not including, ``end``.

    Returns a row for each block that the range meets: ``start``, the place of its first id
    returned, and ``ids`` as in :func:`read_tokens`. Decoding starts at the last checkpoint
    before the range and stops at its end, so the checksum, which is of whole blocks, is not
    compared. Places outside the corpus hold nothing.
    """
    row = spark.read.parquet(f"{path}/frequencies").first()
    table = Frequencies(np.frombuffer(row.symbols, np.uint32), np.frombuffer(row.frequencies, np.uint32), row.bits)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    first = max(first, 0)
    blocks = (spark.read.parquet(f"{path}/blocks").where((F.col("start") < end) & (first < end))
              .select("start", size.alias("size"), "words", "states", "places").where(F.col("start") + F.col("size") > first))
    return blocks.mapInArrow(_decode_range(table, first, end), "start long, ids binary")
