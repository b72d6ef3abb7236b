"""Align the tokens of two tokenizers, however long the texts are.

Token borders that both tokenizers share cut a text into groups. A byte range of a text is
summed up by a fragment: its tokens of both kinds, and how many of them lie in each of its
parts. The first part reaches back over the range's start and the last one over its end, so
both are open; those between are closed groups. Joining two neighbours merges the open parts
that meet, and this is associative: ranges of a very long text are aligned in different
tasks and joined as a tree. A token belongs to the range that holds its last byte.

Neither tokenizer joins a space to a character before it, so texts can be cut in front of a space
that follows something else. Every distinct word between such cuts is encoded once per task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.llm.byte_pairs import joined_space, numbered, spread
from mailmetrics.llm.tokens import ends_word
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

#: Longer texts are aligned in ranges of so many bytes, and so many neighbours are joined at a time.
RANGE_BYTES, JOINED = 1 << 16, 8
#: Words aligned together, distinct words remembered, and tokens whose links share a list of pairs.
BATCH_WORDS, MOST_DISTINCT, BLOCK_TOKENS = 1 << 17, 300_000, 1 << 18
#: Groups with more links than this are counted by distinct pairs.
LARGE_GROUP = 4096

_FRAGMENT = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
_NAMES = ["a", "b", "a_sizes", "b_sizes"]
_words = re.compile(r"(?<=\S)(?= )").split


class Fragment(NamedTuple):
    """Tokens of a byte range, and how many of each kind lie in its parts."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


def join_fragments(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges: where they meet, their open parts are one."""
    def sizes(left, right):
        return np.concatenate([left[:-1], [left[-1] + right[0]], right[1:]])

    return Fragment(np.append(x.a, y.a), np.append(x.b, y.b), sizes(x.a_sizes, y.a_sizes), sizes(x.b_sizes, y.b_sizes))


class _Encoded(NamedTuple):
    """Tokens of a list of words with their sizes in bytes; word i has those from ``cuts[i]`` on."""

    ids: np.ndarray
    sizes: np.ndarray
    cuts: np.ndarray

    def with_more(self, more: _Encoded) -> _Encoded:
        return _Encoded(np.append(self.ids, more.ids), np.append(self.sizes, more.sizes), np.append(self.cuts, self.cuts[-1] + more.cuts[1:]))

    def of(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of words in a row, the byte where each ends, and the row that it is in."""
        at = spread(self.cuts, words)
        return self.ids[at], np.cumsum(self.sizes[at]), np.repeat(rows, np.diff(self.cuts)[words])


_NO_WORDS = _Encoded(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(1, np.int64))


class Tokenizers:
    """A byte-level tokenizer (a) and a sentence-piece model (b) that starts each text with a space."""

    def __init__(self, bytes_path: str, pieces_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks fill the cores already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(bytes_path)
        self.a.encode_special_tokens = True
        vocabulary = self.a.get_vocab()
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.a_sizes[i] = len(token)
        self.b = SentencePieceProcessor(model_file=pieces_path)
        self.pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.b_sizes = np.array([len(p) for p in self.pieces])
        self.space = self.b.piece_to_id("▁")

    def encode(self, words: list[str]) -> tuple[_Encoded, _Encoded, np.ndarray, np.ndarray]:
        """Tokens of words with a space before each, the words' bytes, and which of them the pieces spell differently."""
        data = [f" {w}".encode() for w in words]
        size = np.fromiter(map(len, data), np.int64, len(data))
        b = self._encoded([ids or [self.space] for ids in self.b.encode(words, num_threads=1)], self.b_sizes)
        wrong = np.add.reduceat(b.sizes, b.cuts[:-1]) != size
        if wrong.any() or b"".join(map(self.pieces.__getitem__, b.ids.tolist())) != b"".join(data):
            wrong = np.array([b"".join(map(self.pieces.__getitem__, b.ids[x:y].tolist())) != w for x, y, w in zip(b.cuts, b.cuts[1:], data)])
        return self._encode_bytes(words, size), b, size, wrong

    def _encode_bytes(self, words: list[str], size: np.ndarray) -> _Encoded:
        # Words that end in white space would join the next one's space; the others go through in one text.
        apart = np.fromiter((not w or w[-1].isspace() for w in words), bool, len(words))
        joined = [f" {w}" for w, alone in zip(words, apart) if not alone]
        together = [self.a.encode_batch_fast(["".join(joined[i:i + 50_000])], add_special_tokens=False)[0].ids for i in range(0, len(joined), 50_000)]
        together = self._encoded(together, self.a_sizes)
        single = [self.a.encode(f" {words[i]}", add_special_tokens=False).ids for i in np.flatnonzero(apart).tolist()]
        n = np.zeros(len(words), np.int64)
        n[~apart] = np.diff(np.searchsorted(np.cumsum(together.sizes), np.cumsum(size[~apart])) + 1, prepend=0)
        n[apart] = [len(x) for x in single]
        out = np.empty(n.sum(), np.int32)
        of_single = np.repeat(apart, n)
        out[~of_single], out[of_single] = together.ids, np.fromiter(chain.from_iterable(single), np.int32)
        return _Encoded(out, self.a_sizes[out], np.append(0, np.cumsum(n)))

    def _encoded(self, ids: list[list[int]], sizes: np.ndarray) -> _Encoded:
        cuts = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, cuts[-1])
        return _Encoded(flat, sizes[flat], cuts)


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ascending values of each array the other one has too."""
    at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    in_a = b[at] == a if len(b) else np.zeros(len(a), bool)
    in_b = np.zeros(len(b), bool)
    in_b[at[in_a]] = True
    return in_a, in_b


def _align(paths: tuple[str, str], ranges: bool):
    """Fragments of texts; those of ranges stay open at both ends, and wrongly spelt texts have no tokens."""
    def lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pa.array(values.astype(np.int32)))

    def fragments(batch: list[tuple], a: _Encoded, b: _Encoded, bytes_of: np.ndarray, wrong: np.ndarray) -> pa.RecordBatch:
        texts = [words for *_, words in batch]
        spoilt = np.array([wrong[words].any() for words in texts])
        texts = [words[:0] if bad else words for words, bad in zip(texts, spoilt)]
        words, rows, n = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(w) for w in texts]), len(texts)
        (a_ids, a_ends, a_rows), (b_ids, b_ends, b_rows) = a.of(words, rows), b.of(words, rows)
        if ranges:
            size = np.bincount(rows, bytes_of[words], n).astype(np.int64)
            low = np.cumsum(size) - size + [skip for _, _, skip, _, _ in batch]
            high = low + [take for _, _, _, take, _ in batch]
            a_in, b_in = ((ends > low[r]) & (ends <= high[r]) for ends, r in ((a_ends, a_rows), (b_ends, b_rows)))
            a_ids, a_ends, a_rows, b_ids, b_ends, b_rows = a_ids[a_in], a_ends[a_in], a_rows[a_in], b_ids[b_in], b_ends[b_in], b_rows[b_in]
        a_last, b_last = _shared(a_ends, b_ends)
        # A range has an open part more than it has shared borders.
        part_rows = np.sort(np.append(a_rows[a_last], np.arange(n))) if ranges else a_rows[a_last]
        sizes = [np.bincount(np.cumsum(last) - last + (r if ranges else 0), minlength=len(part_rows)) for last, r in ((a_last, a_rows), (b_last, b_rows))]
        columns = [lists(a_ids, a_rows, n), lists(b_ids, b_rows, n), lists(sizes[0], part_rows, n), lists(sizes[1], part_rows, n)]
        keys = [pa.array([row[0] for row in batch], pa.int64())]
        if ranges:
            keys += [pa.array([row[1] for row in batch], pa.int64()), pa.array(spoilt)]
        return pa.record_batch([*keys, *columns], ["id", "part", "spoilt", *_NAMES] if ranges else ["id", *_NAMES])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*paths)
        seen, rows, size = numbered(), [], 0  # words without the space before them
        nothing = (_NO_WORDS, _NO_WORDS, np.zeros(0, np.int64), np.zeros(0, bool))
        known = nothing

        def finished() -> pa.RecordBatch:
            nonlocal known
            words = list(islice(seen, len(known[2]), None))
            if words:
                a, b, *more = tokenizers.encode(words)
                known = (known[0].with_more(a), known[1].with_more(b), *map(np.append, known[2:], more))
            batch = fragments(rows, *known)
            if len(seen) > MOST_DISTINCT:
                seen.clear()
                known = nothing
            return batch

        for batch in batches:
            more = ([batch.column(c).to_pylist() for c in ("part", "skip", "take")] if ranges else [[None] * batch.num_rows] * 3)
            for key, part, skip, take, text in zip(batch.column("id").to_pylist(), *more, batch.column("text")):
                text = (text.as_py() or "")[1 if ranges else 0:]
                words = ([] if not (text or ranges) else [w[1:] for w in _words(f" {text}")] if text[:1].isspace() or joined_space(text) else text.split(" "))
                rows.append((key, part, skip, take, np.fromiter(map(seen.__getitem__, words), np.int32, len(words))))
                size += len(words)
                if size > BATCH_WORDS:
                    yield finished()
                    rows, size = [], 0
        if rows:
            yield finished()
    return align


def _cut(data: np.ndarray, at: int, back: bool) -> int:
    """The nearest place at or before (or after) a byte where a text may be cut."""
    width = 256
    while True:
        low, high = (max(0, at - width), at + 1) if back else (at, min(len(data), at + width))
        places = low + np.flatnonzero(data[low:high] == 0x20)
        places = places[ends_word(data, places) & (places > 0)]
        if len(places):
            return int(places[-1 if back else 0])
        if low == 0 and back or high == len(data) and not back:
            return 0 if back else len(data)
        width *= 4


def _ranges(range_bytes: int):
    """Byte ranges of long texts, each with the words that its borders cut through."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                data = np.frombuffer(b" " + text.as_py().encode(), np.uint8)
                key = int.from_bytes(os.urandom(8), "little", signed=True)
                for part, low in enumerate(range(0, len(data), range_bytes)):
                    high = min(low + range_bytes, len(data))
                    first, last = _cut(data, low, True), _cut(data, high, False)
                    yield pa.record_batch([pa.array([x]) for x in (key, part, data[first:last].tobytes().decode(), low - first, high - low)]
                                          + [pa.array([i], pa.int64())], ["id", "part", "text", "skip", "take", "doc"])
    return cut


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            found = batch.column("fragments")[i].values
            columns = [[x.values.to_numpy() for x in found.field(name)] for name in _NAMES]
            whole = reduce(join_fragments, map(Fragment, *columns))
            yield pa.record_batch([batch.column("id")[i:i + 1], batch.column("part")[i:i + 1], batch.column("spoilt")[i:i + 1],
                                   *(pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in whole)], ["id", "part", "spoilt", *_NAMES])


def _aligned(rows: DataFrame, paths: tuple[str, str], range_bytes: int, then, schema: str) -> DataFrame:
    """What ``then`` makes of the aligned texts of ``rows``; shorter ones reach it without leaving the task."""
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > range_bytes
    align = _align(paths, False)
    short = rows.where(~is_long).mapInArrow(lambda batches: then(align(batches)), schema)
    ranges = write_once(rows.where(is_long).mapInArrow(_ranges(range_bytes), "id long, part long, text string, skip long, take long, doc long"),
                        f"{new_run_dir(rows.sparkSession, 'alignment')}/ranges")
    most = ranges.agg(F.max("part")).first()[0]
    if most is None:
        return short
    fragments = ranges.repartition("id", "part").mapInArrow(_align(paths, True), f"id long, part long, spoilt boolean, {_FRAGMENT}")
    while most:
        together = F.sort_array(F.collect_list(F.struct("part", *_NAMES))).alias("fragments")
        fragments = (fragments.groupBy("id", F.floor(F.col("part") / JOINED).alias("up")).agg(together, F.max("spoilt").alias("spoilt"))
                     .select("id", F.col("up").alias("part"), "spoilt", "fragments").mapInArrow(_join, f"id long, part long, spoilt boolean, {_FRAGMENT}"))
        most //= JOINED
    # A whole text ends at a shared border, so its last part is empty.
    ended = [F.when(F.col("spoilt"), F.array().cast("array<int>")).otherwise(F.col(c) if c in "ab" else F.slice(c, 1, F.size(c) - 1)).alias(c) for c in _NAMES]
    long = ranges.where("part = 0").select("id", "doc").join(fragments, "id").select(F.col("doc").alias("id"), *ended)
    return short.union(long.mapInArrow(then, schema))


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))


def align_tokens(documents: DataFrame, bytes_path: str, pieces_path: str, range_bytes: int = RANGE_BYTES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of two tokenizers over each text with a space before it, in groups that end at the same bytes.

    ``bytes_path`` is a ``tokenizers`` file with a byte-level split (a), ``pieces_path`` a sentence-piece
    model that adds the space itself (b); every executor must be able to read them. Special
    tokens are plain text. Returns the id column, the token ids ``a`` and ``b``, and how many of each
    lie in each group, ``a_sizes`` and ``b_sizes``. All four are empty for NULL and empty texts and for
    those that the pieces do not spell exactly. Ids may be NULL or repeat. Other columns are not
    read. An empty table gives no rows.
    """
    rows = _texts(documents, id_column, text_column)
    return _aligned(rows, (bytes_path, pieces_path), range_bytes, lambda batches: batches, f"id long, {_FRAGMENT}").withColumnRenamed("id", id_column)


def _links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share a group (a in the upper 32 bits), their group, and how often each stands for a link."""
    a_from, b_from = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    large = a_sizes * b_sizes > LARGE_GROUP
    group = np.repeat(np.arange(len(a_sizes)), a_sizes)
    times = np.where(large, 0, b_sizes)[group]
    after = np.cumsum(times)
    at = np.repeat(b_from[group] - (after - times), times) + np.arange(after[-1] if len(after) else 0)
    pairs, groups = [np.repeat(a.astype(np.int64) << 32, times) | b[at]], [np.repeat(group, times)]
    weights = [np.ones(len(at), np.int64)]
    for g in np.flatnonzero(large).tolist():
        x, n = np.unique(a[a_from[g]:a_from[g] + a_sizes[g]], return_counts=True)
        y, m = np.unique(b[b_from[g]:b_from[g] + b_sizes[g]], return_counts=True)
        pairs.append(((x.astype(np.int64) << 32)[:, None] | y).ravel())
        groups.append(np.full(len(x) * len(y), g))
        weights.append(np.outer(n, m).ravel())
    return np.concatenate(pairs), np.concatenate(groups), np.concatenate(weights)


@cache
def _marked(bits: int) -> np.ndarray:
    """The text of each id with each mark behind it, in eight bytes."""
    return np.array([f"{i}{mark}" for i in range(1 << bits) for mark in ",|;"], "S8").view(np.uint64)


def _spell(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
    sizes = np.column_stack([a_sizes, b_sizes]).ravel()
    ends = np.cumsum(sizes)
    from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    ids = np.empty(len(from_b), np.int64)
    ids[~from_b], ids[from_b] = a, b
    ids *= 3
    ids[ends[::2] - 1] += 1
    ids[ends[1::2] - 1] += 2
    text = _marked(max(16, int(ids.max() // 3).bit_length()))[ids].view(np.uint8)
    return text[text != 0].tobytes()[:-1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of several texts with the distinct pairs of their links, in how many texts each occurs, and each text's pairs by place."""
    texts, tokens = [], 0

    def block() -> pa.RecordBatch:
        n_groups = np.array([len(x.a_sizes) for _, x in texts])
        joined = Fragment(*(np.concatenate(x).astype(np.int64) for x in zip(*(x for _, x in texts))))
        pair, group, weight = _links(*joined)
        pairs = np.unique(pair)
        place = np.searchsorted(pairs, pair)
        held = np.repeat(np.arange(len(texts)), n_groups)[group] * max(len(pairs), 1) + place
        if (weight == 1).all():
            held, weight = np.unique(held, return_counts=True)
        else:
            held, where = np.unique(held, return_inverse=True)
            weight = np.bincount(where, weight, len(held))
        text, place = np.divmod(held, max(len(pairs), 1))
        values = {
            "block": int.from_bytes(os.urandom(8), "little", signed=True), "ids": [i for i, _ in texts],
            "n_a": [len(x.a) for _, x in texts], "n_b": [len(x.b) for _, x in texts], "n_groups": n_groups,
            "digests": [hashlib.sha256(_spell(*x)).hexdigest() if len(x.a) else "" for _, x in texts],
            "pairs": pairs, "texts": np.bincount(place, minlength=len(pairs)), "sizes": np.bincount(text, minlength=len(texts)),
            "places": place.astype(np.int32).tobytes(), "weights": weight.astype(np.int32 if weight.max(initial=0) < 1 << 31 else np.int64).tobytes()}
        kinds = dict(zip(_BLOCK_NAMES, (pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary())))
        return pa.record_batch([pa.array([values[k]], kinds[k]) for k in _BLOCK_NAMES], _BLOCK_NAMES)

    for batch in batches:
        for i, *parts in zip(batch.column("id").to_pylist(), *(batch.column(c) for c in _NAMES)):
            text = Fragment(*(x.values.to_numpy() for x in parts))
            if texts and tokens + len(text.a) > BLOCK_TOKENS:
                yield block()
                texts, tokens = [], 0
            texts.append((i, text))
            tokens += len(text.a)
    if texts:
        yield block()


_BLOCK = ("block long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>, "
          "pairs array<long>, texts array<long>, sizes array<long>, places binary, weights binary")
_BLOCK_NAMES = [x.split()[0] for x in _BLOCK.split(", ")]


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, n_a, n_b, n_groups, digests, sizes = (batch.column(c)[i].values for c in ("ids", "n_a", "n_b", "n_groups", "digests", "sizes"))
            place = np.frombuffer(batch.column("places")[i].as_buffer(), np.int32)
            weights = batch.column("weights")[i].as_buffer()
            weight = np.frombuffer(weights, f"i{max(4, weights.size // max(1, len(place)))}").astype(np.int64)
            counts = np.zeros(int(place.max()) + 1 if len(place) else 0, np.int64)
            if len(place):
                found = batch.column("counts")[i].values
                counts[found.field("at").to_numpy()] = found.field("count").to_numpy()
            count, text = counts[place], np.repeat(np.arange(len(ids)), sizes.to_numpy())

            def total(values: np.ndarray) -> pa.Array:
                after = np.append(0, np.cumsum(values))
                ends = np.searchsorted(text, np.arange(len(ids) + 1))
                return pa.array(np.diff(after[ends]), pa.int64())

            # The lowest bit of a count says that no other partner of its token has more.
            yield pa.record_batch([ids, n_a, n_b, n_groups, total(weight), total(weight * (count & 1)), total(weight * (count >> 1)), digests],
                                  ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "digest"])


def link_statistics(documents: DataFrame, bytes_path: str, pieces_path: str, range_bytes: int = RANGE_BYTES,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How usual the links between two tokenizers' tokens are in each text.

    Texts are aligned as in :func:`align_tokens`, and tokens of a group are all linked with each other. A pair
    of ids counts in how many texts of the corpus it is linked. Returns the id column, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their a token, ties included), ``count_sum`` (over all
    links) and ``digest`` (SHA-256 of the groups as ``a1,a2|b1;a3|b2``, empty without tokens). Texts without tokens have
    zeros. No rows give no rows.
    """
    blocks = write_once(_aligned(_texts(documents, id_column, text_column), (bytes_path, pieces_path), range_bytes, _blocks, _BLOCK),
                        f"{new_run_dir(documents.sparkSession, 'alignment')}/blocks")
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("at", "held")).select("block", "at", F.col("held.pairs").alias("pair"), "held.texts")
    counts = held.groupBy("pair").agg(F.sum("texts").alias("n"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    counts = (counts.withColumn("a", F.shiftright("pair", 32)).join(most, "a")
              .select("pair", (2 * F.col("n") + (F.col("n") == F.col("most")).cast("long")).alias("count")))
    found = held.select("block", "at", "pair").join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("at", "count")).alias("counts"))
    return (blocks.drop("pairs", "texts").join(found, "block", "left")
            .mapInArrow(_sum_up, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, digest string")
            .withColumnRenamed("id", id_column))
