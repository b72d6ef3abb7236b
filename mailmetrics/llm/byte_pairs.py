"""Byte-level BPE for whole text columns, by replaying the merges over a vocabulary.

The distinct words of all texts of a task form one vocabulary, so a merge is applied to all
texts at a time. An index from pairs to the places where they stand gives each merge its
places; only the pairs beside them change, and these are entered in the index anew. Merges
run in the order of their ranks.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split; no merge crosses a split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks of texts, all or distinct, after which a vocabulary is encoded and the next one begins.
MOST_WORDS, MOST_DISTINCT = 4_000_000, 250_000
#: Ids or bytes in one batch of results; a longer text has a batch of its own.
BATCH = 1 << 21

_NONE = np.int32(2 ** 31 - 1)
#: A space before white space or the end of a text may belong to what stands before it; every other one starts a word.
joined_space = re.compile(r" (?=\s|\Z)").search


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """The ranks of a vocabulary, and the token that each pair of tokens makes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(left), _NONE)
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.made[at], _NONE)

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: the lowest pair is merged first, the leftmost of equals."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NONE), i) for i in range(len(parts) - 1))
            if rank == _NONE:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]


def replay(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and where each word's ids start (with the end of the last)."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    n = int(sizes.sum())
    token = np.append(merges.bytes[np.frombuffer(b"".join(words), np.uint8)], 0).astype(np.int32)
    # Place n stands for "no neighbour".
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    after[ends[sizes > 0] - 1] = n
    before[starts[sizes > 0]] = n
    alive = np.ones(n + 1, bool)
    alive[n] = False
    pair = np.full(n + 1, _NONE)
    inner = np.flatnonzero(after[:n] < n)
    pair[inner] = merges.pair_ranks(token[inner], token[inner + 1])

    inner = inner[pair[inner] != _NONE]
    inner = inner[np.argsort(pair[inner], kind="stable")].astype(np.int32)
    ranks, first = np.unique(pair[inner], return_index=True)
    at_first = dict(zip(ranks.tolist(), np.split(inner, first[1:])))
    places: dict[int, list[int]] = {rank: [] for rank in at_first}
    queue = ranks.tolist()
    again = []
    while queue:
        rank = heapq.heappop(queue)
        at = np.append(at_first.pop(rank, inner[:0]), np.array(places.pop(rank), np.int32))
        at = at[pair[at] == rank]
        if len(at) > 1:
            at.sort()
            at = at[np.append(True, at[1:] != at[:-1])]
            touching = after[at[:-1]] == at[1:]
            if touching.any():  # of overlapping pairs, every other one from the left
                place = np.arange(len(at))
                head = np.maximum.accumulate(np.where(np.append(False, touching), 0, place))
                at = at[(place - head) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        beyond = after[gone]
        follows = np.flatnonzero(beyond[:-1] == at[1:])
        if len(follows):  # for a moment, the new token stands beside one that is about to be merged too
            early = merges.pair_ranks(np.full(len(follows), rank), token[beyond[follows]]) < rank
            if early.any():
                again.append(at[follows[early]])
        token[at], after[at], before[beyond] = rank, beyond, at
        alive[gone], pair[gone] = False, _NONE
        changed = np.concatenate([at, before[at]])
        changed = changed[changed < n]
        following = after[changed]
        made = np.where(following < n, merges.pair_ranks(token[changed], token[following]), _NONE)
        pair[changed] = made
        found = made != _NONE
        if found.any():
            made, changed = made[found], changed[found]
            early = made < rank
            if early.any():
                again.append(changed[early])
            for new, place in zip(made.tolist(), changed.tolist()):
                if new not in places:
                    heapq.heappush(queue, new)
                    places[new] = []
                places[new].append(place)
    ids = token[:n][alive[:n]]
    cuts = np.append(0, np.cumsum(alive[:n]))[np.append(starts, n)]
    if again:
        # A pair that ranks before the merge that made it may come out of order: these words are encoded singly.
        parts = np.split(ids, cuts[1:-1])
        for k in np.unique(np.searchsorted(ends, np.concatenate(again), "right")).tolist():
            parts[k] = np.array(merges.encode_word(words[k]), np.int32)
        ids, cuts = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
    return ids, cuts


def numbered() -> defaultdict:
    """A dictionary that gives each new key the next number."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def spread(cuts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """All places from ``cuts[i]`` up to ``cuts[i + 1]``, for each i in ``at``."""
    n = np.diff(cuts)[at]
    after = np.cumsum(n)
    return np.repeat(cuts[at] - (after - n), n) + np.arange(after[-1] if len(n) else 0)


def encode_vocabulary(words: list[str], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`replay`, but a word that is a token itself has that one id."""
    data = [w.encode() for w in words]
    whole = np.array([merges.ranks.get(w, -1) for w in data], np.int32)
    rest = np.flatnonzero(whole < 0)
    ids, cuts = replay([data[i] for i in rest.tolist()], merges) if len(rest) else (np.zeros(0, np.int32), np.zeros(1, np.int64))
    sizes = np.ones(len(words), np.int64)
    sizes[rest] = np.diff(cuts)
    after = np.append(0, np.cumsum(sizes))
    out = np.empty(after[-1], np.int32)
    single = np.flatnonzero(whole >= 0)
    out[after[single]] = whole[single]
    of_rest = np.ones(len(out), bool)
    of_rest[after[single]] = False
    out[of_rest] = ids
    return out, after


def _encode(path: str, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        merges, split = Merges(read_ranks(path)), regex.compile(pattern).findall
        # Chunks of texts; those in a tuple have no space before them, the others do.
        seen = numbered()
        keys, texts, size = [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            words, parts, ends = numbered(), [], [0]
            for chunk in seen:
                parts += map(words.__getitem__, split(chunk[0] if isinstance(chunk, tuple) else f" {chunk}"))
                ends.append(len(parts))
            ids, cuts = encode_vocabulary(list(words), merges)
            # From words to the chunks that they make up.
            parts = np.array(parts, np.int64)
            ids, cuts = ids[spread(cuts, parts)], np.append(0, np.cumsum(np.diff(cuts)[parts]))[ends]
            lengths = np.diff(cuts)
            sums = [int(lengths[chunks].sum()) for chunks in texts]
            first = 0
            while first < len(texts):
                last, total = first + 1, sums[first]
                while last < len(texts) and total + sums[last] <= BATCH:
                    total += sums[last]
                    last += 1
                offsets = np.append(0, np.cumsum(sums[first:last])).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[spread(cuts, np.concatenate(texts[first:last]))]))
                yield pa.record_batch([pa.array(keys[first:last], pa.int64()), tokens], ["id", "tokens"])
                first = last

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                if joined_space(text):
                    chunks = [(word,) for word in split(text)]
                else:
                    chunks = text.split(" ")
                    chunks[0] = (chunks[0],)
                keys.append(key)
                texts.append(np.fromiter(map(seen.__getitem__, chunks), np.int32, len(chunks)))
                size += len(chunks)
                if size > MOST_WORDS or len(seen) > MOST_DISTINCT:
                    yield from finished()
                    seen.clear()
                    keys, texts, size = [], [], 0
        if keys:
            yield from finished()
    return encode


def _decode(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(path)
        tokens = np.full(max(ranks.values()) + 1, b"", object)
        tokens[list(ranks.values())] = list(ranks)
        for batch in batches:
            data = [b"".join(tokens[ids.values.to_numpy()].tolist()) if ids.is_valid else None for ids in batch.column("tokens")]
            yield pa.record_batch([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])
    return decode


def encode_texts(documents: DataFrame, ranks: str, pattern: str = PATTERN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``tokens``, an array of integers.

    ``ranks`` is a file that every executor can read, with a base64 token and its rank on each
    line; ``pattern`` splits texts. Special tokens are plain text. NULL and empty texts have no
    tokens. Rows are encoded one by one, so ids may be NULL or repeat. Other columns are not
    read. An empty table gives no rows.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encode(ranks, pattern), "id long, tokens array<int>").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, ranks: str, id_column: str = "doc_id") -> DataFrame:
    """The bytes that token ids stand for: ``encoded``'s id and ``tokens`` with ``data`` beside them.

    NULL tokens give NULL, and no tokens give no bytes.
    """
    rows = encoded.select(F.col(id_column).cast("long").alias("id"), "tokens")
    return rows.mapInArrow(_decode(ranks), "id long, tokens array<int>, data binary").withColumnRenamed("id", id_column)
