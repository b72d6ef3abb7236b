"""Token ids of whole text columns, with words encoded once and remembered.

The tokenizers used here never join a character to white space that follows it, so a text
can be cut in front of a blank without changing its ids. Pieces are found and looked up by
hash over the bytes; only pieces not seen lately go through the tokenizers library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mailmetrics.llm.words import prefix_hashes, slices, span_hashes

#: Remembered pieces; beyond that the memory starts anew, with all pieces of the slice at hand.
MOST_PIECES = 1_200_000

_BLANK = np.isin(np.arange(256), [0x20, 0x0A])
_PRINTABLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
#: First bytes of two-byte characters, none of which is white space.
_LETTER_START = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)


class PieceTokenizer:
    """A byte-level tokenizer from a ``tokenizers`` file, applied to slices of text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces; those framed by blanks and letters go through in one text."""
        joined = _BLANK[data[starts]] & ends_word(data, ends)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        keys, starts, ends = keys[order], starts[order], ends[order]
        n = int(joined.sum())
        found, sizes = [], []
        if n:
            pieces = [data[a:b].tobytes() for a, b in zip(starts[:n].tolist(), ends[:n].tolist())]
            ids = self._ids([b"".join(pieces)])[0]
            cuts = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(ends[:n] - starts[:n])) + 1
            found.append(ids)
            sizes.append(np.diff(cuts, prepend=0))
        if n < len(keys):
            rest = self._ids([data[a:b].tobytes() for a, b in zip(starts[n:].tolist(), ends[n:].tolist())])
            found += rest
            sizes.append(np.array([len(x) for x in rest], np.int64))
        ids, sizes = np.concatenate(found), np.concatenate(sizes)
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.pool[self.used:self.used + len(ids)] = ids
        places = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.places = np.insert(self.places, at, places[order])
        self.sizes = np.insert(self.sizes, at, sizes[order])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a slice's rows, and where each row's ids start and end."""
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        at = np.flatnonzero(_BLANK[data])
        first[at[ends_word(data, at) & (at > 0)]] = True
        first[-1] = False
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        order = np.argsort(hashes)
        ordered = hashes[order]
        head = np.append(True, ordered[1:] != ordered[:-1])
        keys, example = ordered[head], order[head]
        piece = np.empty(len(hashes), np.int64)
        piece[order] = np.cumsum(head) - 1
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            if len(self.keys) + int(new.sum()) > MOST_PIECES:
                self._forget()
                new[:] = True
            self._learn(data, keys[new], starts[example[new]], ends[example[new]])
        entry = np.searchsorted(self.keys, keys)[piece]
        sizes = self.sizes[entry]
        after = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.places[entry] - (after - sizes), sizes) + np.arange(after[-1])]
        return ids, np.append(0, after)[np.searchsorted(starts, offsets)]


def ends_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is known not to be white space."""
    one, two = data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    return _PRINTABLE[one] | ((one >= 0x80) & _LETTER_START[two] & (at > 1))


_loaded: dict[str, PieceTokenizer] = {}


def forget_pieces() -> None:
    """Free the memory of tokenizers, which outlives a task, for other work in the same process."""
    _loaded.clear()


def encode_column(column, path: str) -> Iterator[np.ndarray]:
    """Token ids of each row of a text column; null counts as empty."""
    if path not in _loaded:
        _loaded.clear()
        _loaded[path] = PieceTokenizer(path)
    for _, data, offsets in slices(column):
        ids, rows = _loaded[path].encode(data, offsets)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            yield ids[a:b]
