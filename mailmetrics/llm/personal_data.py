"""Personal data in text: exact patterns, and spans that a small tagger adds.

E-mail addresses, IP addresses, payment cards and phone numbers of the usual form are found
by pattern. A character-level bidirectional LSTM with CRF transitions learns from those
spans, in numpy, and tags whole texts, so it also finds variants that the patterns miss.
Each text is read in long overlapping windows of its own, so its neighbours never matter; a
character takes its tag from the window in which it stands further from the edge, and spans
are cut from the joined tags.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
#: Labelled excerpts that the tagger learns from, and their length.
EXCERPTS = 3000
EXCERPT = 64
HIDDEN = 6
WINDOW = 512
OVERLAP = 64
#: Lengths that the last window of a text is padded to; windows of one length are read together.
LENGTHS = (64, 128, 256, WINDOW)
#: Stands after the end of a text.
PAD = 10
#: Digits that a tagged span of each kind has at least.
LEAST_DIGITS = (0, 4, 7, 7)

_BYTES = np.arange(256)
_LOCAL = np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"))
_NUMBER = np.isin(_BYTES, list(b"0123456789 .()+-"))
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(match: re.Match) -> bytes:
    return re.sub(rb"[^0-9]", b"", match[0])


def _numbers(text: bytes) -> Iterator[tuple[int, int, int]]:
    for m in _IP.finditer(text):
        if all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            yield 1, m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m)
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield 2, m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m)) <= 15:
            yield 3, m.start(), m.end()


def pattern_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """Kind, start and end byte of every pattern in a slice, by start and kind.

    Patterns are tried only where their characters are: around an @, and in stretches of
    digits and the marks between them. No pattern can reach beyond those.
    """
    found = []
    signs = np.flatnonzero(data == 0x40)
    if len(signs):
        other = np.concatenate([[-1], np.flatnonzero(~_LOCAL[data]), [len(data)]])
        row = np.searchsorted(offsets, signs, "right") - 1
        starts = np.maximum(other[np.searchsorted(other, signs) - 1] + 1, offsets[row])
        stops = np.minimum(other[np.searchsorted(other, signs, "right")], offsets[row + 1])
        limit = 0
        for start, at, stop in zip(starts.tolist(), signs.tolist(), stops.tolist()):
            domain = _DOMAIN.match(data[at + 1:stop].tobytes())
            if max(start, limit) < at and domain:
                found.append((0, max(start, limit), at + 1 + domain.end()))
                limit = found[-1][2]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _NUMBER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    count = np.append(0, np.cumsum((data >= 0x30) & (data <= 0x39)))
    many = count[stops] - count[starts] >= 4
    for a, b in zip(starts[many].tolist(), stops[many].tolist()):
        found += [(kind, a + x, a + y) for kind, x, y in _numbers(data[a:b].tobytes())]
    return sorted(found, key=lambda s: (s[1], s[0]))


class Tagger(NamedTuple):
    """Weights of both directions (input, recurrent), the tag layer and the CRF transitions."""

    inputs: np.ndarray
    recurrent: np.ndarray
    tags: np.ndarray
    bias: np.ndarray
    moves: np.ndarray


#: Characters by class: each ASCII character of its own, all others together.
_CLASS = np.minimum(_BYTES, 128)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _lstm(classes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (step, unit, row). Gates: input, forget, output, then the new value.

    The hyperbolic tangents are taken from sigmoids of twice the value.
    """
    steps, rows = classes.shape
    n = recurrent.shape[0]
    hidden = np.zeros((steps + 1, n, rows), np.float32)
    cell = np.zeros((n, rows), np.float32)
    by_class, by_unit = np.ascontiguousarray(inputs.T), np.ascontiguousarray(recurrent.T)
    for t in range(steps):
        gates = np.take(by_class, classes[t], axis=1, mode="clip")
        gates += by_unit @ hidden[t]
        gates = _sigmoid(gates)
        value = 2 * gates[3 * n:] - 1
        before, cell = cell, gates[n:2 * n] * cell + gates[:n] * value
        squashed = 2 * _sigmoid(2 * cell) - 1
        np.multiply(gates[2 * n:3 * n], squashed, out=hidden[t + 1])
        if trace is not None:
            trace.append((gates, value, before, squashed))
    return hidden[1:]


def _scores(model: Tagger, classes: np.ndarray) -> np.ndarray:
    """Tag scores (step, tag, row)."""
    forward = _lstm(classes, model.inputs[0], model.recurrent[0])
    backward = _lstm(classes[::-1], model.inputs[1], model.recurrent[1])[::-1]
    return model.tags[:HIDDEN].T @ forward + model.tags[HIDDEN:].T @ backward + model.bias[:, None]


def _decode(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tag sequence (step, row) of every row (Viterbi).

    Where no tag can gain on "none" at any step, "none" throughout is the best sequence.
    """
    gain = (scores[:, 1:].max(axis=1) - scores[:, 0]).max(axis=0) + moves.max() - moves[0, 0]
    open_rows = np.flatnonzero(gain > 0)
    tags = np.zeros((scores.shape[0], scores.shape[2]), np.int8)
    if len(open_rows):
        tags[:, open_rows] = _viterbi(scores[:, :, open_rows], moves)
    return tags


def _viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    steps, n, rows = scores.shape
    best, came = scores[0], np.zeros((steps, n, rows), np.int8)
    for t in range(1, steps):
        ways = best[:, None, :] + moves[:, :, None]
        came[t] = ways.argmax(axis=0)
        best = ways.max(axis=0) + scores[t]
    tags, row = np.empty((steps, rows), np.int8), np.arange(rows)
    tags[-1] = best.argmax(axis=0)
    for t in range(steps - 1, 0, -1):
        tags[t - 1] = came[t, tags[t], row]
    return tags


def _backward(classes, inputs, recurrent, hidden, trace, given):
    """Gradients of an LSTM's weights from those of its hidden states."""
    n = recurrent.shape[0]
    d_inputs, d_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    d_hidden, d_cell = np.zeros_like(given[0]), np.zeros_like(given[0])
    for t in range(len(classes) - 1, -1, -1):
        gates, value, before, squashed = trace[t]
        d = given[t] + d_hidden
        d_cell += d * gates[2 * n:3 * n] * (1 - squashed ** 2)
        slope = np.concatenate([d_cell * value, d_cell * before, d * squashed, 2 * d_cell * gates[:n]])
        slope *= gates * (1 - gates)
        np.add.at(d_inputs, classes[t], slope.T)
        if t:
            d_recurrent += hidden[t - 1] @ slope.T
        d_hidden, d_cell = recurrent @ slope, d_cell * gates[n:2 * n]
    return d_inputs, d_recurrent


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected less given tags and transitions (forward-backward)."""
    steps, rows, n = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        behind[-t - 1] = _log_sum(moves + (scores[-t] + behind[-t])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    marginal = np.exp(ahead + behind - total[:, None]) - np.eye(n, dtype=np.float32)[tags]
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    return marginal, pairs


def train(classes: np.ndarray, tags: np.ndarray, rounds: int = 300, seed: int = 1) -> Tagger:
    """Fit a tagger to excerpts (row, step) with Adam; without any it tags nothing."""
    rng, n = np.random.default_rng(seed), len(KINDS) + 1
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in (
        (2, 129, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN, n), (n,), (n, n))]
    weights[3][0] += 3
    if not len(classes):
        weights[3][0] += 1000
        return Tagger(*weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for i in range(1, rounds + 1):
        rows = rng.integers(0, len(classes), 128)
        x, y = classes[rows].T, tags[rows].T
        traces, states = ([], []), []
        for side, path in enumerate((x, x[::-1])):
            states.append(_lstm(path, weights[0][side], weights[1][side], traces[side]))
        both = np.concatenate([states[0], states[1][::-1]], axis=1).transpose(0, 2, 1)
        d_scores, d_moves = _crf_gradient(both @ weights[2] + weights[3], weights[4], y)
        d_both = weights[2] @ d_scores.transpose(0, 2, 1)
        sides = [_backward(path, weights[0][s], weights[1][s], states[s], traces[s], d) for s, (path, d) in enumerate((
            (x, d_both[:, :HIDDEN]), (x[::-1], d_both[::-1, HIDDEN:])))]
        slopes = [np.stack([s[0] for s in sides]), np.stack([s[1] for s in sides]),
                  np.einsum("trh,trk->hk", both, d_scores), d_scores.sum(axis=(0, 1)), d_moves]
        rate = 0.03 * min(1, 2 * (1 - i / (rounds + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            g = g / 128
            m += 0.1 * (g - m)
            v += 0.01 * (g ** 2 - v)
            w -= rate * (m / (1 - 0.9 ** i)) / (np.sqrt(v / (1 - 0.99 ** i)) + 1e-6)
    return Tagger(*(w.astype(np.float32) for w in weights))


def tag_characters(model: Tagger, classes: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Tags of the characters of some texts (default: of one), each read in overlapping windows."""
    offsets = np.array([0, len(classes)]) if offsets is None else offsets
    step, half = WINDOW - OVERLAP, OVERLAP // 2
    sizes = np.diff(offsets)
    count = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // step)), 0)
    row = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start, stop = offsets[row] + number * step, offsets[row + 1]
    size = np.minimum(stop - start, WINDOW)
    low, high = np.where(number > 0, half, 0), np.where(number + 1 < count[row], WINDOW - half, size)
    kind, tags = np.searchsorted(LENGTHS, size), np.zeros(len(classes), np.int8)
    for k, length in enumerate(LENGTHS):
        chosen = np.flatnonzero(kind == k)
        if len(chosen):
            place = np.arange(length)
            at = start[chosen, None] + place
            windows = np.where(place < size[chosen, None], classes[np.minimum(at, len(classes) - 1)], PAD)
            found = _decode(_scores(model, np.ascontiguousarray(windows.T)), model.moves).T
            own = (place >= low[chosen, None]) & (place < high[chosen, None])
            tags[at[own]] = found[own]
    return tags


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled excerpts: around spans, and one from the middle of every text; short texts are padded."""
    for batch in batches:
        texts, labels = [], []
        for _, data, offsets in slices(batch.column("text")):
            tags = np.zeros(len(data), np.int8)
            spans = pattern_spans(data, offsets)
            for kind, a, b in spans:
                tags[a:b] = kind + 1
            starts = [a - (17 * i) % 40 for i, (_, a, _) in enumerate(spans)] + ((offsets[1:] + offsets[:-1]) // 2).tolist()
            rows = [*(np.searchsorted(offsets, [a for _, a, _ in spans], "right") - 1).tolist(), *range(len(offsets) - 1)]
            for a, low, high in zip(starts, offsets[rows].tolist(), offsets[1:][rows].tolist()):
                a = max(low, min(a, high - EXCERPT))
                if high > low:
                    texts.append(data[a:min(a + EXCERPT, high)].tobytes().ljust(EXCERPT, bytes([PAD])))
                    labels.append(tags[a:min(a + EXCERPT, high)].tobytes().ljust(EXCERPT, b"\0"))
        yield pa.record_batch([pa.array(texts, pa.binary()), pa.array(labels, pa.binary())], ["text", "tags"])


def fit(documents: DataFrame, text_column: str = "text", sample: int = EXCERPTS) -> Tagger:
    """Train on at most ``sample`` excerpts with spans and as many without, chosen by hash."""
    found = documents.select(F.col(text_column).alias("text")).mapInArrow(_excerpts, "text binary, tags binary")
    blank = F.col("tags") == F.lit(bytes(EXCERPT))
    order = F.xxhash64("text")
    rows = [r for part in (found.where(~blank), found.where(blank)) for r in part.orderBy(order, "text").limit(sample).collect()]
    matrix = [np.frombuffer(b"".join(bytes(r[i]) for r in rows), np.uint8).reshape(-1, EXCERPT) for i in (0, 1)]
    return train(_CLASS[matrix[0]], matrix[1].astype(np.int64))


def _added(model: Tagger, data: np.ndarray, offsets: np.ndarray, known: list) -> list[tuple[int, int, int]]:
    """Tagged spans that touch no pattern span; positions are bytes.

    An address must hold an @, a number enough digits and no letters.
    """
    whole = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(whole):
        return []
    tags = np.zeros(len(data) + 1, np.int8)
    tags[whole] = tag_characters(model, _CLASS[data[whole]], np.searchsorted(whole, offsets))
    follow = np.flatnonzero((data & 0xC0) == 0x80)
    for _ in range(3):  # the other bytes of a character share its tag
        tags[follow] = tags[follow - 1]
    new = np.append(True, tags[1:] != tags[:-1])
    new[offsets] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))

    def held(characters: np.ndarray) -> np.ndarray:
        count = np.append(0, np.cumsum(characters))
        return count[ends] - count[starts]

    number = (held((data >= 0x30) & (data <= 0x39)) >= np.append(0, LEAST_DIGITS)[tags[starts]]) & (held(~_NUMBER[data]) == 0)
    tagged = np.where(tags[starts] == 1, held(data == 0x40) > 0, number & (tags[starts] > 1))
    taken = np.zeros(len(data) + 1, np.int64)
    for _, a, b in known:
        taken[a + 1:b + 1] = 1
    taken = np.cumsum(taken)
    free = tagged & (taken[ends] == taken[starts])
    return [(int(k) - 1, a, b) for k, a, b in zip(tags[starts[free]], starts[free].tolist(), ends[free].tolist())]


def _find(model: Tagger):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, offsets in slices(batch.column("text")):
                base = pattern_spans(data, offsets)
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                texts = [[] for _ in offsets[1:]]
                for source, spans in ((True, base), (False, _added(model, data, offsets, base))):
                    if spans:
                        kinds, a, b = np.array(spans).T
                        row = np.searchsorted(offsets, a, "right") - 1
                        start = characters[offsets[row]]
                        for r, k, x, y in zip(row.tolist(), kinds.tolist(), (characters[a] - start).tolist(), (characters[b] - start).tolist()):
                            texts[r].append((x, k, y, source))
                rows += [[{"kind": KINDS[k], "start": x, "end": y, "by_pattern": p} for x, k, y, p in sorted(t)] for t in texts]
            yield pa.record_batch([batch.column("id"), pa.array(rows, pa.list_(pa.struct([
                ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])))], ["id", "spans"])
    return find


def personal_data(documents: DataFrame, model: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in each document, by start and kind.

    Returns per row the id and ``spans`` (``kind``, ``start``, ``end`` in characters and
    ``by_pattern``). Spans of one kind that a pattern finds never overlap; added ones touch
    none of those. NULL and empty texts have none. Repeated rows keep their repeats. Other
    columns are not read. An empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_find(model), "id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
                            ).withColumnRenamed("id", id_column)
