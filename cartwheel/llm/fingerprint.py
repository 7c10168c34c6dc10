"""Fingerprints of documents from their least probable byte windows.

Every window of a text has an entropy, and windows whose entropy is rare in the corpus say
most about a text.  The rarest of each neighbourhood are put into a chain of small Bloom
filters.  Texts that share passages share filter bits, beyond what chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WINDOW = 32        # bytes of a feature
SHORT_TEXT = 256   # texts of fewer bytes have few windows, so that ...
SHORT_WINDOW = 6   # ... all their windows of so many bytes are features too
NEIGHBOURS = 32    # windows of which the rarest is marked
MARKS = 8          # times a window must be marked to be taken
BINS = 1024        # steps of entropy
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
PIECE = 1 << 20    # a longer text is looked at in pieces of so many bytes
GROUP = 1 << 16    # shorter texts are looked at together, up to so many bytes

_AROUND = WINDOW + NEIGHBOURS - 1  # bytes of a neighbourhood
_C = np.arange(WINDOW + 1)
_WEIGHT = _C * np.log2(np.maximum(_C, 1))
_GAIN = np.diff(_WEIGHT)  # what one more equal byte adds to the sum of count * log(count)


def entropy_bins(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of a byte array, in steps from 0 to BINS - 1.

    No entropy that a window can have is near a border of two steps, so rounding in the running sum
    never shows, and a window has the same step wherever the array starts.
    """
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    change = _GAIN[behind[WINDOW:]] - _GAIN[ahead[:-WINDOW]]
    first = _WEIGHT[np.bincount(data[:WINDOW])].sum()
    total = np.concatenate([[first], first + np.cumsum(change)])
    share = 1 - total / _WEIGHT[WINDOW]
    return np.clip((share * BINS).round().astype(np.int64), 0, BINS - 1)


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Neighbouring texts of at most GROUP bytes together; a longer text is a group of its own.

    NumPy takes about as long for a short array as for one of some thousand bytes.
    """
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _join(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins texts of at least ``length`` bytes each.

    Returns the bytes, the end of each text, and the starts of passages of ``length`` bytes that
    lie in two texts.
    """
    ends = np.cumsum([len(text) for text in texts])
    crossing = (ends[:-1, None] - np.arange(1, length)).ravel()
    return np.frombuffer(b"".join(texts), np.uint8), ends, crossing


def fit_rarity(docs: DataFrame) -> np.ndarray:
    """How many windows of the whole corpus have each entropy, as ranks (0: the rarest)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            texts = ((text.as_py() or "").encode() for text in batch.column("text"))
            for group in _groups(text for text in texts if len(text) >= WINDOW):
                data, _, crossing = _join(group, WINDOW)
                for at in range(0, len(data), PIECE):  # joined texts are one piece
                    bins = entropy_bins(data[at:at + PIECE + WINDOW - 1])
                    total += np.bincount(np.delete(bins, crossing), minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BINS), pa.int32()), pa.array(total)],
                                         ["bin", "windows"])
    rows = (docs.select("text").mapInArrow(count, "bin int, windows long")
            .groupBy("bin").agg(F.sum("windows").alias("windows")).collect())  # BINS rows
    windows = np.zeros(BINS, np.int64)
    for row in rows:
        windows[row.bin] = row.windows
    return np.argsort(np.argsort(windows, kind="stable"), kind="stable")


def _marks(data: np.ndarray, rarity: np.ndarray, crossing: np.ndarray | tuple = ()) -> np.ndarray:
    """How many neighbourhoods, without those ``crossing``, have their rarest window at each byte."""
    bins = entropy_bins(data)
    rank = (rarity[bins] << 32) | np.arange(len(bins))
    reach = 1
    while reach < NEIGHBOURS and len(rank) > reach:
        rank = np.minimum(rank[:-reach], rank[reach:])
        reach *= 2
    if len(crossing):
        rank = np.delete(rank, crossing)
    return np.bincount(rank & 0xFFFFFFFF, minlength=len(data))


def _features(raw: bytes, rarity: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the rarest of their neighbourhoods often enough."""
    data, starts = np.frombuffer(raw, np.uint8), [np.empty(0, np.int64)]
    for at in range(0, len(data) - WINDOW + 1, PIECE):
        marks = _marks(data[at:at + PIECE + _AROUND - 1], rarity)
        starts.append(at + np.flatnonzero(marks >= min(MARKS, marks.max())))
    return np.unique(np.concatenate(starts))


def _features_of_group(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """The ``_features`` of each text, found together for all that have a whole neighbourhood."""
    joined = [text for text in texts if len(text) >= _AROUND]
    if len(joined) < 2:
        return [_features(text, rarity) for text in texts]
    data, ends, crossing = _join(joined, _AROUND)
    marks = _marks(data, rarity, crossing)
    begins = np.concatenate([[0], ends[:-1]])
    enough = np.minimum(MARKS, np.maximum.reduceat(marks, begins))
    starts = np.flatnonzero(marks >= np.repeat(enough, ends - begins))
    each = zip(np.split(starts, np.searchsorted(starts, ends[:-1])), begins)
    return [np.subtract(*next(each)) if len(text) >= _AROUND else _features(text, rarity) for text in texts]


def fingerprint(text: str | None, rarity: np.ndarray, starts: np.ndarray | None = None) -> str:
    """The fingerprint of a text: its Bloom filters in base64.  Empty for an empty text.

    A short text is described by small windows as well, as an edit may hit all its large ones.
    ``starts`` are those of the text's rarest windows, if they have been found already.
    """
    raw = (text or "").encode()
    if not raw:
        return ""
    starts = _features(raw, rarity) if starts is None else starts
    parts = [raw[s:s + WINDOW] for s in starts.tolist()] or [raw]
    if len(raw) < SHORT_TEXT:
        parts += [raw[s:s + SHORT_WINDOW] for s in range(len(raw) - SHORT_WINDOW + 1)]
    hashes = np.array(list(dict.fromkeys(map(xxh3_64_intdigest, parts))), np.uint64)
    chain = np.arange(len(hashes)) // FILTER_FEATURES
    bits = np.zeros((chain[-1] + 1, FILTER_BITS), bool)
    for i in range(HASHES):
        bits[chain, (hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    return base64.b64encode(np.packbits(bits, axis=1).tobytes()).decode()


def _filters(print_: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(print_), np.uint8).reshape(-1, FILTER_BITS // 8)
    return np.unpackbits(data, axis=1).astype(np.float32)


def likeness(one: str, other: str) -> float:
    """0 (nothing in common) to 1 (equal): how well the shorter chain is found in the other.

    Overlapping bits count beyond those expected by chance, as a share of the most possible.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((_filters(one), _filters(other)), key=len)
    set_many = many.sum(axis=1)
    best = []
    for row in few:
        chance = row.sum() * set_many / FILTER_BITS
        most = np.minimum(row.sum(), set_many)
        best.append(((many @ row - chance) / np.maximum(most - chance, 1)).max())
    return float(np.clip(np.mean(best), 0, 1))


def fingerprints(docs: DataFrame, rarity: np.ndarray, text: str = "text",
                 name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the column ``text`` in the new column ``name``.

    Whole texts are read; equal texts have equal fingerprints, a NULL text that of an empty
    one.  An existing column ``name`` is replaced.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = _groups((x.as_py() or "").encode() for x in batch.column(text))
            starts = (s for group in groups for s in _features_of_group(group, rarity))
            made = [fingerprint(x.as_py(), rarity, s) for x, s in zip(batch.column(text), starts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())],
                                             [*batch.schema.names, name])
    return docs.mapInArrow(run, f"{docs._jdf.schema().toDDL()}, {name} string")


def likeness_of(one: str, other: str) -> Column:
    """The likeness of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(a, b):
        return a.combine(b, lambda x, y: likeness(x or "", y or ""))
    return compare(one, other)
