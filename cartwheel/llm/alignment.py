"""Which tokens of one tokenizer stand for which tokens of another.

Two tokenizers cut the same bytes at different places.  Tokens that overlap belong together,
directly or through others, and such a group ends where both tokenizers end a token.  Groups
are found by pointer jumping: every token points to the overlapping token that reaches
farthest right.  Following pointers of pointers doubles the distance in each step, so after a
few steps on whole arrays every token knows the last token of its group.

Where two tokens end together they are linked, and counting the links of all texts tells which
token of one vocabulary usually ends where a token of the other does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

CHARS = 1 << 18  # texts encoded and aligned at once have about as many characters; a longer one is alone

# How byte-level vocabularies of this kind split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken fails on runs of white space that are much longer than this.
LONG_GAP = 100_000


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible,
    else the next one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteCodec:
    """A byte-level BPE vocabulary, applied to texts with a space put before them."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, entry)): number for entry, number in
                 self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.fast = Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.raw = sorted(ranks, key=ranks.__getitem__)
        self.lengths = np.array([len(x) for x in self.raw])
        self.gap = re.compile(rf"\s{{{LONG_GAP}}}")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        return [np.array(self.tokenizer.encode(f" {x}", add_special_tokens=False).ids, np.int32)
                if len(x) > LONG_GAP and self.gap.search(x)
                else self.fast.encode_to_numpy(f" {x}", disallowed_special=()).astype(np.int32) for x in texts]


class PieceCodec:
    """A SentencePiece model, which puts a space before texts by itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.raw = [b"" if self.model.is_control(i) else bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i)
                    else piece.replace("▁", " ").encode()
                    for i, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))]
        self.lengths = np.array([len(x) for x in self.raw])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def _codecs(vocabulary: bytes, model: bytes) -> tuple[ByteCodec, PieceCodec]:
    """Both codecs, built once in each Python worker."""
    return ByteCodec(vocabulary), PieceCodec(model)


def token_groups(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token, given where the tokens of both sides end.

    Both arrays ascend strictly and end at the same byte.  Groups are numbered from 0, from
    left to right.
    """
    n = len(left)
    own = n + np.arange(len(right))
    # Of the other side's tokens, the one over a token's last byte reaches farthest.  A token
    # on the right that ends together with it, or beyond it, closes the group.
    over_left = n + np.searchsorted(right, left)
    over_right = np.searchsorted(left, right)
    target = np.concatenate([over_left, np.where(left[over_right] > right, over_right, own)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    closes = np.zeros(len(target), np.int64)
    closes[target] = 1
    group = (np.cumsum(closes) - 1)[target]
    return group[:n], group[n:]


def _groups(ids: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in the order of their groups, left ones first, as written by ``_written``, and
    how many tokens there are up to the end of each group."""
    ends = [np.cumsum(x) for x in sizes]
    before = [ends[1] - sizes[1], ends[0]]  # tokens of the other side that stand before a group's
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for close, side, size, end, shift in zip((1, 2), ids, sizes, ends, before):
        codes = side.astype(np.int64) * 3
        codes[end - 1] += close
        order[np.arange(len(side)) + np.repeat(shift, size)] = codes
    return order, ends[0] + ends[1]


@lru_cache(maxsize=1)
def _written(size: int) -> np.ndarray:
    """Every id below ``size`` with a comma, a bar or a semicolon after it, at 3 * id + (0, 1, 2)."""
    return np.array([f"{number}{after}" for number in range(size) for after in ",|;"], object)


def _align(texts: list[str | None], codecs: tuple[ByteCodec, PieceCodec]) -> list[pa.Array]:
    """The columns of ``align_tokens`` behind ``doc_id``."""
    none = np.empty(0, np.int32)
    encoded = zip(*(codec.encode([x or "" for x in texts]) for codec in codecs))
    ids = []
    for text, pair in zip(texts, encoded):
        whole = b" " + (text or "").encode()
        same = bool(text) and all(b"".join(map(codec.raw.__getitem__, x.tolist())) == whole
                                  for codec, x in zip(codecs, pair))
        ids.append(pair if same else (none, none))
    counts = [np.fromiter(map(len, side), np.int64, len(texts)) for side in zip(*ids)]
    ids = [np.concatenate(side) for side in zip(*ids)]
    sizes, words, stops, links = [none, none], [], np.zeros(1, np.int64), none.astype(np.int64)
    if len(ids[0]):
        ends = [np.cumsum(codec.lengths[side]) for codec, side in zip(codecs, ids)]
        sizes = [np.bincount(side) for side in token_groups(*ends)]
        last = [side[np.cumsum(size) - 1].astype(np.int64) for side, size in zip(ids, sizes)]
        links = last[0] << 32 | last[1]
        order, stops = _groups(ids, sizes)
        words = _written(max(len(codec.raw) for codec in codecs))[order].tolist()
    tokens = np.cumsum(counts[0] + counts[1])
    text = ["".join(words[i:j])[:-1] for i, j in zip([0, *tokens.tolist()], tokens.tolist())]
    # texts end groups, so as many groups are closed as end within the tokens up to there
    closed = np.concatenate([[0], np.searchsorted(stops, tokens, side="right")])
    packed = pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer((closed * 8).astype(np.int32)), pa.py_buffer(links)])
    return [*map(pa.array, counts), pa.array(np.diff(closed)), pa.array(text, pa.string()), packed]


def _runs(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and number of texts in each run of about CHARS, given their lengths."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // CHARS, prepend=-1)).tolist()
    return zip(cuts, np.diff([*cuts, len(lengths)]).tolist())


def align_tokens(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Encode every whole text by two tokenizers and group the tokens that overlap.

    ``vocabulary`` is a byte-level BPE tokenizer file (JSON), ``model`` a SentencePiece model.
    Both see the text with a space before it and no special tokens.  Returns one row per row of
    ``docs``: ``doc_id``, the numbers of tokens ``n_left`` and ``n_right``, ``n_groups``,
    ``groups`` and ``links``.  Groups are written as ``1,2|3;4|5,6``: ids of the left side, then
    of the right side.  ``links`` holds, for each group, its last token on either side as two
    packed 32-bit numbers, for ``count_links`` and ``score_links``.

    A text that is NULL or empty, or that a tokenizer does not give back byte for byte, has no
    tokens.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    names = ["doc_id", "n_left", "n_right", "n_groups", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs = _codecs(*shared.value)
        for batch in batches:
            lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
            for place in _runs(lengths):
                part = batch.slice(*place)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *_align(part.column("text").to_pylist(), codecs)], names)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_left long, n_right long, n_groups long, "
             "groups string, links binary")


def _unpacked(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column of links, and where the pairs of each row begin and end."""
    _, offsets, data = links.buffers()
    places = np.frombuffer(offsets, np.int32)[links.offset:links.offset + len(links) + 1] // 8
    return np.frombuffer(data or b"", np.int64)[places[0]:places[-1]], places - places[0]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together in all texts: ``left, right, links``.

    Of two tokens that end together the shorter is an ending of the longer.  A token has no
    more endings than bytes, so there are at most as many pairs as the two vocabularies have
    bytes, however many texts are counted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, links = np.unique(_unpacked(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])
    pairs = (aligned.select("links").mapInArrow(run, "pair long, links long")
             .groupBy("pair").agg(F.sum("links").alias("links")))
    return pairs.select(F.shiftright("pair", 32).cast("int").alias("left"),
                        F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("right"), "links")


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Say how usual the links of each text are, by the table that ``count_links`` returns.

    Replaces the column ``links`` of ``aligned`` by ``n_best``, the links whose pair no other
    pair with the same right token exceeds, and ``count_sum``, the sum of the pairs' counts over
    all links.
    """
    table = counts.select((F.shiftleft(F.col("left").cast("long"), 32) + F.col("right")).alias("pair"),
                          "right", "links").orderBy("pair").toArrow()
    pair, right, number = (table.column(c).to_numpy() for c in ("pair", "right", "links"))
    most = np.zeros(right.max(initial=-1) + 1, np.int64)
    np.maximum.at(most, right, number)
    shared = aligned.sparkSession.sparkContext.broadcast((pair, number, number == most[right]))
    others = [field for field in aligned.schema.fields if field.name != "links"]
    names = [field.name for field in others]
    schema = StructType([*others]).add("n_best", "long").add("count_sum", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number, best = shared.value
        for batch in batches:
            found, ends = _unpacked(batch.column("links"))
            place = np.searchsorted(pair, found)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[ends])
                    for x in (best, number)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, sums)],
                                             [*names, "n_best", "count_sum"])
    return aligned.select(*names, "links").mapInArrow(run, schema)
