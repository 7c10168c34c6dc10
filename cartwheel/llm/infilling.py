"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places between units (a word, or any other single character), and the
middle is moved behind the rest.  The places are found on a wavelet matrix of the text's
bytes, each put in one of four classes.  The matrix tells how many bytes of a class come before
any place, and these ranks add up to the units and the characters before it.  Both cuts of all
texts of a batch are found at once, by bisection on the ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE = 1 << 22  # bytes of texts that share a wavelet matrix; a longer text has its own

# Classes of bytes: inside a word, the last of a word, the last of another character, and the
# others of a character of several bytes.
INSIDE, WORD_END, OTHER_END, PART = range(4)


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        self.packed = np.append(np.packbits(bits), np.uint8(0))
        self.before = np.cumsum(np.bitwise_count(self.packed), dtype=np.int64)
        self.before = np.concatenate([[0], self.before[:-1]])
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, place: np.ndarray) -> np.ndarray:
        byte = place >> 3
        kept = self.packed[byte] & (0xFF00 >> (place & 7)).astype(np.uint8)
        return self.before[byte] + np.bitwise_count(kept)


class WaveletMatrix:
    """A sequence of symbols below ``2 ** depth``, one bit vector for each of their bits."""

    def __init__(self, symbols: np.ndarray, depth: int = 2):
        self.levels = []
        for shift in reversed(range(depth)):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append(Bits(bits))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How often the symbol stands before each place."""
        first, last = np.zeros_like(place), place
        for shift, bits in zip(reversed(range(len(self.levels))), self.levels):
            if symbol >> shift & 1:
                first, last = bits.zeros + bits.ones(first), bits.zeros + bits.ones(last)
            else:
                first, last = first - bits.ones(first), last - bits.ones(last)
        return last - first


def byte_classes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts, given where each text that is not empty ends."""
    letter = (data | 32) - np.uint8(97) < 26
    part, more = np.zeros(len(data), bool), np.zeros(len(data), bool)
    part[:-1] = data[1:] & 0xC0 == 0x80
    more[:-1] = letter[1:]
    more[ends - 1] = False
    return np.where(part, PART, np.where(~letter, OTHER_END, np.where(more, INSIDE, WORD_END))
                    ).astype(np.uint8)


def find_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of units of each text, and how many characters are before each of its cuts.

    ``data`` holds all texts as UTF-8, ``draws`` a row of non-negative numbers for each cut.  A
    draw modulo (units + 1) is the number of units before its cut.
    """
    matrix = WaveletMatrix(byte_classes(data, ends[ends > starts]))

    def units(place: np.ndarray) -> np.ndarray:
        return matrix.rank(WORD_END, place) + matrix.rank(OTHER_END, place)
    before = units(starts)
    n = units(ends) - before
    wanted = before + draws % (n + 1)
    low, high = np.broadcast_to(starts, draws.shape), np.broadcast_to(ends, draws.shape)
    while (low < high).any():  # the first place with the wanted number of units before it
        half = (low + high) // 2
        enough = units(half) >= wanted
        low, high = np.where(enough, low, half + 1), np.where(enough, half, high)
    chars = low - starts - (matrix.rank(PART, low) - matrix.rank(PART, starts))
    return n, chars


def _pieces(ends: np.ndarray) -> list[tuple[int, int]]:
    """Runs of texts that have about PIECE bytes together, given where each text ends."""
    cuts = np.flatnonzero(np.diff(ends // PIECE, prepend=-1))
    return list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(ends)]))


def _cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The units of each text and, in order, the characters before its two cuts."""
    offsets, data = text.buffers()[1:]
    wide = np.int64 if pa.types.is_large_string(text.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    draws = np.stack([first.to_numpy(), second.to_numpy()])
    units, chars = [np.empty(0, np.int64)], [np.empty((2, 0), np.int64)]
    for low, high in _pieces(offsets[1:]):
        places = offsets[low:high + 1] - offsets[low]
        n, before = find_cuts(data[offsets[low]:offsets[high]], places[:-1], places[1:], draws[:, low:high])
        units.append(n)
        chars.append(before)
    cuts = np.sort(np.concatenate(chars, axis=1), axis=0).T
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1) * 2, pa.int32()),
                                     pa.array(cuts.ravel()))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(units)), lists], ["n", "cuts"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Move the middle of every whole text behind its prefix and suffix.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` (units of the text), ``form``,
    ``prefix_chars`` and ``middle_chars`` (NULL if plain) and ``output``.  The form is

    - ``psm``: prefix, suffix, middle, each after its mark ``<P>``, ``<S>`` or ``<M>``;
    - ``spm``: suffix first, for ``suffix_first_percent`` of the texts that are cut;
    - ``plain``: the text as it is, for ``plain_percent`` of all texts, and for those that are
      empty or hold a mark themselves.

    Form and cuts are drawn from the seed and ``doc_id`` alone, so repeated rows are cut alike.
    Rows without an id share their draws.  A NULL text counts as empty.  Other columns of
    ``docs`` are ignored.
    """
    cut = F.arrow_udf(_cut, "struct<n: long, cuts: array<long>>")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    numbers = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    drawn = (docs.select("doc_id", text.alias("text"), digest.alias("digest"))
             .select("doc_id", "text", *[x.alias(f"draw_{i}") for i, x in enumerate(numbers)])
             .withColumn("cut", cut("text", "draw_0", "draw_1")))
    marked = [F.contains("text", F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE)]
    form = (F.when((F.col("text") == "") | marked[0] | marked[1] | marked[2]
                   | (F.col("draw_2") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    whole = F.col("text")
    first, second = F.col("cut.cuts")[0].cast("int"), F.col("cut.cuts")[1].cast("int")
    prefix, suffix = whole.substr(F.lit(1), first), whole.substr(second + 1, F.length(whole))
    ends = [F.lit(MIDDLE), whole.substr(first + 1, second - first)]
    output = (F.when(F.col("form") == "plain", whole)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, *ends))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, *ends)))
    moved = F.col("form") != "plain"
    return drawn.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(moved, first.cast("long")).alias("prefix_chars"),
        F.when(moved, (second - first).cast("long")).alias("middle_chars"), output.alias("output"))


def restore_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(output, "<[PSM]>")  # nothing, then the three parts in the order of the form
    return (F.when(F.col(form) == "plain", F.col(output))
            .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
