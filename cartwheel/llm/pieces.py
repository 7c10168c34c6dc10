"""SentencePiece models run by the ``tokenizers`` library, word by word."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, normalizers

from cartwheel.llm.text import returning_memory

SPACE = "▁"  # the mark that stands for a space inside pieces
NORMAL, CONTROL, USER_DEFINED, BYTE = 1, 3, 4, 6  # types of pieces
BATCH = 256  # texts encoded at once
KNOWN_WORDS = 200_000


def _merges(proto: ModelProto) -> list[tuple[str, str]]:
    """Pairs of pieces that make up a piece, the best-scored result first."""
    scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
    ids = {p.piece: i for i, p in enumerate(proto.pieces)}
    pairs = [(-score, ids[left], ids[right], left, right)
             for piece, score in scores.items() for cut in range(1, len(piece))
             if (left := piece[:cut]) in scores and (right := piece[cut:]) in scores]
    return [pair[3:] for pair in sorted(pairs)]


class PieceCodec:
    """A SentencePiece model (BPE or unigram) rebuilt from its protobuf."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        trainer, self.rules = proto.trainer_spec, proto.normalizer_spec
        if trainer.model_type == trainer.BPE:
            core = models.BPE(vocab={p.piece: i for i, p in enumerate(proto.pieces)},
                              merges=_merges(proto), unk_token=proto.pieces[trainer.unk_id].piece,
                              fuse_unk=True, byte_fallback=trainer.byte_fallback)
        else:
            core = models.Unigram([(p.piece, p.score) for p in proto.pieces], trainer.unk_id,
                                  trainer.byte_fallback)
        self.tokenizer = Tokenizer(core)
        charsmap = self.rules.precompiled_charsmap
        self.normalizer = normalizers.Precompiled(charsmap) if charsmap else None
        # Where no piece reaches over the start of a word, each word can be encoded alone.
        alone = not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if alone else "(?s).+")
        self.known: dict[str, bytes] = {}  # ids of words as packed 32-bit numbers
        self.raw = [b"" if p.type == CONTROL else bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
                    else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]

    def _normal(self, text: str) -> str:
        """The text as the model sees it: normalised, with marks for spaces."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        text = text.replace(" ", SPACE)
        return SPACE + text if text and self.rules.add_dummy_prefix else text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.  A bounded table keeps the ids of words seen before.

        New words are encoded one by one: batches would start threads, whose memory a worker keeps,
        and Spark runs a task on each core anyway."""
        cut = [self.words.findall(self._normal(text)) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(chain.from_iterable(cut)).difference(self.known):
            self.known[word] = array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
                for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.rules.add_dummy_prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python worker."""
    return PieceCodec(model)


def verify_parity(model: bytes, texts: list[str]) -> None:
    """Raise ValueError if any text is encoded or decoded unlike SentencePiece does it."""
    own, codec = SentencePieceProcessor(model_proto=model), PieceCodec(model)
    for text, ids in zip(texts, codec.encode(texts)):
        if ids.tolist() != own.encode(text) or codec.decode(ids) != own.decode(ids.tolist()):
            raise ValueError(f"the rebuilt model differs on {text[:80]!r}")


# What the parity check always covers: spaces, line ends, bytes, markers, several scripts.
PROBES = ["", " ", "  two  spaces ", "a\n\tb\r\n", "naïve café — “quoted”", "<s> [INST] </s> <0x0A>",
          "▁mark ▁▁", "日本語 текст עברית 🙂👍🏽", "x" * 50, "\x00\x7f", "é ﬁ"]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (long), ``tokens``
    (array of int) and ``exact``, whether decoding gives back the very text.  A NULL text has
    NULL in the other columns; an empty one has no token.  Parity with SentencePiece is
    verified on fixed probes before the job starts.
    """
    verify_parity(model, PROBES)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _loaded(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = part.column("text").to_pylist()
                ids = codec.encode([x or "" for x in texts])
                back = map(codec.decode, ids)
                known = [x is not None for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([len(x) if k else None for x, k in zip(ids, known)], pa.int64()),
                     pa.array([x if k else None for x, k in zip(ids, known)], pa.list_(pa.int32())),
                     pa.array([x == y if k else None for x, y, k in zip(texts, back, known)],
                              pa.bool_())], ["doc_id", "n_tokens", "tokens", "exact"])
    return docs.select("doc_id", "text").mapInArrow(
        returning_memory(run), f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, tokens array<int>, exact boolean")
