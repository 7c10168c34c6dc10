"""Fill-in-middle texts, token alignment and exact copies, against plain versions on whole tables."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartwheel.llm import alignment, copies, infilling
from cartwheel.llm.queries import (BYTE_VOCABULARY, aligned_tokens, document_copies, infilled_documents,
                                   read_piece_model)
from tests.conftest import data_dir

DOCS = "doc_id long, text string, n long, form string, run long"
# Texts made up for the test: marks, control strings, several scripts, white space, one very long text.
TEXTS = [None, "", " ", "x", "ab", "ab1c", "a <P> b", "ends in <M>", "<S", "<|endoftext|></s>", "naïve café — é",
         "日本語 🙂👍🏽 text", "▁mark ▁▁", "  two  spaces\t\r\n", "\v\fa b", "a\x00b", "x" * 70_000,
         "word, " * 50_000, "ab", " a b ", "ab\n"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def odd_rows(spark):
    """Texts with repeated rows, rows without an id, an id with two texts, and clashing columns."""
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(3, "x"), (3, "x"), (None, "ab"), (None, None), (5, "ab  ")]
    return rows, spark.createDataFrame([(*row, 7, "psm", 1) for row in rows], DOCS)


def whole_table(spark, name):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet")
            .select("doc_id", "text").collect()]


def infilled(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    seed = digest("1" if doc_id is None else f"1:{doc_id}")
    h = [int(seed[i:i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    parts = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), parts


def test_infilling_of_odd_rows(spark):
    rows, docs = odd_rows(spark)
    got = infilling.fill_in_middle(docs).withColumn("back", infilling.restore_text()).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(infilled(*row) for row in rows)
    assert Counter((r.doc_id, r.back) for r in got) == Counter((i, text or "") for i, text in rows)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_infilling_of_whole_table(spark, name):
    expected = []
    for doc_id, text in whole_table(spark, name):
        *columns, output = infilled(doc_id, text)
        expected.append((*columns, digest(output), digest(text or "")))
    assert Counter(map(tuple, infilled_documents(spark, data_dir(name)).collect())) == Counter(expected)


def test_texts_may_outgrow_a_wavelet_matrix(spark, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE", 5)
    ends = np.cumsum([0, 3, 4, 0, 20, 1, 1])
    runs = infilling._pieces(ends)
    assert [i for low, high in runs for i in range(low, high)] == list(range(7)) and len(runs) > 2


def byte_tables():
    """The bytes of each token id of both vocabularies, read independently of the library."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(map(chr, visible), visible))
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    left = Tokenizer.from_str(read_piece_model(name=BYTE_VOCABULARY).decode())
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_proto=read_piece_model())

    def piece(i):
        return bytes([int(right.id_to_piece(i)[1:-1], 16)]) if right.is_byte(i) else \
            right.id_to_piece(i).replace("▁", " ").encode()
    return (lambda text: left.encode(" " + text, add_special_tokens=False).ids, right.encode,
            lambda i: bytes(letters[c] for c in left.id_to_token(i)), piece)


def groups_of(text, tools):
    """Groups of ids between the bytes where both sides end a token."""
    if not text:
        return []
    ids, ends = [], []
    for encode, raw in zip(tools[:2], tools[2:]):
        ids.append(encode(text))
        parts = [raw(i) for i in ids[-1]]
        if b"".join(parts) != b" " + text.encode():
            return []
        ends.append(np.cumsum([len(x) for x in parts]).tolist())
    groups, start = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [side.index(end, at) + 1 for side, at in zip(ends, start)]
        groups.append([x[i:j] for x, i, j in zip(ids, start, stop)])
        start = stop
    return groups


def expected_alignment(rows):
    tools = byte_tables()
    groups = [groups_of(text, tools) for _, text in rows]
    links = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    for (doc_id, _), found in zip(rows, groups):
        counts = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in found]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        yield (doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
               sum(n == top for n, top in counts), sum(n for n, _ in counts), digest(text) if found else "")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_alignment_of_whole_table(spark, name):
    got = Counter(map(tuple, aligned_tokens(spark, data_dir(name)).collect()))
    assert got == Counter(expected_alignment(whole_table(spark, name)))


def test_alignment_of_odd_rows(spark, scratch):
    rows, docs = odd_rows(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = Counter(map(tuple, aligned_tokens(spark, scratch).collect()))
    assert got == Counter(expected_alignment(rows))
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert aligned_tokens(spark, f"{scratch}/none").count() == 0


def test_tokens_group_where_both_sides_end():
    left, right = np.array([2, 5, 6, 9]), np.array([1, 3, 6, 7, 8, 9])
    a, b = alignment.token_groups(left, right)
    assert a.tolist() == [0, 0, 0, 1] and b.tolist() == [0, 0, 0, 1, 1, 1]


def expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    for text, found in groups.items():
        best = min(found, key=lambda x: (*x[:2], x[2] or 0))
        for place, (_, _, doc_id) in enumerate(sorted(found, key=lambda x: (*x[:2], x[2] or 0))):
            yield doc_id, best[2], len(found), place == 0, digest(text)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_copies_in_whole_table(spark, name):
    got = Counter(map(tuple, document_copies(spark, data_dir(name)).collect()))
    assert got == Counter(expected_copies(whole_table(spark, name)))


def test_copies_in_odd_rows(spark):
    rows, docs = odd_rows(spark)
    got = Counter(map(tuple, copies.exact_copies(docs).collect()))
    assert got == Counter(expected_copies(rows))
    assert copies.exact_copies(docs.limit(0)).count() == 0


def test_copies_spread_over_many_ranges_and_batches(spark):
    rows = [(i, f"{'shared opening ' * 20}{i % 7 if i % 3 else i} ") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS[:24]).repartition(20)
    cuts = copies._splitters(docs, 8, 3000)
    assert len(cuts) >= 2 and cuts == sorted(set(cuts))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        got = Counter(map(tuple, copies.exact_copies(docs).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == Counter(expected_copies(rows))
    assert copies.exact_copies(docs.filter(F.lit(False))).count() == 0
