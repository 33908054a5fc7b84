"""Encoding and decoding equal the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    if not os.path.exists(PATH):
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(PATH)


def by_words(library, texts):
    specials = bpe.special_tokens(library)
    counts, words, codes = bpe.split_block(texts, specials)
    plain = [w.decode("utf-8", "surrogatepass") for w in words.to_pylist()]
    plain = [specials[ord(w) - 0xD800] if len(w) == 1 and "\ud800" <= w < "\ue000" else w for w in plain]
    flat = [library.encode(plain[c], add_special_tokens=False).ids for c in codes]
    out, at = [], 0
    for n in counts:
        out.append([i for ids in flat[at:at + n] for i in ids])
        at += n
    return out


ODD = st.text(st.sampled_from("aTsd're' vELl\nm12½²ΣσςİıéÉ́ß\u00a0\u1680\u200b\u2028\x1c\x85ǅﬁ한글漢字🙂_!?-\t"), max_size=25)


@settings(deadline=None, max_examples=400)
@given(st.lists(ODD | st.text(max_size=15), min_size=1, max_size=4))
def test_split_like_the_library(library, texts):
    assert by_words(library, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_round_trip_over_a_table(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 200)
    monkeypatch.setattr(bpe, "WORD_ROWS", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = ["The cat's paw, isn't it?", "", None, "  \n ", "ÉTÉ 2024 ½ Straße", "a<|endoftext|>b <|startoftext|>", "x" * 5000,
             "''s 'tis they'll 'LL", "The cat's paw, isn't it?", *(f"word{i} and {i * 7}" for i in range(200))]
    df = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(df, PATH), PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(df.limit(0), PATH).count() == 0
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("block_chars", [5, 1 << 23])
def test_repeated_rows(spark, library, monkeypatch, tmp_path, block_chars):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block_chars)
    rows = [(1, "The cat's paw"), (1, "The cat's paw"), (2, "another text"), (2, "another text")]
    for _ in range(3):  # a file each, so equal rows are in different partitions too
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        docs = spark.read.parquet(str(tmp_path / "docs"))
        assert docs.rdd.getNumPartitions() == 3
        got = sorted((r.doc_id, r.ids) for r in bpe.encode(docs, PATH).collect())
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted((i, library.encode(t, add_special_tokens=False).ids) for i, t in rows * 3)


def test_decode_ids_without_a_piece(spark, library):
    rows = [(1, [320, -1, 10**6, 525]), (2, None), (3, []), (4, [None, 320])]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    got = {r.doc_id: r.decoded for r in bpe.decode(df, PATH).collect()}
    assert got == {1: library.decode([320, 525], skip_special_tokens=False), 2: None, 3: "", 4: library.decode([320])}
