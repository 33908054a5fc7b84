"""The ready-made corpus jobs and the pipeline's stages over small tables, column by column.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import jobs

GOOD = "The town council met on a cold morning to speak about the old bridge.\nIts repair will take two years, they said."
BAD = "HOME | SHOP | CART !!!\nBUY NOW | SALE | %%% !!!\n>>> CLICK <<<"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and pages; ids 0 to 119 are good and bad texts in turn."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, f"{BAD if i % 2 else GOOD}\n{'!!! ' * (i % 2)}Number {i * 7919} of {i}.", f"s{i % 3}") for i in range(120)]
    docs += [(200, None, "s0"), (201, "", None), (202, "Write to ann@example.org or +1 (555) 010-9999, card 4111 1111 1111 1111.", "s1"),
             (203, "Host 10.0.0.1 but not 300.1.1.1; é ann@example.org", "s1")]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    pages = [(5, "https://example.org/a", "<p>é</p>"), (3, "https://example.org/b", "<p>é</p>"), (9, "https://example.org/c", None),
             (8, None, ""), (7, "https://example.org/a", "\r\n\r\nx")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, {i: text or "" for i, text, _ in docs}, pages


def test_document_quality(spark, corpus):
    folder, texts, _ = corpus
    rows = {r.doc_id: r for r in jobs.document_quality(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) and r.n_lines == texts[i].count("\n") + 1
    assert all(rows[i].predicted == 1 - i % 2 for i in range(120))


def test_archived_pages(spark, corpus):
    folder, _, pages = corpus
    first = {}
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page)
    want = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        source = first[html or ""]
        want[page] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      "response" if source == page else "revisit", None if source == page else source)
    assert {r.page_id: tuple(r)[1:5] for r in jobs.archived_pages(spark, folder).collect()} == want


def test_documents_with_personal_data(spark, corpus):
    folder, texts, _ = corpus
    rows = {r.doc_id: r for r in jobs.documents_with_personal_data(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    place = lambda i, kind, found: f"{kind}:{texts[i].index(found)}:{texts[i].index(found) + len(found)}"
    usual = {202: [place(202, "email", "ann@example.org"), place(202, "card", "4111 1111 1111 1111"), place(202, "phone", "+1 (555) 010-9999")],
             203: [place(203, "email", "ann@example.org"), place(203, "ip", "10.0.0.1")]}
    for i, r in rows.items():
        spans = usual.get(i, [])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(s.startswith(kind) for s in spans) for kind in ("email", "ip", "card", "phone")]


def test_encoded_documents(spark, corpus):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder, texts, _ = corpus
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.encoded_documents(spark, folder).collect()} == want


def test_pipeline_stages(spark, corpus):
    folder, texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} & set(range(120)) == set(range(0, 120, 2))

    lines = corpus_pipeline.unique_lines(spark, docs, folder)
    assert lines.columns == docs.columns and lines.count() == docs.count()
    kept = [r.text or "" for r in lines.collect()]
    assert sum(text.count(GOOD.split("\n")[0]) for text in kept) == 1

    twins = spark.createDataFrame([(3, GOOD, "a"), (1, GOOD, "b"), (2, BAD, "a"), (4, None, "a"), (5, "", "a")], docs.schema)
    single = corpus_pipeline.one_of_each_group(spark, twins, folder)
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == [1, 2, 4]

    mix = corpus_pipeline.weighted_mix(spark, docs, folder)
    copies = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    words = {i: len(text.split()) for i, text in texts.items()}
    taken = sum(words[i] * n for i, n in copies.items())
    assert mix.columns == docs.columns and set(copies.values()) <= {1, 2}
    assert taken == pytest.approx(1.5 * sum(words.values()), rel=0.02)
