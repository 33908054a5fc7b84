"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lexical
from tidemark.llm.lexical import SharingPlan, ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked(docs, items, k):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(1 for _, c in held if c)
    length = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // max(length, 1)
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_items, block_scores", [(1000, 1 << 22), (3, 200)])
def test_equals_scores_by_document(spark, monkeypatch, block_items, block_scores):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(lexical, "BLOCK_SCORES", block_scores)
    rng = np.random.default_rng(5)
    words = ["the", "The", "of", "café", "Ärger", "ärger", "x1", "42", "naïve", "rare", "日本", "a\x00b", "it's", "e-mail"]
    text = lambda n: " ".join(rng.choice(words, n, p=np.arange(len(words), 0, -1) / sum(range(len(words) + 1))))
    docs = [(i, text(int(n))) for i, n in enumerate(rng.integers(0, 40, 150))]
    docs += [(1000 + i, "The of; café") for i in range(40)]          # many ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "word " * 20_000 + "rare")]
    items = [(i, text(int(n))) for i, n in enumerate(rng.integers(1, 12, 8))]
    items += [(100, None), (101, "..."), (102, "absent"), (103, "the " * 37 + "rare"), (104, "the of café"), (105, "the of café x1")]
    got = ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                        spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 10)


def test_shared_sets_are_summed_once():
    queries = [Counter({0: 1, 1: 1, 2: 3}), Counter({0: 1, 1: 1, 2: 1, 3: 1}), Counter({0: 1, 1: 1, 3: 1}), Counter({3: 2})]
    plan = SharingPlan(queries, 5)
    rng = np.random.default_rng(1)
    doc, code = np.repeat(np.arange(6), 5), np.tile(np.arange(5), 6)
    value = rng.integers(0, 100, 30)
    dense = value.reshape(6, 5)
    want = [[sum(n * row[c] for c, n in q.items()) for row in dense] for q in queries]
    assert plan.scores(6, doc, code, value).tolist() == want
    assert plan.node_of[0, 0] == plan.node_of[0, 1]  # the same queries have both
    assert plan.joined


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search(none, items).count() == 0
    assert ranked_search(none, items.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a", 1), (3, "a b", 2), (3, "a b", 2)], "doc_id long, text string, score int")
    twice = items.unionByName(items).unionByName(spark.createDataFrame([(1, "c"), (None, "a")], "item_id long, text string"))
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_search(odd, twice).orderBy("rank").collect()] == [(1, 1, 3), (1, 2, 3)]
