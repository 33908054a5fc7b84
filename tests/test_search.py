"""Similarity jobs against brute-force Python versions, plus small hand-made texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidemark.operators import text as text_ops
from tidemark.sources.tables import Warehouse


@pytest.fixture(scope="module")
def big_dir():
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.1")


def _unit_vectors(spark, base):
    rows = Warehouse(spark, base).series_meta.select("series_id", "description_embedding").collect()
    ids, vecs = [], []
    for r in rows:
        if r.description_embedding is None:
            continue
        v = np.array(r.description_embedding, dtype=np.float64)
        if np.linalg.norm(v) > 0:
            ids.append(r.series_id)
            vecs.append(v / np.linalg.norm(v))
    return np.array(ids), np.array(vecs)


def _brute_top(ids, vecs, k=10):
    sims = vecs @ vecs.T
    out = {}
    for i, q in enumerate(ids):
        cand = sorted(((-sims[i, j], ids[j]) for j in range(len(ids)) if j != i))[:k]
        out[q] = [(c[1], -c[0]) for c in cand]
    return out


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_join_matches_brute_force(spark):
    # Made-up names, including very short and accented ones.
    left = ["gross domestic product", "cpi", "a", "", "taux directeur", "rate", "éte", "unemployment rate"]
    right = ["gross domestic produkt", "cpi ", "b", "ab", "taux directeurs", "rates", "ete", "employment rate",
             "gross domestic", "xy"]
    l = spark.createDataFrame(list(enumerate(left)), "lid bigint, ls string")
    r = spark.createDataFrame(list(enumerate(right)), "rid bigint, rs string")
    got = {(x.lid, x.rid, x.edit_distance) for x in text_ops.edit_distance_join(l, r, 2).collect()}
    want = {(i, j, _levenshtein(a, b)) for i, a in enumerate(left) for j, b in enumerate(right)
            if _levenshtein(a, b) <= 2}
    assert got == want


def _trigrams(text):
    import re
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    out = set()
    for w in words:
        p = "  " + w + " "
        out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def test_trigram_join_matches_brute_force(spark):
    # Made-up terms and names.
    terms = ["Exchange Rate", "Consumer Prices", "GDP", "rate", "Housing"]
    names = ["USD/CAD exchange rate", "Consumer price index", "Real GDP growth", "Rates (policy)",
             "House prices", "Exchange rates, monthly", "x", "gdp!"]
    l = spark.createDataFrame([(t, t) for t in terms], "lid string, ltext string")
    r = spark.createDataFrame(list(enumerate(names)), "rid bigint, rtext string")
    got = {(x.lid, x.rid): x.similarity for x in text_ops.trigram_join(l, r, 0.3).collect()}
    want = {}
    for t in terms:
        for j, n in enumerate(names):
            a, b = _trigrams(t), _trigrams(n)
            s = len(a & b) / len(a | b) if a | b else 0.0
            if s >= 0.3:
                want[(t, j)] = s
    assert set(got) == set(want)
    for key, s in want.items():
        assert got[key] == pytest.approx(s)


def test_series_attributes_parsing(spark):
    # Made-up attribute texts with quotes, repeated keys, missing spaces and NULL.
    rows = [(1, 'unit=>pct, "source note"=>"a, b", flag=>NULL, empty=>"", k=>1,k=>2'),
            (2, None), (3, 'x=>"NULL"')]
    df = spark.createDataFrame(rows, "series_id bigint, metadata_kv string")
    got = {(r.series_id, r.key): r.value for r in text_ops.series_attributes(df).collect()}
    assert got[(1, "unit")] == "pct"
    assert got[(1, "source note")] == "a, b"
    assert got[(1, "flag")] is None
    assert got[(1, "empty")] == ""
    assert got[(1, "k")] in ("1", "2")
    assert got[(3, "x")] == "NULL"
    assert not any(k[0] == 2 for k in got)
