"""Line-based quality: forward-backward against enumeration, accuracy on unseen documents, odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tidemark.llm import quality
from tidemark.llm.quality import OWN_FEATURES, LineModel, score, sigmoid, train

WORDS = "the river town council met on a cold morning to speak about bridges and their repair".split()


def made_up_text(rng: random.Random, good: bool) -> str:
    """Sentences, or menus and shouting; both made up for the test."""
    if good:
        return "\n".join(" ".join(rng.choices(WORDS, k=rng.randint(8, 20))).capitalize() + "." for _ in range(rng.randint(1, 6)))
    return "\n".join(" | ".join(w.upper() for w in rng.choices(WORDS, k=rng.randint(1, 6))) + " !!!" for _ in range(rng.randint(1, 9)))


def test_line_probabilities_match_enumeration():
    """Sum over all labellings of each document: evidence of good lines plus agreement of neighbours."""
    rng = np.random.default_rng(3)
    n_lines, model = np.array([4, 1, 3]), LineModel(np.array([1.0]), 0.8)
    evidence = rng.normal(size=n_lines.sum())
    got, want = model.line_scores(evidence, n_lines), []
    for part in np.split(evidence, np.cumsum(n_lines)[:-1]):
        weights = {y: np.exp(part @ np.array(y) + 0.8 * sum(a == b for a, b in zip(y, y[1:])))
                   for y in itertools.product((0, 1), repeat=len(part))}
        want += [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(len(part))]
    assert got == pytest.approx(want)


def test_messages_across_pieces_match_line_by_line():
    rng = np.random.default_rng(4)
    n_lines = np.array([1, 64, 65, 700, 128, 3, 9000])
    evidence, model = rng.normal(size=n_lines.sum()) * 3, LineModel(np.array([1.0]), 1.7)
    want = evidence.copy()
    for first, n in zip(np.cumsum(n_lines) - n_lines, n_lines):
        for t in range(first + 1, first + n):
            want[t] += model.passed_on(want[t - 1])
    assert model.forward(evidence, n_lines) == pytest.approx(want, abs=1e-9)


def test_evidence_in_parts_equals_features_times_weights(monkeypatch):
    monkeypatch.setattr(quality, "FEATURE_LINES", 3)
    texts = [b"One line.", b"", b"a b\n\nC | D !!\nthe the end\n", b"\n" * 8, b"last\nlines"]
    weights = np.random.default_rng(1).normal(size=3 * OWN_FEATURES + 1)
    features, n_lines = quality.line_features(texts)
    assert quality.line_evidence(*quality.lines_of(texts), weights) == pytest.approx(features @ weights, abs=1e-5)
    assert n_lines.tolist() == [1, 1, 5, 9, 2]


def test_long_documents_take_part_in_the_fit(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(made_up_text(rng, i % 2 == 1) for _ in range(12))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int"), max_lines=5)
    scores = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(60, 80))


def test_unseen_documents_are_told_apart_and_odd_rows_are_scored(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, i % 2 == 1), "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5000, 0), (1, 7), (2, None)],
                                   "doc_id long, quality int")
    model = train(docs, labels)
    scores = {r.doc_id: r.score for r in score(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300))
    assert right >= 97

    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "\n\n"), (3, "word " * 400_000), (4, "\x00é\r\n\t")],
                                "doc_id long, text string")
    out = score(odd, model).collect()
    assert len(out) == 6 and all(0 <= r.score <= 1 for r in out)
    assert score(odd.limit(0), model).count() == 0


def test_without_labels_every_document_scores_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model.weights.shape == (3 * OWN_FEATURES + 1,)
    assert [r.score for r in score(docs, model).collect()] == [sigmoid(np.array(0.0))] * 2
