"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is the make-up of the line and of the lines
next to it; neighbouring labels tend to agree.  Forward-backward gives each line's
probability of being good, and a document's quality is their mean weighted by length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_DOCS = 4000          # labelled documents the model is fitted on, chosen by hash
TRAIN_LINES = 1000         # of a longer document the fit sees this many lines from its middle; scoring sees all
BLOCK_BYTES = 8 << 20      # text scored at once
FEATURE_LINES = 1 << 17    # lines turned into features at once

#: Byte classes whose share of a line is a feature.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
           "space": b" \t\r\f\v", "stop": b".,;:'\"()?-", "shout": b"!", "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~"}
OWN_FEATURES = len(CLASSES) + 3


def lines_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, where each line begins and past the last one, and the number of lines per text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    bounds = np.concatenate(([0], np.flatnonzero(data == 10) + 1))
    return data, bounds, np.array([t.count(b"\n") + 1 for t in texts], np.int64)


def own_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The make-up of each line between ``bounds``."""
    data, starts = data[bounds[0]:bounds[-1]], bounds[:-1] - bounds[0]
    lengths = np.diff(bounds) - 1
    own = np.empty((len(starts), OWN_FEATURES), np.float32)
    size = np.maximum(lengths, 1)
    for k, members in enumerate(CLASSES.values()):
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        share = np.add.reduceat(table[data], starts, dtype=np.int64) / size
        own[:, k] = share / (share + 0.03)  # a few symbols already say much
    own[:, -3] = np.log1p(lengths) / 8
    own[:, -2] = lengths < 20
    own[:, -1] = repeated_words(data, starts)
    return own


def beside(rows: np.ndarray, n_lines: np.ndarray, step: int) -> np.ndarray:
    """The row of the line before (``step`` 1) or after (-1) each line of the same text; zeros where there is none."""
    out = np.roll(rows, step, axis=0)
    ends = np.cumsum(n_lines)
    out[ends - n_lines if step == 1 else ends - 1] = 0
    return out


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line, with those of the lines next to it, and the number of lines of each text."""
    data, bounds, n_lines = lines_of(texts)
    own = own_features(data, bounds)
    return np.hstack([own, beside(own, n_lines, 1), beside(own, n_lines, -1), np.ones((len(own), 1), np.float32)]), n_lines


def line_evidence(data: np.ndarray, bounds: np.ndarray, n_lines: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``line_features @ weights``, without holding the features of all lines at once."""
    by_place = weights[:-1].reshape(3, OWN_FEATURES).T
    parts = [own_features(data, bounds[a:a + FEATURE_LINES + 1]) @ by_place for a in range(0, len(bounds) - 1, FEATURE_LINES)]
    own, before, after = np.concatenate(parts).T
    return own + beside(before, n_lines, 1) + beside(after, n_lines, -1) + weights[-1]


def repeated_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each line's words made of the same letters as the word before."""
    gap = data <= 32
    first = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    if not len(first):
        return np.zeros(len(starts), np.float32)
    letters = np.random.default_rng(0).integers(1, 2**63, 256, dtype=np.uint64)
    letters[:33] = 0
    word = np.add.reduceat(letters[data], first)
    line = np.searchsorted(starts, first, "right") - 1
    same = np.concatenate(([False], (word[1:] == word[:-1]) & (line[1:] == line[:-1])))
    return (np.bincount(line, same, len(starts)) / np.maximum(np.bincount(line, minlength=len(starts)), 1)).astype(np.float32)


@dataclass
class LineModel:
    """Weights of the evidence for a good line, and how strongly neighbouring labels agree."""

    weights: np.ndarray
    agree: float

    def messages(self, evidence: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each line given the lines up to it, and what the lines after it add."""
        backward = self.forward(evidence[::-1], n_lines[::-1])[::-1] - evidence
        return self.forward(evidence, n_lines), backward

    def forward(self, evidence: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        """Log-odds of each line given the lines up to it.

        Documents are cut into pieces as long as the root of the longest, which advance
        together.  What a piece makes of any message is worked out first, then messages go
        from piece to piece, and then along the lines.  So the steps grow with that root.
        """
        odds = evidence.astype(np.float64)
        if not len(odds):
            return odds
        size = max(64, math.isqrt(int(n_lines.max())))
        pieces = -(-n_lines // size)
        doc = np.repeat(np.arange(len(n_lines)), pieces)
        place = np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]
        first = (np.cumsum(n_lines) - n_lines)[doc] + place * size
        lengths = np.minimum(size, n_lines[doc] - place * size)

        passing = np.flatnonzero(place + 1 < pieces[doc])  # whole pieces that others follow
        if len(passing):
            # Log weights of a good and a bad last line, if the first line is good (row 0) or bad (row 1).
            start = odds[first[passing]]
            good, bad = np.stack([start, np.full_like(start, -np.inf)]), np.stack([np.full_like(start, -np.inf), np.zeros_like(start)])
            for t in range(1, size):
                good, bad = (odds[first[passing] + t] + np.logaddexp(good + self.agree, bad), np.logaddexp(good, bad + self.agree))
            by_place = np.argsort(place[passing], kind="stable")
            for at in np.split(by_place, np.flatnonzero(np.diff(place[passing][by_place])) + 1):
                message = np.where(place[passing[at]] > 0, odds[first[passing[at]]] - evidence[first[passing[at]]], 0)
                end = np.logaddexp(good[0, at] + message, good[1, at]) - np.logaddexp(bad[0, at] + message, bad[1, at])
                odds[first[passing[at] + 1]] += self.passed_on(end)
        order = np.argsort(-lengths, kind="stable")  # longest first, so each step works on the first ones
        first, lengths = first[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
        for t, k in enumerate(active[1:], 1):
            at = first[:k] + t
            odds[at] += self.passed_on(odds[at - 1])
        return odds

    def passed_on(self, odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + self.agree, 0) - np.logaddexp(odds, self.agree)

    def line_scores(self, evidence: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        """Probability that each line is good."""
        forward, backward = self.messages(evidence, n_lines)
        return sigmoid(forward + backward)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def fit_lines(features: np.ndarray, n_lines: np.ndarray, good: np.ndarray, steps: int = 300) -> LineModel:
    """Maximum-likelihood weights when all lines of a document carry its label.

    ``good`` holds 0 or 1 per document.  Documents count alike whatever their length.
    """
    label, weight = np.repeat(good, n_lines), np.repeat(1 / n_lines, n_lines)
    inner = np.ones(len(label), bool)
    inner[np.cumsum(n_lines) - n_lines] = False  # lines with a line before them
    at = np.flatnonzero(inner)
    theta = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        model = LineModel(theta[:-1], theta[-1])
        evidence = features @ model.weights
        forward, backward = model.messages(evidence, n_lines)
        slope = features.T @ (weight * (label - sigmoid(forward + backward)))
        before, here = forward[at - 1], evidence[at] + backward[at]
        alike, differ = np.logaddexp(before + here, 0) + model.agree, np.logaddexp(before, here)
        pull = weight[at] @ (1 - sigmoid(alike - differ))
        grad = np.append(slope, pull) / len(n_lines) - 1e-3 * theta
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]))


def blocks_of_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    block, held = [], 0
    for text in texts.cast(pa.large_binary()):
        text = text.as_py() or b""
        if block and held + len(text) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS, max_lines: int = TRAIN_LINES) -> LineModel:
    """Fit the model on at most ``max_docs`` labelled documents, and at most ``max_lines`` lines in a row of each.

    Takes ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, quality 0 or 1; other
    labels are ignored.  The sample follows from a hash of doc_id; only its features,
    not its texts, reach the driver.  With no usable label every line scores 0.5.
    """
    chosen = (labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            goods = batch.column(1).to_pylist()
            for text, good in zip(batch.column(0).cast(pa.large_binary()), goods):
                text = text.as_py() or b""
                _, bounds, n_lines = lines_of([text])
                skipped = max(0, int(n_lines[0]) - max_lines) // 2
                last = min(skipped + max_lines, int(n_lines[0]))
                features, _ = line_features([text[bounds[skipped]:bounds[last] - 1]])
                yield pa.RecordBatch.from_arrays([pa.array([good], pa.int32()), pa.array([features.tobytes()])], ["good", "features"])

    rows = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("quality").cast("int")).mapInArrow(run, "good int, features binary").toPandas())
    width = 3 * OWN_FEATURES + 1
    if rows.empty:
        return LineModel(np.zeros(width), 0.0)
    features = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["features"]]
    return fit_lines(np.vstack(features), np.array([len(f) for f in features]), rows["good"].to_numpy(float))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score double, n_good_lines, n_lines`` for every row of ``docs(doc_id, text)``.

    The score is the mean probability of the lines, weighted by their length; it lies
    between 0 and 1 for any text.  A null text counts as empty: one line without content.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, goods, counts = [], [], []
            for block in blocks_of_texts(batch.column(1)):
                data, bounds, n_lines = lines_of(block)
                good = model.line_scores(line_evidence(data, bounds, n_lines, model.weights), n_lines)
                first = np.cumsum(n_lines) - n_lines
                weight = np.diff(bounds)
                scores.append(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))
                goods.append(np.add.reduceat((good >= 0.5).astype(np.int64), first))
                counts.append(n_lines)
            if scores:
                columns = [batch.column(0), *(pa.array(np.concatenate(x)) for x in (scores, goods, counts))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "n_good_lines", "n_lines"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, score double, n_good_lines long, n_lines long"))
