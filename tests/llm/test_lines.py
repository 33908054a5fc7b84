"""Line dedup: candidates, edit distance and removal against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.lines import similar_lines, within_edits, without_repeated_lines


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é", "ab"]) + text[at + rng.randint(0, 1):]
    return text


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_distance_matches_plain_computation(spark, max_edits):
    rng = random.Random(max_edits)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(150)]
    pairs = [(a, changed(rng, a, rng.randint(0, 4))) for a in words] + list(zip(words, words[1:])) + [("", ""), ("a", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(within_edits(F.col("a"), F.col("b"), max_edits)).collect()]
    assert got == [edits(a, b) <= max_edits for a, b in pairs]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_no_similar_pair_is_missed(spark, max_edits):
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdefgh é", k=rng.randint(12, 40))) for _ in range(40)]
    lines = sorted({changed(rng, b, rng.randint(0, 3)) for b in base for _ in range(6)})
    df = spark.createDataFrame([(x,) for x in lines * 2], "line string").withColumn("code", F.xxhash64("line"))
    code = {r.line: r.code for r in df.distinct().collect()}
    got = {(r.src, r.dst) for r in similar_lines(df, max_edits).collect()}
    want = {tuple(sorted((code[a], code[b]))) for i, a in enumerate(lines) for b in lines[:i] if edits(a, b) <= max_edits}
    assert got == want and want


def test_repeats_go_and_the_rest_stays(spark):
    long = "this line is long enough to be compared"
    rows = [(3, f"{long}!\nshort\nshort\n", "a", 1), (1, f"intro of the first document\n{long}", "b", 2),
            (2, long, "c", 3), (4, None, "d", 4), (5, "", "e", 5), (None, long, "f", 6),
            (6, f"{long}?\nunlike anything else in here\n{long}", "g", 7), (7, f"{long} but with an ending", None, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, keep string, code int")
    out = without_repeated_lines(df)
    assert out.columns == df.columns
    got = {r.code: r.text for r in out.collect()}
    assert got == {1: "short\n", 2: rows[1][1], 3: "", 4: None, 5: "", 6: long,
                   7: "unlike anything else in here", 8: rows[7][1]}
    assert without_repeated_lines(df.union(df)).count() == 16
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_short_lines_go_if_they_are_equal(spark):
    rows = [(1, "And so.\n\nAnd so!\n \nx"), (2, "\nAnd so.\n \n\ny\nx"), (3, "And so.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(df).collect()}
    assert got == {1: rows[0][1], 2: "\n \n\ny", 3: ""}
