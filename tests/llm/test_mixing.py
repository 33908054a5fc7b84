"""Targets, budgets and the choice of documents in a mix."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.jobs import mixed_copies
from tidemark.llm.mixing import closing_counts, fit_budget, mix, weighted_targets


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(0, 3)), max_size=5, unique_by=lambda x: x[0]), st.integers(0, 60))
def test_closing_counts_is_the_best_subset_sum(items, budget):
    sizes, spare = (np.array([x[i] for x in items], np.int64) for i in (0, 1))
    sums = {0}
    for size, n in items:
        sums = {s + size * k for s in sums for k in range(n + 1)}
    got = closing_counts(sizes, spare, budget)
    assert (got <= spare).all() and (got >= 0).all()
    assert int(sizes @ got) == max(s for s in sums if s <= budget)


def test_fit_budget_repeats_whole_source_then_a_part():
    copies, more = fit_budget(np.array([1, 5, 900]), np.array([10, 20, 400]), 1.25 * 360_110, 2)
    assert copies == 1
    assert abs(360_110 + np.array([1, 5, 900]) @ more - 1.25 * 360_110) <= 1


def reshared(sizes, weights, share):
    """Targets by handing the excess of full sources round until none is above its limit."""
    targets, full, rest = {}, set(), share * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in full]
        pot = rest - sum(2 * sizes[s] for s in full)
        targets = {s: 2 * sizes[s] if s in full else pot * weights[s] / sum(weights[f] for f in free) for s in sizes}
        over = {s for s in free if targets[s] > 2 * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 2.0])
def test_targets_match_repeated_resharing(spark, share):
    sizes = {"a": 10, "b": 500, "c": 90, "d": 1000, "e": 3, None: 400}
    weights = dict(zip(sizes, [3, 1, 2, 3, 1, 2]))
    df = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight int")
    got = {r.source: r.target for r in weighted_targets(df, share).collect()}
    assert got == pytest.approx(reshared(sizes, weights, share))


@pytest.mark.parametrize("sizes", [
    {"a": 300, "b": 100, "c": 200},                    # the same size per weight throughout
    {"a": 100, "b": 100},
    dict.fromkeys("abcdefg", 100),
    {"a": 30, "b": 10, "c": 500, "d": 500, None: 500},  # ties among the full and among the open sources
])
def test_targets_of_sources_that_tie(spark, sizes):
    weights = dict(zip(sizes, [3, 1, 2] * 3))
    df = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight int")
    got = {r.source: r.target for r in weighted_targets(df).collect()}
    assert got == pytest.approx(reshared(sizes, weights, 1.5))


def test_whole_texts_of_equal_sources_are_mixed(spark):
    docs = spark.createDataFrame([(i, "one two  three\tfour " * (i % 5), "abc"[i % 3]) for i in range(60)], "doc_id long, text string, source string")
    got = mixed_copies(docs).collect()
    assert sum(r.copies * r["size"] for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got), abs=12)
    by_source = {s: sum(r.copies * r["size"] for r in got if r.source == s) for s in "abc"}
    assert by_source == pytest.approx({r.source: r.target for r in got}, abs=4)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(3)
    rows = [(i, ["big", "big", "small", None][i % 4], int(n)) for i, n in enumerate(rng.integers(0, 40, 4000))]
    rows += [(10_000 + i, "copies", 7) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    total = {s: sum(r[2] for r in rows if r[1] == s) for s in ("big", "small", "copies", None)}
    want = {"big": 0.4 * total["big"], "small": 1.6 * total["small"], "copies": 0.5 * total["copies"], None: 2.0 * total[None]}
    targets = spark.createDataFrame(list(want.items()), "source string, target double")
    got = {r.doc_id: r for r in mix(sized, targets).collect()}
    assert len(got) == len(rows)
    for source, target in want.items():
        mine = [r for r in got.values() if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - target) <= (7 if source == "copies" else 1)
        assert max(r.copies for r in mine) - min(r.copies for r in mine) <= 1
    assert {i: r.copies for i, r in got.items()} == {r.doc_id: r.copies for r in mix(sized.repartition(3), targets).collect()}


def test_mix_of_nothing_and_without_target(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    targets = spark.createDataFrame([("a", 5.0)], "source string, target double")
    assert mix(none, targets).count() == 0
    alone = spark.createDataFrame([(1, "b", 5), (2, "a", 0)], "doc_id long, source string, size long")
    assert {r.doc_id: r.copies for r in mix(alone, targets).collect()}[1] == 0
