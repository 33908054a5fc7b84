"""Mix the documents of several sources to target sizes.

A source's budget is met as a subset-sum problem over document lengths: its
documents are counted by exact length, most of the budget is dealt out in
proportion to those counts, and a bounded-knapsack search closes the rest to the
word.  The plan per source then depends on how many lengths there are, not on how
many documents, and which documents fill it follows from a seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.storage import stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 2
KNAPSACK_WORDS = 1 << 15   # what the search closes; the rest is dealt out in proportion
RANK_BUCKETS = 12          # bits of the seeded order that are counted before any ranking


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sources: DataFrame, share: float = 1.5, max_copies: int = MAX_COPIES) -> DataFrame:
    """Split ``share`` times the total size among ``sources(source, source_size, weight)`` by weight.

    No target exceeds ``max_copies`` times its source's size; what a source can't take
    goes to the others by weight.  Sources fill up in the order of size per weight, so
    one pass over running sums finds the level at which the rest share evenly.
    Adds ``target double``.  One row per source passes through a single window.
    """
    cap = F.col("source_size") * F.lit(float(max_copies))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = F.greatest(left / open_weight, F.lit(0.0))   # words per weight if all earlier sources are full
    levels = (sources.withColumn("_place", F.row_number().over(by_ratio)).withColumn("_level", level)
              .withColumn("_open", F.col("_level") * F.col("weight") <= cap))
    # Sources with the same size per weight are told apart by their place: the first open one has the level for all after it.
    first_open = F.min(F.when(F.col("_open"), F.struct("_place", "_level"))).over(everything)
    return (levels.withColumn("target", F.least(cap, F.coalesce(first_open["_level"] * F.col("weight"), cap)))
            .drop("_place", "_level", "_open"))


def closing_counts(sizes: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, at most ``spare``, to sum to ``budget`` or just below.

    Reachable sums are bits of one integer; each step offers a bundle of equal
    documents, and bundles double so that every count up to ``spare`` can be made.
    """
    full, reach, steps = (1 << (budget + 1)) - 1, 1, []
    for k in np.flatnonzero((spare > 0) & (sizes <= budget)):
        left, bundle = int(min(spare[k], budget // sizes[k])), 1
        while left and not reach >> budget & 1:
            bundle = min(bundle, left)
            steps.append((k, bundle, reach))
            reach |= reach << bundle * int(sizes[k]) & full
            left, bundle = left - bundle, bundle * 2
    counts, at = np.zeros(len(sizes), np.int64), reach.bit_length() - 1
    for k, bundle, before in reversed(steps):
        if not before >> at & 1:
            counts[k] += bundle
            at -= bundle * int(sizes[k])
    return counts


def fit_budget(sizes: np.ndarray, counts: np.ndarray, target: float, max_copies: int) -> tuple[int, np.ndarray]:
    """Copies that every document gets, and how many documents of each size get one more."""
    total = int(sizes @ counts)
    copies = min(max_copies, int(target // total)) if total else 0
    budget = int(target) - copies * total if copies < max_copies else 0
    share = counts * (budget / total) if total else counts * 0.0
    more = np.floor(share).astype(np.int64)
    left = budget - int(sizes @ more)
    for k in np.argsort(np.floor(share) - share, kind="stable"):  # largest remainders first
        if left <= KNAPSACK_WORDS:
            break
        if more[k] < counts[k] and sizes[k] <= left:
            more[k] += 1
            left -= int(sizes[k])
    return copies, more + closing_counts(sizes, counts - more, max(left, 0))


def mix(sized: DataFrame, targets: DataFrame, seed: int = 42, max_copies: int = MAX_COPIES) -> DataFrame:
    """Choose how often the mix repeats each document so that every source meets its target.

    Takes ``sized(doc_id long, source string, size long)`` and ``targets(source, target
    double)``; adds ``target`` and ``copies int``, from 0 to ``max_copies``.  A source's
    documents appear equally often, give or take one; the seed decides who is first, so
    reruns agree.  Null is a source like any other; a source without a target gets no
    copies, and documents of size 0 are in the mix as often as their source is on average.
    A source misses its target by more than a word only if its lengths can't sum to it.
    """
    by_size = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    same_source = by_size["source"].eqNullSafe(targets["source"])

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        copies, more = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), rows["target"].iloc[0], max_copies)
        return rows.assign(copies=copies, more=more)[["source", "size", "n", "target", "copies", "more"]]

    plans = (by_size.join(targets, same_source).select(by_size["source"], "size", "n", "target")
             .groupBy("source").applyInPandas(plan, "source string, size long, n long, target double, copies int, more long"))
    plans = stage(plans, "mix-plan")

    # Who gets the extra copy: whole buckets of the seeded order, then a ranking inside one bucket.
    rank = F.xxhash64(F.lit(seed), F.col("doc_id"))
    keyed = (sized.select("doc_id", F.col("source").alias("_source"), F.col("size").alias("_size"), rank.alias("_rank"))
             .withColumn("_bucket", F.shiftright("_rank", 64 - RANK_BUCKETS)))
    chosen = (keyed.join(plans, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_size") == F.col("size")), "left")
              .select("doc_id", "_source", "_size", "_rank", "_bucket", "n", "target", "copies", "more"))
    open_groups = chosen.filter("more > 0 and more < n")
    key = ["_source", "_size"]
    buckets = open_groups.groupBy(*key, "_bucket").agg(F.count("*").alias("_in"), F.min("more").alias("_more"))
    running = F.sum("_in").over(Window.partitionBy(*key).orderBy("_bucket"))
    edge = (buckets.withColumn("_before", running - F.col("_in")).filter("_before < _more")
            .select(F.col("_source").alias("s"), F.col("_size").alias("z"), F.col("_bucket").alias("b"), "_before", "_in"))
    reached = open_groups.join(edge, F.col("_source").eqNullSafe(F.col("s")) & (F.col("_size") == F.col("z"))
                               & (F.col("_bucket") == F.col("b"))).drop("s", "z", "b")
    whole = reached.filter("_before + _in <= more").select("doc_id")
    place = F.row_number().over(Window.partitionBy(*key, "_bucket").orderBy("_rank", "doc_id"))
    partly = (reached.filter("_before + _in > more").withColumn("_place", place)
              .filter("_before + _place <= more").select("doc_id"))
    extra = (whole.unionByName(partly).unionByName(chosen.filter("more = n").select("doc_id"))
             .withColumn("_extra", F.lit(1)))
    return (chosen.join(extra, "doc_id", "left")
            .select("doc_id", F.col("_source").alias("source"), F.col("_size").alias("size"), "target",
                    (F.coalesce("copies", F.lit(0)) + F.coalesce("_extra", F.lit(0))).alias("copies")))
