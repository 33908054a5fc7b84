"""Exact top-k search by weighted sum over a bit-sliced index.

Each quantised component is stored as slices: one bitmap per binary digit, one bit per
row.  A query adds the slices, shifted by the digits of its weights, with bitwise
adders, which yields the slices of every row's score at once.  The best rows are then
read off from the most significant slice down.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import in_parts, search_parts, usable_vectors
from tidemark.operators.storage import stage

SCALE = 256
BLOCK_ROWS = 1 << 13
LARGEST = 1 << 50   # of a quantised component: sums over any realistic length then fit a long


def slices_of(values: np.ndarray) -> np.ndarray:
    """Bitmaps (component, digit, word) of non-negative ``values`` (row, component)."""
    digits = max(1, int(values.max()).bit_length())
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((values.shape[1], rows), np.int64)
    padded[:, :len(values)] = values.T
    return np.stack([np.packbits((padded >> digit & 1).astype(np.uint8), axis=-1, bitorder="little")
                     for digit in range(digits)], axis=1).view(np.uint64)


def add_slices(slices: np.ndarray, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Slices of the sum of components times ``weights``, and what to subtract from that sum.

    A negative weight counts the inverted component instead.  Bitmaps of equal value are
    added three at a time: a full adder leaves one bitmap and carries one to the next value.
    """
    width, digits, words = slices.shape
    negative = weights < 0
    size = np.abs(weights)
    flip = np.where(negative, ~np.uint64(0), np.uint64(0))
    surplus = int(size[negative].sum()) * ((1 << digits) - 1)
    bit = np.arange(max(1, int(size.max()).bit_length()))
    component, shift = np.nonzero(size[:, None] >> bit & 1)
    total, carried, value = [], [], 0
    while carried or value < len(bit) + digits:
        own = (value - shift >= 0) & (value - shift < digits)
        pile = slices[component[own], (value - shift)[own]] ^ flip[component[own], None]
        pile = np.concatenate([pile, *carried]) if carried else pile
        carried = []
        while len(pile) > 1:
            third = len(pile) // 3
            if third:
                a, b, c = pile[:third], pile[third:2 * third], pile[2 * third:3 * third]
                half = a ^ b
                carried.append(a & b | c & half)
                pile = np.concatenate([half ^ c, pile[3 * third:]])
            else:
                carried.append(pile[:1] & pile[1:])
                pile = pile[:1] ^ pile[1:]
        total.append(pile[0] if len(pile) else np.zeros(words, np.uint64))
        value += 1
    return total, surplus


def rows_in(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` allowed rows of largest total; among equals at the boundary, the first rows."""
    sure, maybe = np.zeros_like(allowed), allowed
    for digit in reversed(total):
        ahead = maybe & digit
        n = int(np.bitwise_count(sure).sum() + np.bitwise_count(ahead).sum())
        if n > k:
            maybe = ahead
        else:
            sure, maybe = sure | ahead, maybe & ~digit
            if n == k:
                return rows_in(sure)
    first = rows_in(sure)
    return np.concatenate([first, rows_in(maybe)[:k - len(first)]])


def exact_top_k(table: DataFrame, is_query, k: int, scale: int = SCALE) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product of quantised vectors.

    Takes ``vec_id`` (unique) and ``embedding``; a component x becomes floor(scale * x).
    ``is_query`` is a condition on vec_id.  Returns ``query_id long, rank int, vec_id long,
    score long``, best first, ties to the smaller vec_id; all candidates if there are fewer.
    Vectors that are null, empty, or hold null or non-finite components take no part.  Only
    vectors of equal length are compared.  The job fails if a component reaches 2^50 after
    scaling or if a score to return does not fit a long.
    """
    digits = F.transform("vector", lambda x: F.when(F.abs(x) * scale < LARGEST, F.floor(x * F.lit(float(scale))))
                         .otherwise(F.raise_error(F.lit("a vector component is too large to be quantised")).cast("long")))
    vectors = usable_vectors(table).select("vec_id", digits.alias("vector"))
    dealt, parts = in_parts(vectors, BLOCK_ROWS)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values = np.stack(rows["vector"].to_numpy())
        lowest = int(values.min())
        return pd.DataFrame({"width": rows["width"].iloc[:1], "part": rows["part"].iloc[:1], "lowest": [lowest],
                             "ids": [rows["vec_id"].to_numpy().tobytes()], "slices": [slices_of(values - lowest).tobytes()]})

    def found(block: pd.Series, query_ids: np.ndarray, queries: np.ndarray):
        ids = np.frombuffer(block["ids"], np.int64)
        words = -(-len(ids) // 64)
        slices = np.frombuffer(block["slices"], np.uint64).reshape(int(block["width"]), -1, words)
        everyone = np.zeros(words * 64, np.uint8)
        everyone[:len(ids)] = 1
        out = []
        for query_id, weights in zip(query_ids, queries):
            total, surplus = add_slices(slices, weights)
            others = everyone.copy()
            own = np.searchsorted(ids, query_id)
            if own < len(ids) and ids[own] == query_id:
                others[own] = 0
            rows = top_rows(total, np.packbits(others, bitorder="little").view(np.uint64), k)
            offset = int(block["lowest"]) * int(weights.sum()) - surplus
            number = np.int64 if max(len(total), offset.bit_length()) < 62 else object  # Python's integers have no largest one
            score = np.zeros(len(rows), number)
            for value, digit in enumerate(total):
                score += (digit[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64).astype(number) << value
            score += offset
            if number is object:
                if any(abs(x) >= 1 << 63 for x in score):
                    raise OverflowError("the score of two vectors does not fit a long")
                score = score.astype(np.int64)
            out.append((np.full(len(rows), query_id), ids[rows], score))
        return (np.concatenate(x) for x in zip(*out))

    index = stage(dealt.groupBy("width", "part").applyInPandas(
        build, "width int, part int, lowest long, ids binary, slices binary"), "bit-slices")
    return search_parts(index, vectors.filter(is_query), parts, found, k, "long")
