"""SimHash fingerprints and Hamming links against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import hamming_links, near_duplicates


def slow_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vocab = [f"w{i}" for i in range(500)] + ["É", "ÉTÉ", "The"]
    texts = [" ".join(rng.choice(vocab, n)) for n in rng.integers(1, 300, 40)]
    for t in texts[:20]:  # near copies: one word differs
        words = t.split()
        words[len(words) // 2] = "changed"
        texts.append("\n".join(words))
    texts += ["", None, " \t\v ", "one two", "ONE\x0btwo", " nbsp em", texts[3], texts[3], "a " * 100_000]
    rows = [(i * 7 + 1, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()}
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = slow_components(prints, linked)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(set(groups.values())) < len(groups) - 5


@pytest.mark.parametrize("blocks, cell_rows", [(5, 1 << 16), (6, 1 << 16), (5, 50)])
def test_links_lose_no_group(spark, monkeypatch, blocks, cell_rows):
    monkeypatch.setattr("tidemark.llm.simhash.CELL_ROWS", cell_rows)
    rng = np.random.default_rng(2)
    centres = rng.integers(-2**63, 2**63, 30)
    codes = set()
    for c in centres:
        for _ in range(25):
            code = int(c)
            for b in rng.integers(0, 63, rng.integers(0, 7)):
                code ^= 1 << int(b)
            codes.add(code)
    codes = sorted(codes)
    links = hamming_links(spark.createDataFrame(list(enumerate(codes)), "node long, fp long"), 4, blocks)
    got = {r.node: r.component for r in connected_components(links).collect()}
    arr = np.array(codes).view(np.uint64)
    want = slow_components(range(len(codes)), [(i, int(j)) for i in range(len(codes))
                           for j in np.flatnonzero(np.bitwise_count(arr ^ arr[i]) <= 4) if i < j])
    assert {i: got.get(i, i) for i in range(len(codes))} == want


def test_components_of_long_paths_and_odd_edges(spark):
    path = [(i, i + 1) for i in range(60)] + [(100, 100), (None, 3), (200, 300), (300, 200), (250, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "src long, dst long")).collect()}
    assert got == {i: 0 for i in range(61)} | {200: 200, 250: 200, 300: 200}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
