"""Simplified layers: neighbours that shared a border still do."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.operators.topology import simplified_ring, simplify_layers


def wavy_grid(n=3, steps=24):
    """Square regions whose common borders wave; every other one runs the other way round."""
    rng = np.random.default_rng(4)
    sides = {}

    def side(a, b):
        key = min(a, b), max(a, b)
        if key not in sides:
            t = np.linspace(0, 1, steps + 1)[:, None]
            line = np.array(key[0]) * (1 - t) + np.array(key[1]) * t
            line[1:-1] += rng.normal(0, 0.02, (steps - 1, 2))
            sides[key] = [tuple(map(float, p)) for p in line]
        return sides[key] if a < b else sides[key][::-1]

    cells = {}
    for i in range(n):
        for j in range(n):
            corners = [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j)]
            ring = [p for a, b in zip(corners, corners[1:]) for p in side(a, b)]  # corners occur twice in a row
            cells[f"{i}{j}"] = ring if (i + j) % 2 else ring[::-1]
    return cells


def area(ring):
    x, y = np.array(ring).T
    return abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def test_points_within_tolerance_go():
    ring = np.array([(0, 0), (1, 0.005), (2, 0), (2, 2), (1, 2.5), (0, 2), (0, 0)], float)
    assert simplified_ring(ring, [], 0.01).tolist() == [[0, 0], [2, 0], [2, 2], [1, 2.5], [0, 2], [0, 0]]
    assert simplified_ring(ring, [2], 10).tolist() == [[2, 0], [2, 0]]
