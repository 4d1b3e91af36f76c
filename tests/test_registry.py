"""Stored models: comparison on confirmed flows, explanations of their scores, and stored results."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from conftest import duck

from flowrank.operators import priority
from flowrank.plans import monitoring, registry
from flowrank.sources.outputs import latest_version, replaced


def probabilities(frame, rules) -> np.ndarray:
    """Scores of a pandas frame of raw flows, rule by rule."""
    total = np.zeros(len(frame))
    for conditions, value in rules:
        applies = np.ones(len(frame), bool)
        for c in conditions:
            v = frame[c["feature"]].astype(float).fillna(0).clip(-3e38, 3e38).astype(np.float32).astype(float)
            applies &= (v > c["above"]) if c["above"] is not None else True
            applies &= (v <= c["up_to"]) if c["up_to"] is not None else True
        total += value * applies
    return np.round(1 / (1 + np.exp(-total)), 6)


def average_precision(p: np.ndarray, y: np.ndarray) -> float | None:
    if not y.sum():
        return None
    return sum((p[y == 1] == v).sum() / y.sum() * y[p >= v].mean() for v in np.unique(p))


def test_grid_positions_are_computed_once_per_row(spark):
    grid = [i / 100 for i in range(101)]
    served = priority.served_priority(spark.createDataFrame([(0.505, 0.25), (0.1, 0.9), (1.0, 2.0)], "p double, vol double"),
                                      0.5, grid, grid, [10.0 * i for i in range(11)])
    # One count over each of the two grids, for the priority and for the decile, and one over the edges.
    assert served._jdf.queryExecution().optimizedPlan().toString().count("filter(") <= 5
    got = {r["p"]: (r["verdict"], r["priority"] and round(r["priority"], 6), r["decile"]) for r in served.collect()}
    assert got == {0.505: ("ALERT", 42.85, 5), 0.1: ("NORMAL", None, None), 1.0: ("ALERT", 100.0, 10)}
