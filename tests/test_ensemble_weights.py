"""Errors of weighted forecasts."""

import tracemalloc

import numpy as np

from orderlens.operators import forecast_eval


def test_errors_take_little_memory():
    """The same for many rows: never a number for each row and weight vector."""
    rng = np.random.default_rng(3)
    actual, predicted, weights = rng.random(10_000) + 1, rng.random((10_000, 4)), rng.random((1771, 4))
    total = np.zeros(len(weights))
    tracemalloc.start()
    forecast_eval._add_errors(total, actual, predicted, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    assert np.allclose(total[5], (abs(actual - predicted @ weights[5]) / actual).sum())
