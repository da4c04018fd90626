"""Sigma clipping over bounded-size histograms, the models' only executor-side Python code."""

import math
import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIPPED_SCHEMA = (
    "kept bigint, removed bigint, rounds int, low bigint, high bigint, mean double"
)


def clip_histograms(
    values: pd.Series, counts: pd.Series, sigmas: pd.Series
) -> pd.DataFrame:
    """Sigma-clip a batch of histograms, each given as ascending integers and their counts."""
    results = [
        _sigma_clip(v.tolist(), n.tolist(), int(k))
        for v, n, k in zip(values, counts, sigmas)
    ]
    return pd.DataFrame(
        results, columns=["kept", "removed", "rounds", "low", "high", "mean"]
    )


def _sigma_clip(values: list[int], counts: list[int], sigmas: int) -> tuple:
    """Sigma-clip a histogram in exact integers, so rounding never drops a boundary value."""
    prefix_sums = [
        list(
            accumulate(
                (count * value**power for value, count in zip(values, counts)),
                initial=0,
            )
        )
        for power in range(3)
    ]
    start, stop, iterations = 0, len(values), 0
    while True:
        n, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
        scaled_limit = math.isqrt(sigmas**2 * (n * sum_squares - total**2))
        bounds = (
            bisect_left(
                values, total - scaled_limit, start, stop, key=lambda value: value * n
            ),
            bisect_right(
                values, total + scaled_limit, start, stop, key=lambda value: value * n
            ),
        )
        if bounds == (start, stop):
            return (
                n,
                prefix_sums[0][-1] - n,
                iterations,
                values[start],
                values[stop - 1],
                total / n,
            )
        (start, stop), iterations = bounds, iterations + 1
