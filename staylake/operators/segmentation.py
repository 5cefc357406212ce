"""Changepoint detection for count series using optimal partitioning."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENTS_SCHEMA = "array<struct<start: bigint, length: bigint, total: bigint>>"

# Costs within this tolerance are treated as ties, to absorb floating-point error.
COST_TOLERANCE = 1e-9


def segment_series(
    counts: Column, length: Column, min_length: int, penalty: float
) -> Column:
    """Split each row's series into segments, each with its start, length and total count.

    ``counts`` is a sorted, sparse array of (step, count) structs for steps 0 to ``length`` - 1;
    missing steps count as 0. Minimises the within-segment squared error of log(1 + count), plus
    ``penalty`` per changepoint. Ties are broken by the earliest final changepoint.
    """

    @F.arrow_udf(SEGMENTS_SCHEMA)
    def segment_batch(series: pa.Array, lengths: pa.Array) -> pa.Array:
        segmentations = []
        for points, series_length in zip(series, lengths.to_pylist()):
            steps, values = (field.to_numpy() for field in points.values.flatten())
            segmentations.append(
                _find_optimal_segments(
                    steps, values, series_length, min_length, penalty
                )
            )
        return pa.array(segmentations)

    return segment_batch(counts, length)


def _find_optimal_segments(
    steps: np.ndarray, counts: np.ndarray, length: int, min_length: int, penalty: float
) -> list[dict[str, int]]:
    # Within a run of zeros the cost is concave in the changepoint position, so an optimum lies near
    # an end of the run. Pruning the other candidates keeps an outlier step from inflating runtime.
    offsets = np.arange(-2 * min_length, 2 * min_length + 2)
    candidates = np.unique(
        (np.append(steps, [0, length])[:, None] + offsets).clip(0, length)
    )
    log_counts = np.log1p(counts)
    cum_counts, cum_logs, cum_squares = (
        np.append(0, values.cumsum())[np.searchsorted(steps, candidates)]
        for values in (counts, log_counts, log_counts**2)
    )

    min_costs = np.full(len(candidates), np.inf)
    min_costs[0] = 0
    backpointers = np.zeros(len(candidates), dtype=int)
    for end, n_starts in enumerate(
        np.searchsorted(candidates, candidates - min_length, side="right")
    ):
        if n_starts:
            explained = (cum_logs[end] - cum_logs[:n_starts]) ** 2 / (
                candidates[end] - candidates[:n_starts]
            )
            costs = (
                min_costs[:n_starts]
                + cum_squares[end]
                - cum_squares[:n_starts]
                - explained
                + penalty
            )
            min_costs[end] = costs.min()
            backpointers[end] = np.argmax(costs <= min_costs[end] + COST_TOLERANCE)

    segments = []
    end = len(candidates) - 1
    while end:
        start = backpointers[end]
        size = candidates[end] - candidates[start]
        total = cum_counts[end] - cum_counts[start]
        segments.append(
            {"start": int(candidates[start]), "length": int(size), "total": int(total)}
        )
        end = start
    return segments[::-1]
