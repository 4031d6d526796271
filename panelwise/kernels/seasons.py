"""Forecast the weekly counts of a single item."""

import numpy as np
import pyarrow as pa

WEEKS_PER_YEAR = 52

_SMOOTHING_KERNEL = np.array([1, 2, 3, 4, 3, 2, 1])

# The level shift, in standard errors, that marks a change point, and the share of variance seasonality must explain.
_CHANGE_POINT_THRESHOLD = 3.5
_SEASONALITY_THRESHOLD = 0.4


def forecast_batch(histories: pa.Array, n_weeks: int) -> pa.Array:
    """Forecast the next ``n_weeks`` (at most one year) for each series of weekly counts."""
    forecasts = [
        _forecast_series(np.array(counts, float), n_weeks)
        for counts in histories.to_pylist()
    ]
    return pa.array(forecasts, pa.list_(pa.float64()))


def _forecast_series(counts: np.ndarray, n_weeks: int) -> np.ndarray:
    """Rescale last year's smoothed counts if the series is seasonal, else use the mean since the last change point."""
    if len(counts) >= WEEKS_PER_YEAR + len(_SMOOTHING_KERNEL):
        smoothed = np.convolve(counts, _SMOOTHING_KERNEL, "same") / np.convolve(
            np.ones(len(counts)), _SMOOTHING_KERNEL, "same"
        )
        predicted = smoothed[:-WEEKS_PER_YEAR]
        observed = counts[WEEKS_PER_YEAR:]
        if ((observed - predicted) ** 2).mean() < (
            1 - _SEASONALITY_THRESHOLD
        ) * observed.var():
            return (
                smoothed[-WEEKS_PER_YEAR:][:n_weeks]
                * (observed.sum() + 1)
                / (predicted.sum() + 1)
            )
    return np.full(n_weeks, _trim_to_last_change_point(counts).mean())


def _trim_to_last_change_point(counts: np.ndarray) -> np.ndarray:
    """Return the counts since the last change point, using binary segmentation on variance-stabilizing square roots."""
    if len(counts) < 8:
        return counts
    sqrt_counts = np.sqrt(counts)
    splits = np.arange(1, len(counts) - 3)
    noise_std = max(0.5, np.diff(sqrt_counts).std() / np.sqrt(2))
    cusum = (
        np.abs(np.cumsum(sqrt_counts - sqrt_counts.mean())[splits - 1])
        / np.sqrt(splits * (1 - splits / len(counts)))
        / noise_std
    )
    return (
        _trim_to_last_change_point(counts[splits[cusum.argmax()] :])
        if cusum.max() > _CHANGE_POINT_THRESHOLD
        else counts
    )
