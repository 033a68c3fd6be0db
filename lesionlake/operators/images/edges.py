"""Edge detection (Canny 1986) with thresholds derived from each image's median intensity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lesionlake.operators.images.color import to_grayscale_uint8
from lesionlake.operators.images.filters import (
    gaussian_blur,
    label_connected_components,
)
from lesionlake.operators.images.frames import Transform, take_unchecked


@dataclass(frozen=True)
class CannyEdges(Transform):
    """Compute an edge mask. The `low` and `high` thresholds are `spread_percent` below and above the median intensity."""

    spread_percent: int = 33

    columns = {"low": "INT", "high": "INT"}

    def apply(self, picture, row):
        gray = gaussian_blur(to_grayscale_uint8(picture), 3)
        median_ranks = [(gray.size + 1) // 2, gray.size // 2 + 1]
        twice_median = int(
            np.searchsorted(np.bincount(gray.ravel()).cumsum(), median_ranks).sum()
        )
        row["low"] = max(0, (100 - self.spread_percent) * twice_median // 200)
        row["high"] = min(255, (100 + self.spread_percent) * twice_median // 200)

        peaks = _non_max_suppression(gray, row["low"])
        if not (strong_edges := peaks > row["high"]).any():
            return strong_edges
        labels = label_connected_components(peaks > 0, diagonal=True)
        is_edge = np.zeros(labels.max() + 1, bool)
        is_edge[labels[strong_edges]] = True
        return take_unchecked(is_edge, labels)


def _non_max_suppression(gray: np.ndarray, low_threshold: int) -> np.ndarray:
    """Return the Sobel magnitude where it exceeds `low_threshold` and is a local maximum along the gradient, else 0."""
    padded = np.pad(gray, 1, mode="edge").astype(np.int16)
    dx = padded[:, 2:] - padded[:, :-2]
    dy = padded[2:] - padded[:-2]
    gx, gy = dx[:-2] + 2 * dx[1:-1] + dx[2:], dy[:, :-2] + 2 * dy[:, 1:-1] + dy[:, 2:]
    magnitude = np.abs(gx) + np.abs(gy)

    width = gray.shape[1]
    candidate_idx = np.flatnonzero(magnitude > low_threshold)
    gx, gy, candidate_mag = (
        array.take(candidate_idx).astype(np.int32) for array in (gx, gy, magnitude)
    )
    # tan(22.5 degrees) is sqrt(2) - 1, so the gradient direction can be quantised with integer arithmetic.
    is_horizontal = candidate_mag * candidate_mag < 2 * gx * gx
    is_vertical = candidate_mag * candidate_mag < 2 * gy * gy
    offset = np.where(
        is_horizontal, 1, width + 2 + np.where(is_vertical, 0, np.sign(gx * gy))
    )
    padded_mag = np.pad(magnitude, 1).ravel()
    padded_idx = candidate_idx + 2 * (candidate_idx // width) + width + 3
    is_peak = (candidate_mag > padded_mag[padded_idx - offset]) & (
        candidate_mag + (is_horizontal | is_vertical) > padded_mag[padded_idx + offset]
    )

    peaks = np.zeros(gray.size, np.int16)
    peaks[candidate_idx] = candidate_mag * is_peak
    return peaks.reshape(gray.shape)
