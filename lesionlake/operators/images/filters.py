"""Single-channel neighbourhood operations shared by the lesion, edge and hair transforms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from lesionlake.operators.images.frames import Transform

# A structuring element is represented by the widths of its centred rows.
StructuringElement = Sequence[int]


def square_kernel(size: int) -> StructuringElement:
    return (size,) * size


def gaussian_blur(gray: np.ndarray, size: int) -> np.ndarray:
    """Apply a Gaussian blur with binomial weights and reflected borders, rounding half up once at the end."""
    shift = 2 * (size - 1)
    sums = np.pad(gray, size // 2, mode="reflect").astype(
        np.min_scalar_type(255 << shift)
    )
    for _ in range(size - 1):
        sums = sums[1:] + sums[:-1]
        sums = sums[:, 1:] + sums[:, :-1]
    return ((sums + (1 << shift) // 2) >> shift).astype(np.uint8)


@dataclass(frozen=True)
class GaussianBlur(Transform):
    """Blur a grayscale image with a square kernel of odd `size`."""

    size: int

    def apply(self, picture, row):
        return gaussian_blur(picture, self.size)


def dilate(channel: np.ndarray, kernel: StructuringElement) -> np.ndarray:
    """Return each pixel's neighbourhood maximum for a mask or uint8 channel, ignoring out-of-bounds positions."""
    (height, width), pad_y, pad_x = channel.shape, len(kernel) // 2, max(kernel) // 2
    padded = np.zeros((height + 2 * pad_y, width + 2 * pad_x), channel.dtype)
    padded[pad_y : pad_y + height, pad_x : pad_x + width] = channel
    shifted = [padded[:, x : x + width] for x in range(2 * pad_x + 1)]
    max_by_radius = [shifted[pad_x]]
    for radius in range(1, pad_x + 1):
        max_by_radius.append(
            reduce(
                np.maximum,
                (max_by_radius[-1], shifted[pad_x - radius], shifted[pad_x + radius]),
            )
        )
    return reduce(
        np.maximum,
        (
            max_by_radius[row_width // 2][y : y + height]
            for y, row_width in enumerate(kernel)
        ),
    )


def erode(channel: np.ndarray, kernel: StructuringElement) -> np.ndarray:
    return ~dilate(~channel, kernel)


def morphological_open(channel: np.ndarray, kernel: StructuringElement) -> np.ndarray:
    return dilate(erode(channel, kernel), kernel)


def morphological_close(channel: np.ndarray, kernel: StructuringElement) -> np.ndarray:
    return erode(dilate(channel, kernel), kernel)


def label_connected_components(mask: np.ndarray, *, diagonal: bool) -> np.ndarray:
    """Label the connected components of a mask from 1, in raster order of their first pixels. Background is 0.

    Uses union-find on horizontal runs: adjacent runs are merged into the earlier run until all adjacent runs
    share a root.
    """
    height, width = mask.shape
    stride = width + 1
    flat = np.zeros(height * stride + 1, bool)
    flat[1:].reshape(height, stride)[:, :width] = mask
    run_starts, run_ends = np.flatnonzero(flat[1:] != flat[:-1]).reshape(-1, 2).T

    # Of any two adjacent runs, one is always the other's leftmost neighbour in that row, so those edges suffice.
    pairs = []
    for row_offset in (-stride, stride):
        leftmost = np.searchsorted(
            run_ends, run_starts + row_offset - diagonal, side="right"
        )
        connected_runs = np.flatnonzero(
            leftmost < np.searchsorted(run_starts, run_ends + row_offset + diagonal)
        )
        pairs.append(np.stack([connected_runs, leftmost[connected_runs]]))
    edges = np.concatenate(pairs, axis=1)

    parent = np.arange(len(run_starts))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]

    labels = np.zeros(mask.shape, np.int32)
    labels[mask] = np.repeat(
        np.cumsum(parent == np.arange(len(parent)))[parent], run_ends - run_starts
    )
    return labels
