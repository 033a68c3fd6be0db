"""Transforms that write the current image, or a statistic computed from it, to an output column."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np

from lesionlake.operators.images.frames import Transform, to_channels_last

_LAYOUT_CHECKSUM_PERIOD = 251


class Record(Transform):
    """Write `value_fn(image)` to a column and pass the image through unchanged."""

    def __init__(
        self, column: str, data_type: str, value_fn: Callable[[np.ndarray], Any]
    ):
        self.columns = {column: data_type}
        self._column, self._measure = column, value_fn

    def apply(self, image, row):
        row[self._column] = self._measure(image)
        return image


def record_pixels(column: str) -> Record:
    return Record(column, "BINARY", lambda image: to_channels_last(image).tobytes())


def record_mask_count(column: str) -> Record:
    """Return a transform that records the number of nonzero pixels in a mask."""
    return Record(column, "BIGINT", np.count_nonzero)


def decode_tensor(row: Mapping) -> np.ndarray:
    """Decode the tensor that `TENSOR_BYTES` wrote to a row."""
    return np.frombuffer(row["tensor"], "<f4").reshape(row["shape"])


def _grid_cell_means(image: np.ndarray, grid_size: int) -> np.ndarray:
    """Average-pool each channel over a `grid_size` x `grid_size` grid of equal cells."""
    channels, height, width = image.shape
    strip_sums = image.reshape(channels, grid_size, -1, width).sum(
        axis=2, dtype=np.float32
    )
    return (
        strip_sums.reshape(channels, grid_size, grid_size, -1).sum(
            axis=3, dtype=np.float64
        )
        * grid_size**2
        / (height * width)
    )


def _layout_checksum(tensor: np.ndarray) -> float:
    """Compute a position-weighted mean of squares that changes if channels, rows or columns are permuted."""
    weights = np.resize(np.arange(1.0, _LAYOUT_CHECKSUM_PERIOD + 1), tensor.size)
    return np.square(tensor, dtype=np.float64).ravel() @ weights / tensor.size


PIXELS = record_pixels("pixels")
SIZE = (
    Record("height", "INT", lambda image: image.shape[-2]),
    Record("width", "INT", lambda image: image.shape[-1]),
)
FRAME = (*SIZE, PIXELS)
MEAN_VALUE = Record("mean_value", "DOUBLE", lambda image: image.mean(dtype=np.float64))

SHAPE = Record("shape", "ARRAY<INT>", np.shape)
TENSOR = (SHAPE, Record("tensor", "ARRAY<FLOAT>", np.ravel))
# Serialised as little-endian float32 bytes, which are much faster to write and read than an array column.
TENSOR_BYTES = (
    SHAPE,
    Record(
        "tensor", "BINARY", lambda tensor: tensor.astype("<f4", copy=False).tobytes()
    ),
)
MIN_MAX = (
    Record("min_value", "DOUBLE", lambda tensor: float(tensor.min())),
    Record("max_value", "DOUBLE", lambda tensor: float(tensor.max())),
)
LAYOUT_CHECKSUM = Record("layout_check", "DOUBLE", _layout_checksum)
EDGE_SHARE = Record(
    "edge_share", "DOUBLE", lambda tensor: tensor[3].mean(dtype=np.float64)
)
CHANNEL_MEANS = Record(
    "channel_means",
    "ARRAY<DOUBLE>",
    lambda tensor: tensor.mean(axis=(1, 2), dtype=np.float64),
)
QUADRANT_MEANS = Record(
    "quadrant_means",
    "ARRAY<DOUBLE>",
    lambda tensor: _grid_cell_means(tensor, 2).ravel(),
)
BLOCK_MEANS = Record(
    "block_means",
    "ARRAY<DOUBLE>",
    lambda image: _grid_cell_means(image, 3).mean(axis=0).ravel(),
)
