"""Geometric transforms: resize, flip, rotate, shear and crop."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from lesionlake.operators.images.frames import Transform, take_unchecked

MODEL_INPUT_SIZE = 300

_BAND_ROWS = 32

# 0.5 plus an epsilon, so exact halves round up despite float32 accumulation error.
_ROUNDING_OFFSET = 0.5001


@dataclass(frozen=True)
class Resize(Transform):
    """Resize to a square with bilinear interpolation. With `antialias`, downsampling averages all source pixels."""

    size: int = MODEL_INPUT_SIZE
    antialias: bool = True

    def apply(self, image, row):
        transposed = image.astype(np.float32, order="C").swapaxes(1, 2)
        values = self._along_rows(self._along_rows(transposed).swapaxes(1, 2))
        values += _ROUNDING_OFFSET
        return values.astype(np.uint8)

    def _along_rows(self, values: np.ndarray) -> np.ndarray:
        channels, old_size, width = values.shape
        resized = np.empty((channels, self.size, width), np.float32)
        for target_rows, source_rows, weights in _build_resampling_blocks(
            old_size, self.size, self.antialias
        ):
            np.matmul(weights, values[:, source_rows], out=resized[:, target_rows])
        return resized


@lru_cache(maxsize=256)
def _build_resampling_blocks(
    old_size: int, new_size: int, antialias: bool
) -> list[tuple[slice, slice, np.ndarray]]:
    """Return the diagonal blocks of the resampling matrix for one axis; all other entries are zero."""
    scale = old_size / new_size
    support = max(1.0, scale) if antialias else 1.0
    blocks = []
    for start in range(0, new_size, _BAND_ROWS):
        centers = (np.arange(start, min(start + _BAND_ROWS, new_size)) + 0.5) * scale
        source_start = max(0, math.floor(centers[0] - support))
        source_stop = min(old_size, math.ceil(centers[-1] + support))
        weights = np.maximum(
            0,
            1
            - np.abs(np.arange(source_start, source_stop) + 0.5 - centers[:, None])
            / support,
        )
        weights /= weights.sum(axis=1, keepdims=True)
        blocks.append(
            (
                slice(start, start + _BAND_ROWS),
                slice(source_start, source_stop),
                weights.astype(np.float32),
            )
        )
    return blocks


@dataclass(frozen=True)
class Flip(Transform):
    """Flip horizontally ('hflip') or vertically ('vflip'), with probability `chance` if set and always otherwise."""

    direction: str
    chance: float | None = None

    def draws(self, rng):
        return (
            {}
            if self.chance is None
            else {self.direction: rng.chance(self.direction, self.chance)}
        )

    def apply(self, image, row):
        if self.chance is not None and not row[self.direction]:
            return image
        return np.flip(image, {"hflip": -1, "vflip": -2}[self.direction])


def _rotation_grid(
    shape: tuple[int, ...], degrees: float, center_x: float, center_y: float
):
    """Return the source x and y coordinates of each output pixel for a counter-clockwise rotation."""
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    x = np.arange(shape[-1], dtype=np.float32) - center_x
    y = np.arange(shape[-2], dtype=np.float32)[:, None] - center_y
    return (center_x + cos * x) - sin * y, (center_y + sin * x) + cos * y


def _reflected_neighbours(position: np.ndarray, size: int):
    """Return the lower index, upper index and upper interpolation weight of each position, using reflect padding."""
    period = max(2 * size - 2, 1)
    reflected = np.abs(position - period * np.rint(position / period))
    lower = reflected.astype(np.int32)
    return lower, np.minimum(lower + 1, size - 1), reflected - np.floor(reflected)


@dataclass(frozen=True)
class Rotate(Transform):
    """Rotate counter-clockwise about the centre, using bilinear interpolation and reflect padding."""

    degrees: float = 10.0

    def apply(self, image, row):
        channels, height, width = image.shape
        values = np.ascontiguousarray(image).reshape(channels, -1)
        rotated = np.full(image.shape, 0.5, np.float32)
        is_model_size = height == width == MODEL_INPUT_SIZE
        for indices, weights in (
            _cached_bilinear_taps(self.degrees)
            if is_model_size
            else _bilinear_taps(height, width, self.degrees)
        ):
            for channel, source_channel in zip(rotated, values):
                channel += take_unchecked(source_channel, indices) * weights
        return rotated.astype(np.uint8)


def _bilinear_taps(
    height: int, width: int, degrees: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flat indices and weights of the four source pixels of each rotated pixel."""
    x, y = _rotation_grid((height, width), degrees, width / 2, height / 2)
    left, right, right_weight = _reflected_neighbours(x, width)
    top, bottom, bottom_weight = _reflected_neighbours(y, height)
    for row_offset, row_weight in (
        (top * width, 1 - bottom_weight),
        (bottom * width, bottom_weight),
    ):
        for column, column_weight in ((left, 1 - right_weight), (right, right_weight)):
            yield (row_offset + column).astype(np.intp), row_weight * column_weight


@lru_cache(maxsize=2)
def _cached_bilinear_taps(degrees: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return cached taps for the model input size. Taps for other sizes are rarely reused and can be large."""
    return list(_bilinear_taps(MODEL_INPUT_SIZE, MODEL_INPUT_SIZE, degrees))


def _sample_nearest(image: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sample the nearest pixel to each position, rounding half up. Out-of-bounds positions are black."""
    channels, height, width = image.shape
    padded = np.zeros((channels, height + 2, width + 2), image.dtype)
    padded[:, 1:-1, 1:-1] = image
    indices = (x + 1.5).astype(np.int32)
    row_offsets = (y + 1.5).astype(np.int32)
    indices.clip(0, width + 1, out=indices)
    row_offsets.clip(0, height + 1, out=row_offsets)
    row_offsets *= width + 2
    indices += row_offsets
    return take_unchecked(padded.reshape(channels, -1), indices)


@dataclass(frozen=True)
class RandomRotate(Transform):
    """Rotate counter-clockwise by a uniformly sampled `angle`, with nearest-neighbour sampling and black fill."""

    max_degrees: float

    def draws(self, rng):
        return {"angle": rng.uniform("angle", -self.max_degrees, self.max_degrees)}

    def apply(self, image, row):
        _, height, width = image.shape
        return _sample_nearest(
            image,
            *_rotation_grid(
                image.shape, row["angle"], (width - 1) / 2, (height - 1) / 2
            ),
        )


@dataclass(frozen=True)
class RandomShear(Transform):
    """Shear horizontally about the middle row by a uniformly sampled `shear_angle`, with black fill."""

    max_degrees: float = 10.0

    def draws(self, rng):
        return {
            "shear_angle": rng.uniform("shear", -self.max_degrees, self.max_degrees)
        }

    def apply(self, image, row):
        _, height, width = image.shape
        y = np.arange(height)[:, None]
        x = np.arange(width) + math.tan(math.radians(row["shear_angle"])) * (
            y - (height - 1) / 2
        )
        return _sample_nearest(image, x, y)


@dataclass(frozen=True)
class RandomResizeCrop(Transform):
    """Resize to `enlarged`, then crop a square of side `size` at the random offset (`window_x`, `window_y`)."""

    size: int = MODEL_INPUT_SIZE
    enlarged: int = 345

    def draws(self, rng):
        return {
            column: rng.below(column, self.enlarged - self.size + 1).cast("int")
            for column in ("window_x", "window_y")
        }

    def apply(self, image, row):
        x, y = row["window_x"], row["window_y"]
        return Resize(self.enlarged).apply(image, row)[
            :, y : y + self.size, x : x + self.size
        ]
