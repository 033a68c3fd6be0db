"""Detect thin dark hairs and remove them by inpainting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from lesionlake.operators.images.color import to_grayscale_uint8
from lesionlake.operators.images.filters import (
    morphological_close,
    dilate,
    square_kernel,
)
from lesionlake.operators.images.frames import (
    Transform,
    apply_transforms,
    take_unchecked,
    to_bytes,
)

# Inpainting gathers about 1 KB per pixel, so large fronts are processed in chunks.
_PIXELS_PER_CHUNK = 1024


@dataclass(frozen=True)
class Blackhat(Transform):
    """Highlight thin dark lines by subtracting the grayscale image from its closing with a square kernel."""

    size: int = 9

    def apply(self, image, row):
        gray = to_grayscale_uint8(image)
        return morphological_close(gray, square_kernel(self.size)) - gray


@dataclass(frozen=True)
class HairMask(Transform):
    """Mask the pixels of a black-hat image above `threshold`, then dilate with a 3x3 kernel."""

    threshold: int = 10

    def apply(self, image, row):
        return dilate(image > self.threshold, square_kernel(3))


@dataclass(frozen=True)
class RemoveHair(Transform):
    """Inpaint the hair mask from the surrounding skin. `kept_sum` is the sum of all unmasked pixel values."""

    radius: int = 3

    columns = {"filled_pixels": "BIGINT", "kept_sum": "BIGINT"}

    def apply(self, image, row):
        image = to_bytes(image)
        hair_mask = apply_transforms(image, row, [Blackhat(), HairMask()])
        row["filled_pixels"] = np.count_nonzero(hair_mask)
        if 0 < row["filled_pixels"] < hair_mask.size:
            image = inpaint(image, hair_mask, self.radius)
        row["kept_sum"] = int((image * ~hair_mask).sum())
        return image


def inpaint(image: np.ndarray, mask: np.ndarray, radius: int) -> np.ndarray:
    """Inpaint `mask` from its boundary inward by fast marching (Telea 2004), advancing a whole front at a time."""
    buffer = _InpaintBuffer(image, mask, radius)
    front = np.flatnonzero(_zero_pad(mask & dilate(~mask, (1, 3, 1)), radius))
    while front.size:
        buffer.fill(front)
        front = buffer.unfilled_neighbours(front)
    return buffer.picture()


def _zero_pad(planes: np.ndarray, padding: int) -> np.ndarray:
    """Zero-pad the last two axes by `padding` on each side."""
    *channels, height, width = planes.shape
    padded = np.zeros(
        (*channels, height + 2 * padding, width + 2 * padding), planes.dtype
    )
    padded[..., padding : padding + height, padding : padding + width] = planes
    return padded


@cache
def _disc(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the x and y offsets of a pixel's neighbours within `radius`, and their distance weights."""
    dy, dx = np.mgrid[-radius : radius + 1, -radius : radius + 1].reshape(2, -1)
    in_disc = (0 < dx * dx + dy * dy) & (dx * dx + dy * dy <= radius * radius)
    offsets = np.float32([dx[in_disc], dy[in_disc]])
    return offsets, np.hypot(*offsets) ** -3


class _InpaintBuffer:
    """Working state for inpainting. The image is padded and flattened, so each neighbour is at a fixed offset.

    Only pixels within `radius` of the mask are read, so values and gradients are stored for those pixels only.
    """

    def __init__(self, image: np.ndarray, mask: np.ndarray, radius: int):
        self._margin = radius
        self._stride = mask.shape[1] + 2 * radius
        self._sides = np.array([[-1], [1], [-self._stride], [self._stride]])
        self._offsets, self._nearness = _disc(radius)
        dx, dy = self._offsets.astype(np.intp)
        self._disc = dy * self._stride + dx

        is_known = _zero_pad(~mask, radius).ravel()
        known_pixels = image * ~mask
        padded_mask = _zero_pad(mask, radius)
        self._unfilled = padded_mask.ravel()
        self._hole = np.flatnonzero(padded_mask)
        self._arrival = np.where(is_known, np.float32(0), np.float32(np.inf))
        self._range = (
            (image | to_bytes(mask)).min(axis=(1, 2)),
            known_pixels.max(axis=(1, 2)),
        )

        self._bytes = _zero_pad(known_pixels, radius).reshape(3, -1)
        active_indices = np.flatnonzero(
            dilate(padded_mask, square_kernel(2 * radius + 1))
        )
        self._slots = np.empty(is_known.size, np.intp)
        self._slots[active_indices] = np.arange(active_indices.size)
        planes = np.empty((3, 3, active_indices.size), np.float32)
        planes[0] = take_unchecked(self._bytes, active_indices)
        for gradient, stride in zip(planes[1:], (1, self._stride)):
            # Out-of-bounds indices wrap around into the padding, which is never marked as known.
            after = active_indices + stride
            before = active_indices - stride
            np.subtract(
                take_unchecked(self._bytes, after),
                take_unchecked(self._bytes, before),
                out=gradient,
                dtype=np.float32,
            )
            gradient *= (
                take_unchecked(is_known, after) & take_unchecked(is_known, before)
            ) * np.float32(0.5)
        self._value_and_slopes = np.ascontiguousarray(planes.transpose(2, 0, 1))

    def fill(self, front: np.ndarray) -> None:
        """Inpaint a front in bounded chunks, marking it known only at the end so chunking cannot affect the result."""
        chunks = (
            front[start : start + _PIXELS_PER_CHUNK]
            for start in range(0, front.size, _PIXELS_PER_CHUNK)
        )
        values, arrival_times = map(np.concatenate, zip(*map(self._estimate, chunks)))
        self._value_and_slopes[self._slots[front], 0] = values
        self._arrival[front], self._unfilled[front] = arrival_times, False

    def _estimate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pixel's weighted mean of extrapolations from its known neighbours, and its arrival time.

        Weights favour neighbours that are close, lie along the front's normal and have a similar arrival time.
        """
        arrival_times, normal = self._advance(indices)
        neighbours = indices[:, None] + self._disc
        weights = (np.abs(normal.T @ self._offsets) + 0.01) * self._nearness
        weights /= 1 + np.abs(self._arrival[neighbours] - arrival_times[:, None])
        weights /= weights.sum(axis=1, keepdims=True)
        coefficients = np.stack(
            [weights, *(-weights * offset for offset in self._offsets)], axis=2
        )
        values_and_gradients = self._value_and_slopes.take(
            self._slots.take(neighbours), axis=0
        )
        estimate = coefficients.reshape(
            len(indices), 1, -1
        ) @ values_and_gradients.reshape(len(indices), -1, 3)
        return estimate[:, 0].clip(*self._range), arrival_times

    def unfilled_neighbours(self, indices: np.ndarray) -> np.ndarray:
        neighbours = (indices + self._sides).ravel()
        return np.unique(neighbours[self._unfilled[neighbours]])

    def picture(self) -> np.ndarray:
        interior = slice(self._margin, -self._margin)
        self._bytes[:, self._hole] = to_bytes(
            self._value_and_slopes[self._slots[self._hole], 0].T
        )
        return self._bytes.reshape(3, -1, self._stride)[:, interior, interior].copy()

    def _advance(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the arrival time and propagation direction of a unit-speed front at each pixel."""
        left, right, above, below = self._arrival[indices + self._sides]
        time_x = np.minimum(left, right)
        time_y = np.minimum(above, below)
        delta = np.minimum(np.abs(time_x - time_y), 1)
        arrival_times = (
            np.minimum(time_x, time_y) + (delta + np.sqrt(2 - delta * delta)) / 2
        )
        return arrival_times, np.minimum([right, below], arrival_times) - np.minimum(
            [left, above], arrival_times
        )
