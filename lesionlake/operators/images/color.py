"""Colour and lighting transforms."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from lesionlake.operators.images.frames import Transform, take_unchecked, to_bytes

# Luma weights for R, G and B, in thousandths (ITU-R BT.601).
GRAY_WEIGHTS_PER_MILLE = (299, 587, 114)

# Linear sRGB to CIE XYZ under D65.
_RGB_TO_XYZ = np.array(
    [
        [0.412453, 0.357580, 0.180423],
        [0.212671, 0.715160, 0.072169],
        [0.019334, 0.119193, 0.950227],
    ]
)
_TO_RELATIVE_XYZ = (_RGB_TO_XYZ / _RGB_TO_XYZ.sum(axis=1, keepdims=True)).astype(
    np.float32
)
_FROM_RELATIVE_XYZ = np.linalg.inv(_TO_RELATIVE_XYZ)
_LAB_DELTA = 6 / 29
_SRGB_LEVELS = np.arange(256) / 255
_GRAY_WEIGHTS = np.array(GRAY_WEIGHTS_PER_MILLE, np.float32) / 1000


def _srgb_to_linear(srgb: np.ndarray) -> np.ndarray:
    return np.where(srgb > 0.04045, ((srgb + 0.055) / 1.055) ** 2.4, srgb / 12.92)


# Lookup tables for the sRGB transfer function and its inverse.
_LINEAR_LUT_SIZE = 2**16
_SRGB_TO_LINEAR_LUT = _srgb_to_linear(_SRGB_LEVELS).astype(np.float32)
_SRGB_BIN_EDGES = _LINEAR_LUT_SIZE * _srgb_to_linear(
    (_SRGB_LEVELS[:-1] + _SRGB_LEVELS[1:]) / 2
)
_LINEAR_TO_SRGB_LUT = np.searchsorted(
    _SRGB_BIN_EDGES, np.arange(_LINEAR_LUT_SIZE) + 0.5
).astype(np.uint8)

# Redistributing a histogram's clipped excess evenly leaves a residual. Entry [residual, level] is the
# cumulative number of residual counts assigned to the bins up to and including that level.
_CLIP_RESIDUALS = np.arange(256)[:, None]
_CUMULATIVE_RESIDUAL_LUT = np.minimum(
    np.arange(256) // (256 // np.maximum(_CLIP_RESIDUALS, 1)) + 1, _CLIP_RESIDUALS
).astype(np.uint8)


def to_grayscale_uint8(picture: np.ndarray) -> np.ndarray:
    """Convert to grayscale using integer arithmetic, rounding half up."""
    weighted_sum = sum(
        channel * np.uint32(weight)
        for channel, weight in zip(to_bytes(picture), GRAY_WEIGHTS_PER_MILLE)
    )
    return ((weighted_sum + 500) // 1000).astype(np.uint8)


def _to_grayscale(picture: np.ndarray) -> np.ndarray:
    return np.tensordot(_GRAY_WEIGHTS, picture, axes=1)


def _mean_gray(picture: np.ndarray) -> float:
    return _GRAY_WEIGHTS @ np.einsum("cyx->cy", picture).sum(axis=1) / picture[0].size


# Maps each jitter factor's initial to its name and a function returning the baseline to blend the image with.
_JITTER_BASES = {
    "b": ("brightness", lambda _picture: 0),
    "c": ("contrast", _mean_gray),
    "s": ("saturation", _to_grayscale),
}


class Grayscale(Transform):
    """Convert to single-channel grayscale."""

    def apply(self, picture, row):
        return to_grayscale_uint8(picture)


@dataclass(frozen=True)
class RandomGrayscale(Transform):
    """Convert to three-channel grayscale with probability `chance`, recorded in `grayed`."""

    chance: float

    def draws(self, rng):
        return {"grayed": rng.chance("grayed", self.chance)}

    def apply(self, picture, row):
        return (
            np.broadcast_to(_to_grayscale(picture), picture.shape)
            if row["grayed"]
            else picture
        )


@dataclass(frozen=True)
class ColorJitter(Transform):
    """Jitter each property by up to the given amount, in a random order recorded as initials in `step_order`.

    Brightness, contrast and saturation are factors centred on 1; hue is a fraction of the colour wheel centred on 0.
    """

    brightness: float = 0.0
    contrast: float = 0.0
    saturation: float = 0.0
    hue: float = 0.0

    def draws(self, rng):
        neutral = {"brightness": 1.0, "contrast": 1.0, "saturation": 1.0, "hue": 0.0}
        max_deltas = {
            name: getattr(self, name) for name in neutral if getattr(self, name)
        }
        jitter_params = {
            name: rng.uniform(name, neutral[name] - delta, neutral[name] + delta)
            for name, delta in max_deltas.items()
        }
        orders = [
            "".join(order) for order in permutations(name[0] for name in max_deltas)
        ]
        return jitter_params | {"step_order": rng.choice("step order", orders)}

    def apply(self, picture, row):
        pixels = picture.astype(np.float32, order="C")
        for initial in row["step_order"]:
            if initial == "h":
                pixels = _shift_hue(pixels, row["hue"])
                continue
            name, baseline_fn = _JITTER_BASES[initial]
            factor = row[name]
            offset = (1 - factor) * baseline_fn(pixels)
            for channel in pixels:
                channel *= factor
                if np.ndim(offset) or offset:
                    channel += offset
                if factor > 1 and (channel.min() < 0 or channel.max() > 255):
                    channel.clip(0, 255, out=channel)
        return pixels


def _shift_hue(pixels: np.ndarray, hue_shift: float) -> np.ndarray:
    """Rotate the hue in place by `hue_shift`, a fraction of the colour wheel.

    Hue is computed on a six-unit wheel with the primaries at 0, 2 and 4. Each channel falls off with the hue's
    distance from its primary.
    """
    red, green, blue = pixels
    max_value = pixels.max(axis=0)
    chroma = max_value - pixels.min(axis=0)
    green_or_blue_hue = np.where(
        max_value == green, blue - red + 2 * chroma, red - green + 4 * chroma
    )
    hue = (
        np.where(max_value == red, green - blue, green_or_blue_hue)
        / np.maximum(chroma, 1e-6)
        + 6 * hue_shift
    )
    for channel, primary in zip(pixels, (0, 2, 4)):
        offset = hue - primary
        offset -= 6 * np.rint(offset / 6)
        channel[:] = max_value - chroma * (np.abs(offset) - 1).clip(0, 1)
    return pixels


@dataclass(frozen=True)
class RandomGamma(Transform):
    """Apply random gamma correction with probability `chance`. `gamma` is 1 where `applied` is false."""

    chance: float = 0.15
    low: float = 0.98
    high: float = 1.02

    def draws(self, rng):
        applied = rng.chance("gamma applied", self.chance)
        return {
            "applied": applied,
            "gamma": F.when(
                applied, rng.uniform("gamma", self.low, self.high)
            ).otherwise(1.0),
        }

    def apply(self, picture, row):
        if not row["applied"]:
            return picture
        return (
            (255.999 * _SRGB_LEVELS ** row["gamma"])
            .astype(np.uint8)
            .take(to_bytes(picture))
        )


@dataclass(frozen=True)
class Clahe(Transform):
    """Contrast-limited adaptive histogram equalisation (Zuiderveld 1994) of the CIE Lab lightness."""

    tiles: int = 8
    clip_limit: float = 2.0

    def apply(self, picture, row):
        xyz = np.tensordot(
            _TO_RELATIVE_XYZ,
            take_unchecked(_SRGB_TO_LINEAR_LUT, to_bytes(picture)),
            axes=1,
        )
        f_xyz = np.where(
            xyz > _LAB_DELTA**3, xyz ** (1 / 3), xyz / (3 * _LAB_DELTA**2) + 4 / 29
        )
        lightness = self._equalized(to_bytes((116 * f_xyz[1] - 16) * 2.55))
        # Lab's a and b depend on differences between f(X), f(Y) and f(Z), so shifting all three changes only lightness.
        f_xyz += (lightness / 2.55 + 16) / 116 - f_xyz[1]
        xyz = np.where(
            f_xyz > _LAB_DELTA,
            f_xyz * f_xyz * f_xyz,
            (f_xyz - 4 / 29) * (3 * _LAB_DELTA**2),
        )
        lut_indices = np.tensordot(_LINEAR_LUT_SIZE * _FROM_RELATIVE_XYZ, xyz, axes=1)
        return _LINEAR_TO_SRGB_LUT.take(lut_indices.astype(np.intp), mode="clip")

    def _equalized(self, levels: np.ndarray) -> np.ndarray:
        height, width = levels.shape
        padded = np.pad(
            levels,
            ((0, -height % self.tiles), (0, -width % self.tiles)),
            mode="reflect",
        )
        tile_height, tile_width = (side // self.tiles for side in padded.shape)
        tile_luts = self._tile_maps(
            padded.reshape(self.tiles, tile_height, self.tiles, tile_width)
        ).ravel()
        interpolated = np.full(levels.shape, 0.5, np.float32)
        for tile_row, row_weight in self._nearest_tiles(height, tile_height):
            row_lut_indices = levels + (tile_row * self.tiles * 256)[:, None]
            for tile_column, column_weight in self._nearest_tiles(width, tile_width):
                interpolated += take_unchecked(
                    tile_luts, row_lut_indices + tile_column * 256
                ) * (row_weight[:, None] * column_weight)
        return np.floor(interpolated)

    def _tile_maps(self, tiled: np.ndarray) -> np.ndarray:
        """Build each tile's lookup table from the CDF of its clipped histogram, with the excess redistributed."""
        n_tiles = self.tiles**2
        area = tiled.shape[1] * tiled.shape[3]
        tile_index = np.arange(n_tiles).reshape(self.tiles, 1, self.tiles, 1)
        histograms = np.bincount(
            (tile_index * 256 + tiled).ravel(), minlength=n_tiles * 256
        ).reshape(n_tiles, 256)
        cdf = np.minimum(histograms, max(1, int(self.clip_limit * area / 256))).cumsum(
            axis=1
        )
        excess_per_bin, residual = np.divmod(area - cdf[:, -1], 256)
        cdf += (
            excess_per_bin[:, None] * np.arange(1, 257)
            + _CUMULATIVE_RESIDUAL_LUT[residual]
        )
        return np.floor(cdf * 255 / area + 0.5).astype(np.float32)

    def _nearest_tiles(self, size: int, tile_size: int):
        """Return each pixel's two nearest tiles along one axis, with their interpolation weights."""
        tile_coord = np.clip(np.arange(size) / tile_size - 0.5, 0, self.tiles - 1)
        lower = tile_coord.astype(np.intp)
        weight = (tile_coord - lower).astype(np.float32)
        return (lower, 1 - weight), (np.minimum(lower + 1, self.tiles - 1), weight)
