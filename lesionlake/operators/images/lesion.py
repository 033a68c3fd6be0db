"""Lesion segmentation: threshold the dark pixels, clean up the mask and crop to its largest region."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from lesionlake.operators.images.color import Grayscale
from lesionlake.operators.images.filters import (
    GaussianBlur,
    morphological_close,
    label_connected_components,
    morphological_open,
)
from lesionlake.operators.images.frames import Transform, apply_transforms
from lesionlake.operators.images.records import Record

# Row widths of the 7x7 elliptical structuring element.
ELLIPSE_KERNEL = (1, 5, 7, 7, 7, 5, 1)


class OtsuMask(Transform):
    """Mask gray values at or below the Otsu (1979) threshold, recorded as `level`. Ties use the lowest threshold."""

    columns = {"level": "INT"}

    def apply(self, image, row):
        counts = np.bincount(image.ravel())
        levels = np.flatnonzero(counts)
        n_dark = np.cumsum(counts[levels])
        dark_sum = np.cumsum(counts[levels] * levels)
        scaled_mean_diffs = (dark_sum * n_dark[-1] - dark_sum[-1] * n_dark)[:-1]
        count_products = (n_dark * (n_dark[-1] - n_dark))[:-1]
        variances = scaled_mean_diffs.astype(np.float64) ** 2 / count_products
        # Floats cannot distinguish ties from near ties, so compare the top candidates as exact fractions.
        candidates = np.flatnonzero(variances >= variances.max(initial=0) * (1 - 1e-9))
        best_index = max(
            candidates,
            key=lambda i: Fraction(
                int(scaled_mean_diffs[i]) ** 2, int(count_products[i])
            ),
            default=None,
        )
        row["level"] = 0 if best_index is None else int(levels[best_index])
        return image <= row["level"]


class MorphologicalOpen(Transform):
    """Morphological opening of a mask."""

    def apply(self, image, row):
        return morphological_open(image, ELLIPSE_KERNEL)


class MorphologicalClose(Transform):
    """Morphological closing of a mask."""

    def apply(self, image, row):
        return morphological_close(image, ELLIPSE_KERNEL)


RAW_MASK_TRANSFORMS = (Grayscale(), GaussianBlur(5), OtsuMask())
CLEAN_MASK_TRANSFORMS = (
    *RAW_MASK_TRANSFORMS,
    MorphologicalOpen(),
    MorphologicalClose(),
)


class Region(NamedTuple):
    area: float
    x: int
    y: int
    box_width: int
    box_height: int


def outer_regions(mask: np.ndarray) -> list[Region]:
    """Return the connected regions that are not nested inside another region, in raster scan order.

    The area is that of the contour polygon through the border pixel centres, including holes. Each 2x2 pixel block
    contributes 1 to the area if all four pixels are inside the region, and 0.5 if three are.
    """
    background = (
        label_connected_components(
            np.pad(~mask, 1, constant_values=True), diagonal=False
        )
        == 1
    )
    filled_mask = ~background[1:-1, 1:-1]
    labels = label_connected_components(filled_mask, diagonal=True)
    n_labels = labels.max() + 1

    foreground = filled_mask.astype(np.int8)
    doubled_areas = (
        foreground[:-1, :-1]
        + foreground[:-1, 1:]
        + foreground[1:, :-1]
        + foreground[1:, 1:]
        - 2
    )
    is_covered = doubled_areas > 0
    areas = (
        np.bincount(
            np.maximum(labels[:-1, :-1], labels[1:, 1:])[is_covered],
            doubled_areas[is_covered],
            n_labels,
        )
        / 2
    )

    border = filled_mask & (
        background[:-2, 1:-1]
        | background[2:, 1:-1]
        | background[1:-1, :-2]
        | background[1:-1, 2:]
    )
    points = np.argwhere(border)[:, ::-1]
    min_xy = np.full((n_labels, 2), max(mask.shape))
    max_xy = np.zeros((n_labels, 2), int)
    np.minimum.at(min_xy, labels[border], points)
    np.maximum.at(max_xy, labels[border], points)
    boxes = np.hstack([min_xy, max_xy - min_xy + 1])
    return [
        Region(area, *box) for area, box in zip(areas[1:].tolist(), boxes[1:].tolist())
    ]


REGIONS = Record(
    "regions",
    "ARRAY<STRUCT<area: DOUBLE, x: INT, y: INT, box_width: INT, box_height: INT>>",
    outer_regions,
)


@dataclass(frozen=True)
class FindRegions(Transform):
    """Store the regions of the image's cleaned `mask` in the row, for reuse by downstream `CropToLesion` steps."""

    mask: Sequence[Transform] = CLEAN_MASK_TRANSFORMS

    def apply(self, image, row):
        row["regions"] = outer_regions(apply_transforms(image, {}, self.mask))
        return image


@dataclass(frozen=True)
class CropToLesion(Transform):
    """Crop to the padded bounding box of the largest region whose area fraction is strictly within bounds.

    Must run after `FindRegions`. The bounds exclude freckles (too small) and lens rims (too large). If no region
    qualifies, the full image is returned and `fallback` is true.
    """

    min_share: Fraction
    max_share: Fraction
    padding: int

    columns = {
        "fallback": "BOOLEAN",
        "x": "INT",
        "y": "INT",
        "crop_width": "INT",
        "crop_height": "INT",
    }

    def apply(self, image, row):
        _, height, width = image.shape
        min_area = self.min_share * height * width
        max_area = self.max_share * height * width
        candidates = [
            region for region in row["regions"] if min_area < region.area < max_area
        ]
        lesion = max(
            candidates,
            key=lambda region: region.area,
            default=Region(0, 0, 0, width, height),
        )
        x = max(0, lesion.x - self.padding)
        y = max(0, lesion.y - self.padding)
        right = lesion.x + lesion.box_width + self.padding
        bottom = lesion.y + lesion.box_height + self.padding
        crop = image[:, y:bottom, x:right]
        row.update(
            fallback=not candidates,
            x=x,
            y=y,
            crop_width=crop.shape[2],
            crop_height=crop.shape[1],
        )
        return crop


# Each preset sets the bounds on the lesion's fraction of the image area, and the padding in pixels.
CROP_PRESETS = {
    "tight": CropToLesion(Fraction("0.002"), Fraction("0.80"), padding=30),
    "wide": CropToLesion(Fraction("0.0015"), Fraction("0.75"), padding=40),
}
