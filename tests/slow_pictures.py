"""Naive per-pixel reference implementations used to verify the optimized image operations.

Images are arrays of shape (height, width, channels).
"""

from __future__ import annotations

import colorsys
import math
from fractions import Fraction
from itertools import product

import numpy as np

MEAN = np.array([0.485, 0.456, 0.406])
DEVIATION = np.array([0.229, 0.224, 0.225])
GRAY_WEIGHTS = np.array([0.299, 0.587, 0.114])
FOUR_NEIGHBOR_OFFSETS = [(0, 1), (1, 0), (0, -1), (-1, 0)]
CLOCKWISE_OFFSETS = [
    (0, -1),
    (-1, -1),
    (-1, 0),
    (-1, 1),
    (0, 1),
    (1, 1),
    (1, 0),
    (1, -1),
]
ELLIPSE_KERNEL = [
    (dy - 3, dx - width // 2)
    for dy, width in enumerate([1, 5, 7, 7, 7, 5, 1])
    for dx in range(width)
]


def round_half_up(values):
    """Round to the nearest integer, with an epsilon so that ties round up despite floating-point error."""
    return np.floor(values + 0.5 + 1e-9)


def resize(image, size=300, antialias=True):
    def compute_weights(input_size):
        scale = input_size / size
        support = max(1, scale) if antialias else 1
        distance = np.abs(
            np.subtract.outer(
                (np.arange(size) + 0.5) * scale, np.arange(input_size) + 0.5
            )
        )
        weights = np.maximum(0, 1 - distance / support)
        return weights / weights.sum(axis=1, keepdims=True)

    y_weights, x_weights = map(compute_weights, image.shape[:2])
    return round_half_up(
        np.dstack(
            [y_weights @ image[..., channel] @ x_weights.T for channel in range(3)]
        )
    )


def reflect_index(index, size):
    while size > 1 and not 0 <= index < size:
        index = -index if index < 0 else 2 * size - 2 - index
    return index if size > 1 else 0


def rotate(image, degrees):
    height, width = image.shape[:2]
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    cx = width / 2
    cy = height / 2
    rotated = np.zeros(image.shape)
    for y, x in np.ndindex(height, width):
        sx = cx + cos * (x - cx) - sin * (y - cy)
        sy = cy + sin * (x - cx) + cos * (y - cy)
        for row, column in product(
            (math.floor(sy), math.floor(sy) + 1), (math.floor(sx), math.floor(sx) + 1)
        ):
            weight = (1 - abs(sy - row)) * (1 - abs(sx - column))
            rotated[y, x] += (
                weight * image[reflect_index(row, height), reflect_index(column, width)]
            )
    return round_half_up(rotated)


def _nearest_or_black(image, x, y):
    height, width = image.shape[:2]
    x = round_half_up(x).astype(int)
    y = round_half_up(y).astype(int)
    return (
        image[y % height, x % width]
        * ((0 <= x) & (x < width) & (0 <= y) & (y < height))[..., None]
    )


def rotate_nearest(image, degrees):
    y, x = np.indices(image.shape[:2])
    center = complex(x.mean(), y.mean())
    source = center + (x + 1j * y - center) * np.exp(1j * math.radians(degrees))
    return _nearest_or_black(image, source.real, source.imag)


def shear(image, degrees):
    y, x = np.indices(image.shape[:2])
    return _nearest_or_black(
        image, x + math.tan(math.radians(degrees)) * (y - y.mean()), y
    )


def shift_hue(image, hue_shift):
    colors, inverse_indices = np.unique(
        image.reshape(-1, 3), axis=0, return_inverse=True
    )
    hsv = (colorsys.rgb_to_hsv(*color) for color in colors.tolist())
    return np.array(
        [colorsys.hsv_to_rgb((h + hue_shift) % 1, s, v) for h, s, v in hsv]
    )[inverse_indices].reshape(image.shape)


def jitter(image, params):
    values = image.astype(float)
    for step in params["step_order"]:
        if step == "h":
            values = shift_hue(values, params["hue"])
            continue
        gray = (values @ GRAY_WEIGHTS)[..., None]
        name, base = {
            "b": ("brightness", 0),
            "c": ("contrast", gray.mean()),
            "s": ("saturation", gray),
        }[step]
        values = np.clip(params[name] * values + (1 - params[name]) * base, 0, 255)
    return values


def gamma(image, exponent):
    return np.floor(255.999 * (image / 255) ** exponent)


def augment(image, params):
    """Apply the augmentation parameters recorded in a result row, in the order shared by all pipelines."""
    image = image[:, ::-1] if params.get("hflip") else image
    image = image[::-1] if params.get("vflip") else image
    image = jitter(rotate_nearest(image, params["angle"]), params)
    image = gamma(image, params["gamma"]) if params.get("gamma", 1) != 1 else image
    image = np.dstack([image @ GRAY_WEIGHTS] * 3) if params.get("grayed") else image
    return shear(image, params.get("shear_angle", 0))


def to_tensor(image, with_edges=False):
    normalized = ((image / 255 - MEAN) / DEVIATION).transpose(2, 0, 1)
    return (
        np.vstack([normalized, canny(round_half_up(image))[2][None]])
        if with_edges
        else normalized
    )


def quadrant_means(tensor):
    half = tensor.shape[1] // 2
    return [
        channel[y : y + half, x : x + half].mean()
        for channel in tensor
        for y in (0, half)
        for x in (0, half)
    ]


def layout_checksum(values):
    return np.mean(values.ravel() ** 2 * (1 + np.arange(values.size) % 251))


def embed(tensor, weights, biases):
    patches = [
        tensor[:, y : y + 10, x : x + 10].ravel()
        for y in range(0, 300, 10)
        for x in range(0, 300, 10)
    ]
    return np.maximum(
        np.array(patches) @ np.reshape(weights, (16, -1)).T + biases, 0
    ).mean(axis=0)


def to_grayscale(image):
    return (image.astype(int) @ [299, 587, 114] + 500) // 1000


def blur(plane, kernel):
    height, width = plane.shape
    total = np.zeros(plane.shape, int)
    for (dy, y_weight), (dx, x_weight) in product(
        enumerate(kernel, -(len(kernel) // 2)), repeat=2
    ):
        rows = [reflect_index(y + dy, height) for y in range(height)]
        columns = [reflect_index(x + dx, width) for x in range(width)]
        total += y_weight * x_weight * plane[np.ix_(rows, columns)]
    return (2 * total + sum(kernel) ** 2) // (2 * sum(kernel) ** 2)


def otsu(image):
    blurred = blur(to_grayscale(image), (1, 4, 6, 4, 1))

    def between_class_variance(threshold):
        dark = blurred[blurred <= threshold]
        light = blurred[blurred > threshold]
        if not dark.size or not light.size:
            return 0
        mean_diff = Fraction(int(dark.sum()), dark.size) - Fraction(
            int(light.sum()), light.size
        )
        return dark.size * light.size * mean_diff**2

    threshold = max(range(256), key=between_class_variance)
    return threshold, blurred <= threshold


def square_kernel(size):
    return list(product(range(-(size // 2), size // 2 + 1), repeat=2))


def _shifted_planes(plane, offsets):
    height, width = plane.shape
    padded = np.pad(plane.astype(float), 4, constant_values=np.nan)
    return [
        padded[4 + dy : 4 + dy + height, 4 + dx : 4 + dx + width] for dy, dx in offsets
    ]


def erode(plane, offsets):
    return np.nanmin(_shifted_planes(plane, offsets), axis=0).astype(plane.dtype)


def dilate(plane, offsets):
    return np.nanmax(_shifted_planes(plane, offsets), axis=0).astype(plane.dtype)


def cleaned_masks(image):
    opened = dilate(erode(otsu(image)[1], ELLIPSE_KERNEL), ELLIPSE_KERNEL)
    return opened, erode(dilate(opened, ELLIPSE_KERNEL), ELLIPSE_KERNEL)


def flood_fill(seeds, allowed, offsets):
    visited, stack = set(seeds), list(seeds)
    while stack:
        y, x = stack.pop()
        neighbors = (
            {(y + dy, x + dx) for dy, dx in offsets}
            .intersection(allowed)
            .difference(visited)
        )
        visited |= neighbors
        stack += neighbors
    return visited


def _trace_contour(region):
    """Return the outer contour pixels in order, using Moore neighbor tracing."""
    current, search_start, visited = min(region), 0, {}
    while (current, search_start) not in visited:
        visited[current, search_start] = len(visited)
        for direction in range(search_start, search_start + 8):
            dy, dx = CLOCKWISE_OFFSETS[direction % 8]
            if (current[0] + dy, current[1] + dx) in region:
                current, search_start = (current[0] + dy, current[1] + dx), (
                    direction + 5
                ) % 8
                break
    return [point for point, _ in list(visited)[visited[current, search_start] :]]


def find_regions(mask):
    """Return (area, x, y, width, height) for each outermost connected component."""
    remaining = set(map(tuple, np.argwhere(mask).tolist()))
    background = (
        set(product(range(-1, mask.shape[0] + 1), range(-1, mask.shape[1] + 1)))
        - remaining
    )
    exterior = flood_fill([(-1, -1)], background, FOUR_NEIGHBOR_OFFSETS)
    regions = []
    while remaining:
        region = flood_fill([min(remaining)], remaining, CLOCKWISE_OFFSETS)
        remaining -= region
        if any(
            (y + dy, x + dx) in exterior
            for y, x in region
            for dy, dx in FOUR_NEIGHBOR_OFFSETS
        ):
            contour = _trace_contour(region)
            area = (
                abs(
                    sum(
                        a[0] * b[1] - a[1] * b[0]
                        for a, b in zip(contour, contour[1:] + contour[:1])
                    )
                )
                / 2
            )
            ys, xs = zip(*region)
            regions.append(
                (area, min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1)
            )
    return regions


def crop(image, preset):
    """Crop to the lesion and return (fallback, x, y, width, height) with the cropped pixels."""
    min_area, max_area, padding = {"tight": (20, 8000, 30), "wide": (15, 7500, 40)}[
        preset
    ]
    height, width = image.shape[:2]
    candidates = [
        r
        for r in find_regions(cleaned_masks(image)[1])
        if min_area < 10_000 * r[0] / (height * width) < max_area
    ]
    if not candidates:
        return (True, 0, 0, width, height), image
    _, x, y, box_width, box_height = max(candidates, key=lambda region: region[0])
    x1, y1 = max(x - padding, 0), max(y - padding, 0)
    x2 = min(x + box_width + padding, width)
    y2 = min(y + box_height + padding, height)
    return (False, x1, y1, x2 - x1, y2 - y1), image[y1:y2, x1:x2]


def canny(image):
    blurred = blur(to_grayscale(image), (1, 2, 1))
    median = Fraction(float(np.median(blurred)))
    low = math.floor(67 * median / 100)
    high = min(255, math.floor(133 * median / 100))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(blurred, 1, mode="edge"), (3, 3)
    )
    sobel = np.outer([1, 2, 1], [-1, 0, 1])
    gx = (windows * sobel).sum(axis=(2, 3))
    gy = (windows * sobel.T).sum(axis=(2, 3))
    magnitude = np.pad(np.abs(gx) + np.abs(gy), (0, 1))
    candidates = set()
    for y, x in np.argwhere(magnitude > low).tolist():
        center = magnitude[y, x]
        angle = math.degrees(math.atan2(abs(gy[y, x]), abs(gx[y, x])))
        dx = 1 if gx[y, x] * gy[y, x] > 0 else -1
        if angle < 22.5:
            is_local_max = magnitude[y, x - 1] < center >= magnitude[y, x + 1]
        elif angle > 67.5:
            is_local_max = magnitude[y - 1, x] < center >= magnitude[y + 1, x]
        else:
            is_local_max = magnitude[y - 1, x - dx] < center > magnitude[y + 1, x + dx]
        if is_local_max:
            candidates.add((y, x))
    edges = np.zeros(blurred.shape, bool)
    for point in flood_fill(
        [point for point in candidates if magnitude[point] > high],
        candidates,
        CLOCKWISE_OFFSETS,
    ):
        edges[point] = True
    return low, high, edges


def detect_hair(image):
    blackhat = erode(
        dilate(to_grayscale(image), square_kernel(9)), square_kernel(9)
    ) - to_grayscale(image)
    return blackhat, dilate(blackhat > 10, square_kernel(3))


def _tile_lookup_table(tile):
    histogram = np.bincount(tile.ravel(), minlength=256)
    clipped = np.minimum(histogram, max(1, 2 * tile.size // 256))
    excess_per_bin, remainder = divmod(tile.size - clipped.sum(), 256)
    for i in range(remainder):
        clipped[i * (256 // remainder)] += 1
    return round_half_up(255 * np.cumsum(clipped + excess_per_bin) / tile.size)


def clahe(image):
    to_xyz = np.array(
        [
            [0.4124564, 0.3575761, 0.1804375],
            [0.2126729, 0.7151522, 0.072175],
            [0.0193339, 0.119192, 0.9503041],
        ]
    )
    white_point = np.array([0.95047, 1, 1.08883])
    srgb = image / 255
    xyz = (
        np.where(srgb <= 0.04045, srgb / 12.92, ((srgb + 0.055) / 1.055) ** 2.4)
        @ to_xyz.T
        / white_point
    )
    fx, fy, fz = np.where(
        xyz > 216 / 24389, np.cbrt(xyz), (24389 / 27 * xyz + 16) / 116
    ).transpose(2, 0, 1)
    lightness = round_half_up((116 * fy - 16) * 2.55).astype(int)
    a = 500 * (fx - fy)
    b = 200 * (fy - fz)

    height, width = lightness.shape
    tile_h = math.ceil(height / 8)
    tile_w = math.ceil(width / 8)
    padded = lightness[
        np.ix_(
            [reflect_index(y, height) for y in range(8 * tile_h)],
            [reflect_index(x, width) for x in range(8 * tile_w)],
        )
    ]
    blended = np.zeros(lightness.shape)
    y, x = np.indices(lightness.shape)
    for row, column in np.ndindex(8, 8):
        y_weights = np.maximum(0, 1 - np.abs(np.clip(y / tile_h - 0.5, 0, 7) - row))
        x_weights = np.maximum(0, 1 - np.abs(np.clip(x / tile_w - 0.5, 0, 7) - column))
        blended += (
            y_weights
            * x_weights
            * _tile_lookup_table(
                padded[row * tile_h :, column * tile_w :][:tile_h, :tile_w]
            )[lightness]
        )

    fy = (round_half_up(blended) / 2.55 + 16) / 116
    f_xyz = np.dstack([fy + a / 500, fy, fy - b / 200])
    xyz = (
        np.where(f_xyz > 6 / 29, f_xyz**3, (116 * f_xyz - 16) * 27 / 24389)
        * white_point
    )
    linear_rgb = np.clip(xyz @ np.linalg.inv(to_xyz).T, 0, 1)
    return round_half_up(
        255
        * np.where(
            linear_rgb <= 0.0031308,
            12.92 * linear_rgb,
            1.055 * linear_rgb ** (1 / 2.4) - 0.055,
        )
    )
