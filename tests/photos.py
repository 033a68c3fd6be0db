"""Synthetic test photos, as arrays of shape (height, width, channels)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

INCOMPLETE_FRAMES = [
    (-1, 2, 2, bytes(11)),
    (-2, 2, 2, None),
    (-3, None, 2, bytes(12)),
    (-4, 0, 3, b""),
    (-5, -2, -2, bytes(12)),
]


def make_skin_photo(
    height: int, width: int, seed: int = 0, noise_std: float = 2
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(0, noise_std, (height, width, 3))
    return np.clip(np.array([220, 180, 160]) + noise, 0, 255).astype(np.uint8)


def with_disc(
    photo: np.ndarray, x: int, y: int, radius: int, color=(80, 50, 40)
) -> np.ndarray:
    rows, columns = np.indices(photo.shape[:2])
    return np.where(
        (np.hypot(columns - x, rows - y) <= radius)[..., None], np.uint8(color), photo
    )


def make_sample_photos() -> dict[int, np.ndarray]:
    """Return photos of lesions, a ring around a disc, hair, noise and solid colors, keyed by example ID.

    Sizes range from one pixel to larger than the model input.
    """
    rng = np.random.default_rng(1)
    ring_photo = with_disc(
        with_disc(
            with_disc(make_skin_photo(70, 81), 40, 35, 30), 40, 35, 20, (220, 180, 160)
        ),
        40,
        35,
        7,
    )
    hair_photo = with_disc(make_skin_photo(48, 57, 2), 20, 25, 12)
    hair_photo[10], hair_photo[:, 40:42], hair_photo[np.arange(48), np.arange(48)] = (
        30,
        45,
        20,
    )
    photos = [
        with_disc(with_disc(make_skin_photo(130, 150, 1), 60, 70, 14), 130, 15, 6),
        with_disc(with_disc(make_skin_photo(60, 200, 3, 0), 30, 30, 9), 170, 30, 9),
        ring_photo,
        hair_photo,
        with_disc(make_skin_photo(11, 640, 4), 300, 5, 20),
        *[
            rng.integers(0, 256, (*size, 3), np.uint8)
            for size in ((23, 17), (1, 1), (1, 9), (7, 1), (2, 2))
        ],
        *[np.full((16, 24, 3), intensity, np.uint8) for intensity in (0, 200, 255)],
    ]
    return dict(enumerate(photos, 1))


def frame_rows(photos: Mapping[int, np.ndarray]) -> list[tuple]:
    return [
        (example_id, *photo.shape[:2], photo.tobytes())
        for example_id, photo in photos.items()
    ]


def as_array(pixels: bytes, *shape: int) -> np.ndarray:
    return np.frombuffer(pixels, np.uint8).reshape(shape).astype(int)
