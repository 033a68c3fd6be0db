"""Transforms that convert images to float input tensors and run network inference on them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lesionlake.operators.images.edges import CannyEdges
from lesionlake.operators.images.frames import Transform
from lesionlake.operators.images.networks import (
    ImageNetwork,
    NetworkLoader,
    Network,
    global_average_pool,
)

# ImageNet RGB means and standard deviations, the normalisation that pretrained networks expect.
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)


@dataclass(frozen=True)
class Normalize(Transform):
    """Standardise the RGB channels. With `edge_channel`, append a fourth channel that is 1 on edges and 0 elsewhere."""

    edge_channel: bool = False

    def apply(self, image, row):
        tensor = np.empty((3 + self.edge_channel, *image.shape[1:]), np.float32)
        for channel, values, mean, std in zip(tensor, image, CHANNEL_MEAN, CHANNEL_STD):
            # Scale by 1000 so the subtraction is exact even in float32.
            np.multiply(values, np.float32(1000), out=channel)
            channel -= 255_000 * mean
            channel *= 1 / (255_000 * std)
        if self.edge_channel:
            tensor[3] = CannyEdges().apply(image, {})
        return tensor


@dataclass(frozen=True)
class RandomErase(Transform):
    """Zero out a random box with probability `chance`. `erased_box` holds the box, or null if nothing was erased.

    Attributes:
        size: the tensor's side length if an earlier step resized it; defaults to the frame's dimensions.
        area: bounds on the box's fraction of the tensor area.
        aspect: bounds on the box's aspect ratio (height / width), sampled log-uniformly.
        attempts: maximum number of attempts to sample a box that fits.
    """

    size: int | None = None
    chance: float = 0.25
    area: tuple[float, float] = (0.02, 0.15)
    aspect: tuple[float, float] = (0.3, 3.3)
    attempts: int = 10

    def draws(self, rng):
        height, width = (
            F.lit(self.size) if self.size else F.col(dimension)
            for dimension in ("height", "width")
        )

        def sample_box_size(attempt: Column) -> Column:
            area = rng.fork(attempt).uniform("erased area", *self.area) * height * width
            aspect = F.exp(
                rng.fork(attempt).uniform("erased aspect", *map(math.log, self.aspect))
            )
            return F.array(
                F.rint(F.sqrt(area / aspect)), F.rint(F.sqrt(area * aspect))
            ).cast("array<int>")

        def place_box(box_size: Column) -> Column:
            x = rng.below("erased x", width - box_size[0] + 1)
            y = rng.below("erased y", height - box_size[1] + 1)
            return F.struct(x, y, box_size[0], box_size[1]).cast(
                "struct<x: int, y: int, box_width: int, box_height: int>"
            )

        candidate_sizes = F.transform(
            F.expr(f"sequence(1, {self.attempts})"), sample_box_size
        )
        valid_sizes = F.filter(
            candidate_sizes,
            lambda box_size: (box_size[0] < width) & (box_size[1] < height),
        )
        return {
            "erased_box": F.when(
                rng.chance("erased", self.chance),
                F.get(F.transform(valid_sizes, place_box), 0),
            )
        }

    def apply(self, image, row):
        if (box := row["erased_box"]) is None:
            return image
        erased = image.copy()
        erased[
            :,
            box["y"] : box["y"] + box["box_height"],
            box["x"] : box["x"] + box["box_width"],
        ] = 0
        return erased


class Embed(Transform):
    """Run an image network and write its global-average-pooled output to `column`.

    `loader` is called once per Python worker (see `ImageNetwork`). Inference runs in batches of up to `batch_size`
    tensors, in the task that produced them.
    """

    def __init__(
        self, loader: NetworkLoader, batch_size: int = 8, column: str = "embedding"
    ):
        self.columns = {column: "ARRAY<FLOAT>"}
        self._load = ImageNetwork.of(loader)
        self._batch_size = batch_size
        self._column = column
        self._batch: np.ndarray | None = None
        self._waiting: list[dict] = []

    @cached_property
    def _network(self) -> Network:
        return self._load()

    def apply(self, image, row):
        if not self._load.gains_from_batches:
            (row[self._column],) = global_average_pool(self._network(image[None]))
            return image
        if self._waiting and not self._has_room_for(image):
            self.finish()
        if not self._waiting:
            self._batch = np.empty((self._batch_size, *image.shape), image.dtype)
        self._batch[len(self._waiting)] = image
        self._waiting.append(row)
        return image

    def finish(self):
        if self._waiting:
            tensors = self._batch[: len(self._waiting)]
            rows = self._waiting
            self._batch, self._waiting = None, []
            for row, embedding in zip(
                rows, global_average_pool(self._network(tensors)), strict=True
            ):
                row[self._column] = embedding

    def _has_room_for(self, tensor: np.ndarray) -> bool:
        is_compatible = (self._batch.shape[1:], self._batch.dtype) == (
            tensor.shape,
            tensor.dtype,
        )
        return is_compatible and len(self._waiting) < self._batch_size
