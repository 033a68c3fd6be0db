"""Apply image transforms to a DataFrame of frames: rows with `height`, `width` and `pixels` (row-major RGB bytes).

A transform pipeline runs in a single Arrow pass without a shuffle, so intermediate images are never serialised
between the JVM and Python. Random parameters are sampled outside that pass, as Spark columns hashed from the row's
keys, which makes them visible in the output and deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import flat_map_rows, repartition_by_keys
from lesionlake.functions.draws import KeyedRandom

IS_VALID_FRAME = "height > 0 AND width > 0 AND length(pixels) = 3D * height * width"

_PER_EXAMPLE_RNG = KeyedRandom("example_id")


class Transform:
    """Base class for a step in an image pipeline. Subclass it to add a custom transform.

    An image is an array of shape (channels, height, width), or (height, width) for grayscale images and masks.
    Before normalisation, values range from 0 to 255, as uint8 or floats; masks may also be boolean.
    """

    columns: Mapping[str, str] = {}
    """The output columns that `apply` writes to the row, mapped to their SQL types."""

    def draws(self, rng: KeyedRandom) -> dict[str, Column]:
        """Return the random parameter columns that `apply` reads from the row."""
        return {}

    def apply(self, image: np.ndarray, row: dict) -> np.ndarray:
        """Return the transformed image without mutating the input image."""
        raise NotImplementedError

    def finish(self) -> None:
        """Flush any results deferred by `apply`. Called before the task emits its rows."""


class SideBranch(Transform):
    """Run transforms only for their output columns and pass the input image through unchanged."""

    def __init__(self, *steps: Transform):
        self.columns = _collect_output_columns(steps)
        self._steps = steps

    def draws(self, rng):
        return collect_random_params(self._steps, rng)

    def apply(self, image, row):
        apply_transforms(image, row, self._steps)
        return image

    def finish(self):
        _finalize_transforms(self._steps)


class SharedPrefix(Transform):
    """Cache the non-random transforms that several branches start with, so they run only once per image."""

    def __init__(self, *steps: Transform):
        self.columns = _collect_output_columns(steps)
        self._steps, self._given = steps, None

    def apply(self, image, row):
        if image is not self._given:
            outputs = {}
            self._made, self._recorded, self._given = (
                apply_transforms(image, outputs, self._steps),
                outputs,
                image,
            )
        row.update(self._recorded)
        return self._made


def filter_valid_frames(frames_df: DataFrame) -> DataFrame:
    """Keep frames with positive dimensions and exactly three bytes per pixel."""
    return frames_df.filter(IS_VALID_FRAME)


def join_frames(
    metadata_df: DataFrame, frames_df: DataFrame, join_key: str = "example_id"
) -> DataFrame:
    """Inner-join narrow metadata rows to their frames or files.

    Images compress so well that the planner can underestimate their size and broadcast them. The shuffle hash
    hint makes the metadata the build side, so the pixel data is streamed without being sorted.
    """
    return repartition_by_keys(frames_df, join_key).join(
        metadata_df.hint("shuffle_hash"), join_key
    )


def run_transforms(
    frames_df: DataFrame,
    steps: Sequence[Transform],
    rng: KeyedRandom = _PER_EXAMPLE_RNG,
) -> DataFrame:
    """Return one row per frame, replacing `pixels` with the random parameters and output columns of `steps`.

    Frames with null `pixels` pass through with null outputs.
    """

    def process_row(row: dict) -> Iterator[dict]:
        if row["pixels"] is not None:
            apply_transforms(frame_to_image(row), row, steps)
        yield row

    params_df = frames_df.withColumns(collect_random_params(steps, rng))
    return flat_map_rows(
        params_df,
        process_row,
        _to_ddl_schema(_collect_output_columns(steps)),
        ["pixels"],
        partial(_finalize_transforms, steps),
    )


def run_branches(
    frames_df: DataFrame,
    shared: Sequence[Transform],
    branch_column: str,
    branches: Mapping[str | int, Sequence[Transform]],
    rng: KeyedRandom = _PER_EXAMPLE_RNG,
) -> DataFrame:
    """Return one row per frame and branch, identified by `branch_column`. The `shared` steps run once per frame.

    Each branch samples its parameters independently. Rows fan out inside the task, after any shuffle of the pixels.
    """
    steps = list(
        {id(step): step for pipeline in branches.values() for step in pipeline}.values()
    )

    def build_branch_params(branch: Column) -> Column:
        random_params = collect_random_params(steps, rng.fork(branch))
        return F.struct(
            branch.alias(branch_column),
            *[expr.alias(column) for column, expr in random_params.items()],
        )

    def process_row(row: dict) -> Iterator[dict]:
        image = (
            None
            if row["pixels"] is None
            else apply_transforms(frame_to_image(row), row, shared)
        )
        for branch_params in row["_branches"]:
            result = row | branch_params
            if image is not None:
                apply_transforms(image, result, branches[branch_params[branch_column]])
            yield result

    params_df = frames_df.withColumns(
        collect_random_params(shared, rng)
        | {"_branches": F.transform(F.lit(list(branches)), build_branch_params)}
    )
    param_types = {
        field.name: field.dataType.simpleString()
        for field in params_df.schema["_branches"].dataType.elementType
    }
    schema = _to_ddl_schema(param_types | _collect_output_columns([*shared, *steps]))
    return flat_map_rows(
        params_df,
        process_row,
        schema,
        ["pixels"],
        partial(_finalize_transforms, [*shared, *steps]),
    )


def collect_random_params(
    steps: Iterable[Transform], rng: KeyedRandom
) -> dict[str, Column]:
    return {column: expr for step in steps for column, expr in step.draws(rng).items()}


def apply_transforms(
    image: np.ndarray, row: dict, steps: Iterable[Transform]
) -> np.ndarray:
    for step in steps:
        image = step.apply(image, row)
    return image


def frame_to_image(frame: Mapping) -> np.ndarray:
    pixels = np.frombuffer(frame["pixels"], np.uint8).reshape(
        frame["height"], frame["width"], 3
    )
    return pixels.transpose(2, 0, 1).copy()


def to_bytes(image: np.ndarray) -> np.ndarray:
    """Convert an image to uint8, rounding floats and mapping boolean masks to 0 or 255."""
    if image.dtype == np.bool_:
        return image * np.uint8(255)
    return image if image.dtype == np.uint8 else (image + 0.5).astype(np.uint8)


def to_channels_last(image: np.ndarray) -> np.ndarray:
    """Convert an image to the row-major, channels-last uint8 layout used by frames."""
    values = to_bytes(image)
    return np.stack(values, axis=-1) if values.ndim == 3 else values


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis. `indices` must be valid; skipping the bounds check halves the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def _finalize_transforms(steps: Iterable[Transform]) -> None:
    for step in steps:
        step.finish()


def _collect_output_columns(steps: Iterable[Transform]) -> dict[str, str]:
    return {
        column: data_type
        for step in steps
        for column, data_type in step.columns.items()
    }


def _to_ddl_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in columns.items())
