"""A SQL table function (UDTF) that generates test-time augmentation views, for use with LATERAL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lesionlake.execution import retain_freed_memory
from lesionlake.functions.draws import KeyedRandom
from lesionlake.operators.images.frames import (
    Transform,
    apply_transforms,
    collect_random_params,
    frame_to_image,
)
from lesionlake.operators.images.geometry import Resize
from lesionlake.operators.images.recipes import (
    N_VIEWS,
    IDENTITY_PARAMS,
    TTA_AUGMENTATIONS,
)
from lesionlake.operators.images.records import TENSOR_BYTES
from lesionlake.operators.images.tensors import Normalize
from lesionlake.workspace import ship_package

_VIEW_PARAMS_SCHEMA = """
    view_no INT, hflip BOOLEAN, vflip BOOLEAN, angle DOUBLE, brightness DOUBLE, contrast DOUBLE, saturation DOUBLE,
    step_order STRING
"""


def sample_view_params(key: str = "example_id", n_views: int = N_VIEWS) -> Column:
    """Return an array column with each view's `view_no` and random parameters, matching `expand_tta_views`."""

    def build_view_params(view_no: Column) -> Column:
        random_params = collect_random_params(
            TTA_AUGMENTATIONS, KeyedRandom(key).fork(view_no)
        )
        fields = [
            F.when(view_no > 0, random_params[name])
            .otherwise(F.expr(IDENTITY_PARAMS[name]))
            .alias(name)
            for name in IDENTITY_PARAMS
        ]
        return F.struct(view_no.alias("view_no"), *fields)

    return F.transform(F.lit(list(range(n_views))), build_view_params)


def register_view_udtf(
    spark: SparkSession,
    name: str = "photo_views",
    records: Sequence[Transform] = TENSOR_BYTES,
) -> None:
    """Register `name(height, width, pixels, draws)`, which emits a row per view with its parameters and `records`.

        SELECT f.example_id, v.* FROM frames f, LATERAL photo_views(f.height, f.width, f.pixels, f.draws) v

    `draws` is the array from `sample_view_params`, or any subset of it. The UDTF is deterministic, so task retries
    produce the same views. Each frame is serialised to Python once for all its views; invalid frames emit no rows.
    """
    ship_package(spark)
    output_fields = [
        f"{column} {data_type}"
        for step in records
        for column, data_type in step.columns.items()
    ]
    schema = StructType.fromDDL(", ".join([_VIEW_PARAMS_SCHEMA, *output_fields]))

    class PhotoViews:
        def __init__(self):
            retain_freed_memory()

        def eval(
            self, height: int, width: int, pixels: bytes, draws: list[Row]
        ) -> Iterator[tuple]:
            if not (
                pixels
                and draws
                and min(height or 0, width or 0) > 0
                and len(pixels) == 3 * height * width
            ):
                return
            image = Resize().apply(
                frame_to_image({"height": height, "width": width, "pixels": pixels}), {}
            )
            views = [params.asDict() for params in draws]
            for view in views:
                apply_transforms(
                    image,
                    view,
                    [
                        *(TTA_AUGMENTATIONS if view["view_no"] else ()),
                        Normalize(),
                        *records,
                    ],
                )
            for step in records:
                step.finish()
            yield from (
                tuple(_to_python_value(view[column]) for column in schema.names)
                for view in views
            )

    spark.udtf.register(
        name, F.udtf(PhotoViews, returnType=schema, useArrow=True).asDeterministic()
    )


def _to_python_value(value):
    return (
        np.asarray(value).tolist()
        if isinstance(value, np.ndarray | np.generic | tuple)
        else value
    )
