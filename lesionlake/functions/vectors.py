"""Column expressions for building MLlib vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# VectorUDT type tag for sparse vectors.
_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, dense_prefix: Column, hot_indices: Column) -> Column:
    """Build a sparse vector of length `size` that starts with the array `dense_prefix` and has 1s at `hot_indices`.

    `hot_indices` must be in ascending order and come after the prefix.

    MLlib's encoder and assembler store metadata for every slot, so the schema grows with the number of categories.
    Spark cannot cast a struct to a vector, but a JSON round trip converts it losslessly without leaving the JVM.
    """
    udt_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
        F.lit(size).alias("size"),
        F.concat(F.transform(dense_prefix, lambda _, index: index), hot_indices).alias(
            "indices"
        ),
        F.concat(
            dense_prefix.cast("array<double>"),
            F.array_repeat(F.lit(1.0), F.size(hot_indices)),
        ).alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(udt_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
