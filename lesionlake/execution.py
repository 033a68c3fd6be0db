"""Execution helpers: repartitioning, bounded collects, concurrent actions and row-wise Python transforms."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lesionlake.workspace import output_folder, qualified_path, ship_package

MAX_SUMMARY_ROWS = 10_000
OUTPUT_BATCH_BYTES = 4 * 2**20
OUTPUT_BATCH_ROWS = 10_000
INPUT_BATCH_BYTES = 3 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

RowFunction = Callable[[dict], Iterable[dict]]


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys`, using the larger of the core count and the configured shuffle partition count.

    Spark sizes partitions by bytes, which leaves cores idle on small but compute-heavy inputs such as
    compressed images. An explicit partition count prevents Spark from coalescing the partitions.
    """
    return rows.repartition(get_target_parallelism(rows.sparkSession), *keys)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan only if it has fewer partitions than cores, so large inputs are never shuffled."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= n_cores
        else scan.repartition(n_cores, *keys)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Write `rows` to shared storage, bucketed by `key`, so joins within a `with` block do not shuffle them."""
    spark = rows.sparkSession
    table = f"lesionlake_{uuid.uuid4().hex}"
    writer = repartition_by_keys(rows, key).write.bucketBy(
        get_target_parallelism(spark), key
    )
    writer.saveAsTable(
        table, "parquet", path=qualified_path(spark, output_folder(spark, "buckets"))
    )
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def collect_summary(summary: DataFrame, max_rows: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small aggregate (one row per class, split or feature), raising ValueError if it exceeds `max_rows`."""
    rows = summary.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {summary.columns}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. The data is sent to the JVM once, so reading it starts no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def background(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a Spark action to a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(threads) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results."""
    with background(spark, len(actions)) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]


def retain_freed_memory() -> None:
    """Prevent this task's C allocator from releasing every image-sized temporary array back to the OS.

    The resulting page faults can cost as much as the computation itself. Once glibc has freed a large block,
    it retains blocks up to that size for reuse.
    """
    np.empty(30 * 2**20, np.uint8)


def flat_map_rows(
    rows: DataFrame,
    row_fn: RowFunction,
    schema: str,
    drop_columns: Sequence[str] = (),
    before_flush: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Map each row to zero or more rows, for image and file processing that requires Python.

    `row_fn` receives a row as a dict and yields dicts matching `schema`; ARRAY values may be numpy arrays. Input
    columns are passed through unless they are in `drop_columns`, are replaced by `schema` or start with an
    underscore. Output is flushed every few megabytes, regardless of how much a single row expands.
    `before_flush` is called just before each flush and may still update the yielded dicts.

    A worker holds several copies of its input batch, so input batches are also limited to a few megabytes unless
    the session configures its own batch size.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, INPUT_BATCH_BYTES)
    added = StructType.fromDDL(schema)
    passthrough = [
        f
        for f in rows.schema
        if f.name not in (*drop_columns, *added.names) and not f.name.startswith("_")
    ]
    passthrough_names = [field.name for field in passthrough]
    arrow_schema = to_arrow_schema(added)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[dict]
    ) -> pa.RecordBatch:
        before_flush()
        columns = [batch[name].take(row_indices) for name in passthrough_names]
        columns += [
            pa.array([result.get(field.name) for result in results], field.type)
            for field in arrow_schema
        ]
        return pa.record_batch(columns, names=[*passthrough_names, *arrow_schema.names])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        for batch in batches:
            row_indices, results, n_bytes = [], [], 0
            for row_index, row in enumerate(batch.to_struct_array()):
                for result in row_fn(row.as_py()):
                    row_indices.append(row_index)
                    results.append(result)
                    n_bytes += sum(
                        memoryview(v).nbytes
                        for v in result.values()
                        if isinstance(v, bytes | np.ndarray)
                    )
                    if (
                        n_bytes >= OUTPUT_BATCH_BYTES
                        or len(results) >= OUTPUT_BATCH_ROWS
                    ):
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, n_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return rows.mapInArrow(process_batches, StructType([*passthrough, *added]))
