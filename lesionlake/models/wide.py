"""L2-regularised logistic regression for data with a high-cardinality one-hot feature.

MLlib's solver collects a full-length gradient in each of hundreds of passes. However, each row has only one category
of a one-hot feature, so after partitioning by category, each task can solve for its category weights locally, given
any shared weights. Newton's method on the shared weights alone then needs about ten passes, and the size of their
aggregates is independent of the cardinality. The category weights are collected once, at the end.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import cached, collect_summary, retain_freed_memory
from lesionlake.workspace import ship_package

# To avoid skew, a category with more rows than this is treated as a shared feature, so its rows can span partitions.
MAX_ROWS_PER_CATEGORY = 4096

# The full Hessian is computed for this many of the most frequent shared features, and only the diagonal for the rest.
MAX_DENSE_INPUTS = 512

_ROWS_PER_TASK = 4096
_LBFGS_HISTORY_SIZE = 20

# Fitting stops when a step's expected decrease falls below this fraction of the objective.
_TOLERANCE = 1e-11


class _RowBlock(NamedTuple):
    """A block of rows grouped by category. Rows without a category are grouped under -1, with feature value 0.

    Attributes:
        rows, columns, values: the shared features in sparse COO format. Column 0 is the intercept and is not stored.
        categories, starts: each group's coefficient index and first row offset.
        groups, own_values, targets, weights: each row's group index, category feature value, target and weight.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    categories: np.ndarray
    starts: np.ndarray
    groups: np.ndarray
    own_values: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


class _ObjectiveTerms(NamedTuple):
    """The objective and its derivatives with respect to the shared weights, at the optimal category weights."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    diagonal: np.ndarray

    def plus(self, other: _ObjectiveTerms) -> _ObjectiveTerms:
        return _ObjectiveTerms(*map(np.add, self, other))


def fit_wide_logistic_regression(
    train_df: DataFrame, n_features: int, penalty: float, max_iter: int
) -> LogisticRegressionModel:
    """Minimise the mean of `weight` times the cross-entropy with `target`, plus `penalty` times the squared L2 norm.

    `features` must be vectors of size `n_features` and `penalty` must be positive. The intercept is not regularised.
    """
    spark = train_df.sparkSession
    vector_struct = F.unwrap_udt("features")
    ship_package(spark)
    indices = F.coalesce(
        vector_struct["indices"],
        F.transform(vector_struct["values"], lambda _, position: position),
    )
    sparse_df = train_df.select(
        indices.alias("indices"),
        vector_struct["values"].alias("values"),
        "target",
        "weight",
    )
    n_rows, (category, shared_indices) = train_df.count(), _split_features(
        sparse_df, n_features
    )
    n_partitions = min(
        math.ceil(n_rows / _ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    partition_key = F.expr("if(category < 0, xxhash64(indices, values), category)")
    partitioned_df = (
        sparse_df.withColumn("category", category)
        .repartition(n_partitions, partition_key)
        .sortWithinPartitions("category")
    )
    packed_df = partitioned_df.mapInArrow(
        partial(_pack_blocks, shared=shared_indices), "block BINARY"
    )
    blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    l2_strength = 2 * penalty * n_rows
    n_shared = 1 + len(shared_indices)
    coefficients = np.zeros(n_features)
    try:
        shared_weights = _minimise(
            partial(
                _aggregate_objective_terms,
                blocks,
                l2_strength,
                min(n_shared, MAX_DENSE_INPUTS),
            ),
            n_shared,
            max_iter,
        )
        coefficients[shared_indices] = shared_weights[1:]
        for positions, category_weights in blocks.map(
            lambda block: (
                block.categories,
                _solve_category_weights(block, shared_weights, l2_strength)[0],
            )
        ).collect():
            coefficients[positions[positions >= 0]] = category_weights[positions >= 0]
    finally:
        blocks.unpersist()
    # MLlib's Python API cannot construct a model from coefficients, so call the JVM constructor directly.
    constructor_args = (
        LogisticRegression().uid,
        Vectors.dense(coefficients),
        float(shared_weights[0]),
    )
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(java_class, *constructor_args)
    )


def _split_features(sparse_df: DataFrame, n_features: int) -> tuple[Column, np.ndarray]:
    """Return each row's category (or -1) and the indices of all other features that occur, most frequent first.

    The one-hot feature is taken to be the widest index range that is stored in exactly one slot of `indices`, which
    guarantees that no row has two of its categories.
    """
    with cached(
        sparse_df.select(F.posexplode("indices").alias("slot", "at"))
        .groupBy("slot", "at")
        .count()
    ) as index_counts_df:
        slot_ranges = sorted(
            collect_summary(
                index_counts_df.groupBy("slot").agg(F.min("at"), F.max("at")),
                n_features,
            )
        )
        disjoint_ranges, max_high = [], -1
        for (slot, low, high), next_low in zip(
            slot_ranges, [*(low for _, low, _ in slot_ranges[1:]), n_features]
        ):
            if max_high < low and high < next_low:
                disjoint_ranges.append((slot, low, high))
            max_high = max(max_high, high)
        slot, low, high = max(
            disjoint_ranges,
            key=lambda slot_range: slot_range[2] - slot_range[1],
            default=(-1, 0, -1),
        )
        shared_counts_df = (
            index_counts_df.filter(f"slot != {slot} OR count > {MAX_ROWS_PER_CATEGORY}")
            .groupBy("at")
            .agg(F.sum("count").alias("n"))
        )
        shared_indices = (
            shared_counts_df.toArrow()
            .sort_by([("n", "descending"), ("at", "ascending")])["at"]
            .to_numpy()
        )
    category = F.get("indices", slot)
    skewed_categories = shared_indices[
        (low <= shared_indices) & (shared_indices <= high)
    ].tolist()
    return (
        F.coalesce(F.when(~category.isin(skewed_categories), category), F.lit(-1)),
        shared_indices,
    )


def _pack_blocks(
    parts: Iterable[pa.RecordBatch], shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sort_order = np.argsort(shared).astype(np.int32)
    for table in _rebatch_by_category(parts):
        category, targets, weights = (
            table[name].to_numpy() for name in ("category", "target", "weight")
        )
        positions, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("indices", "values")
        )
        rows = np.repeat(
            np.arange(len(table), dtype=np.int32),
            pc.list_value_length(table["indices"]).to_numpy(),
        )
        is_category = positions == category[rows]
        columns = (
            1 + sort_order[np.searchsorted(shared[sort_order], positions[~is_category])]
        )
        groups = np.unique(category, return_index=True, return_inverse=True)
        category_values = np.bincount(
            rows[is_category], values[is_category], len(table)
        )
        block = _RowBlock(
            rows[~is_category],
            columns,
            values[~is_category],
            *groups,
            category_values,
            targets,
            weights,
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _rebatch_by_category(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by category so that no category spans two batches."""
    pending = []
    for batch in filter(len, parts):
        table = pa.Table.from_batches([*pending, batch])
        category = table["category"].to_numpy()
        n_complete = (
            len(table)
            if category[-1] < 0
            else int(np.searchsorted(category, category[-1]))
        )
        if n_complete:
            yield table.slice(0, n_complete)
        pending = (
            table.slice(n_complete).to_batches() if n_complete < len(table) else []
        )
    if pending:
        yield pa.Table.from_batches(pending)


def _loss_derivatives(
    block: _RowBlock, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's loss with respect to its margin."""
    probability = np.exp(-np.logaddexp(0, -margins))
    return block.weights * (
        probability - block.targets
    ), block.weights * probability * (1 - probability)


def _solve_category_weights(
    block: _RowBlock, shared: np.ndarray, stiffness: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal category weights and the row margins, given the `shared` weights and L2 strength `stiffness`.

    Uses Newton's method, falling back to bisection when a step leaves its bracket.
    """
    shared_margins = shared[0] + np.bincount(
        block.rows, block.values * shared[block.columns], len(block.targets)
    )
    high = (
        np.bincount(block.groups, block.weights * np.abs(block.own_values)) / stiffness
    )
    low, category_weights = -high, np.zeros_like(high)
    for _ in range(200):
        row_grad, row_hess = _loss_derivatives(
            block, shared_margins + block.own_values * category_weights[block.groups]
        )
        gradient = (
            np.bincount(block.groups, row_grad * block.own_values)
            + stiffness * category_weights
        )
        candidate = category_weights - gradient / (
            np.bincount(block.groups, row_hess * block.own_values**2) + stiffness
        )
        if not (unconverged := np.abs(candidate - category_weights) > 1e-12).any():
            break
        low = np.where(gradient < 0, category_weights, low)
        high = np.where(gradient > 0, category_weights, high)
        category_weights = np.where(
            unconverged & ((candidate <= low) | (candidate >= high)),
            (low + high) / 2,
            candidate,
        )
    return (
        category_weights,
        shared_margins + block.own_values * category_weights[block.groups],
    )


def _compute_block_terms(
    block: _RowBlock, shared: np.ndarray, stiffness: float, n_dense: int
) -> _ObjectiveTerms:
    """Compute one block's loss, gradient and Hessian.

    The dense Hessian is a Schur complement, which accounts for the category weights adjusting to the shared weights.
    """
    retain_freed_memory()
    category_weights, margins = _solve_category_weights(block, shared, stiffness)
    row_grad, row_hess = _loss_derivatives(block, margins)
    loss = (
        block.weights @ (np.logaddexp(0, margins) - block.targets * margins)
        + stiffness / 2 * category_weights @ category_weights
    )
    gradient = np.bincount(
        block.columns, block.values * row_grad[block.rows], len(shared)
    ).astype(np.float64)
    gradient[0] = row_grad.sum()
    diagonal = np.bincount(
        block.columns, block.values**2 * row_hess[block.rows], len(shared)
    )[n_dense:]

    design_matrix = np.zeros((len(margins), n_dense))
    is_dense = block.columns < n_dense
    design_matrix[:, 0] = 1
    design_matrix[block.rows[is_dense], block.columns[is_dense]] = block.values[
        is_dense
    ]
    design_matrix *= np.sqrt(row_hess)[:, None]
    category_hess = (
        np.bincount(block.groups, row_hess * block.own_values**2) + stiffness
    )
    cross_terms = np.add.reduceat(
        design_matrix
        * (block.own_values * np.sqrt(row_hess / category_hess[block.groups]))[:, None],
        block.starts,
    )
    return _ObjectiveTerms(
        loss,
        gradient,
        design_matrix.T @ design_matrix - cross_terms.T @ cross_terms,
        diagonal,
    )


def _aggregate_objective_terms(
    blocks: RDD[_RowBlock], stiffness: float, n_dense: int, shared: np.ndarray
) -> _ObjectiveTerms:
    terms = blocks.map(
        partial(
            _compute_block_terms, shared=shared, stiffness=stiffness, n_dense=n_dense
        )
    ).treeReduce(_ObjectiveTerms.plus)
    l2_diagonal = np.append(0, np.full(len(shared) - 1, stiffness))
    return terms.plus(
        _ObjectiveTerms(
            l2_diagonal @ shared**2 / 2,
            l2_diagonal * shared,
            np.diag(l2_diagonal[:n_dense]),
            l2_diagonal[n_dense:],
        )
    )


def _minimise(
    objective_fn: Callable[[np.ndarray], _ObjectiveTerms], n_weights: int, max_iter: int
) -> np.ndarray:
    """Run Newton's method with backtracking line search, using L-BFGS corrections if the Hessian is partly diagonal."""
    weights = np.zeros(n_weights)
    terms = objective_fn(weights)
    if not math.isfinite(terms.loss):
        raise ValueError("the features of the training rows must be finite")
    history = deque(maxlen=_LBFGS_HISTORY_SIZE if len(terms.diagonal) else 0)
    for _ in range(max_iter):
        step = -_lbfgs_direction(terms, history)
        while (expected_decrease := -terms.gradient @ step) > _TOLERANCE * terms.loss:
            if (
                new_terms := objective_fn(weights + step)
            ).loss <= terms.loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return weights + step
        history.append((step, new_terms.gradient - terms.gradient))
        weights, terms = weights + step, new_terms
    return weights


def _lbfgs_direction(
    terms: _ObjectiveTerms, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the inverse Hessian to the gradient, using the L-BFGS two-loop recursion over `history`."""
    residual = terms.gradient
    alphas = []
    n_dense = len(terms.curvature)
    for step, grad_delta in reversed(history):
        alphas.append(step @ residual / (step @ grad_delta))
        residual = residual - alphas[-1] * grad_delta
    direction = np.append(
        np.linalg.solve(terms.curvature, residual[:n_dense]),
        residual[n_dense:] / terms.diagonal,
    )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
