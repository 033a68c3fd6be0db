"""Neural network layers used by the classifiers.

A layer is called with a batch of values and a `ForwardContext`. It returns its output and a backward function that
maps the output gradient to the input gradient and writes the layer's weight gradients to the context.
Values may have a leading axis that stacks several batches, in which case gradients are computed per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Maps each layer name to its (weight matrix, bias vector), with one row and one bias per unit.
Weights = dict[str, tuple[np.ndarray, np.ndarray]]
BackwardFn = Callable[[np.ndarray], np.ndarray]

NORM_EPSILON = 1e-5


class StackedRandom(NamedTuple):
    """Random number source for stacked batches, with a separate generator per batch."""

    generators: Sequence[np.random.Generator]

    def random(self, shape: tuple[int, ...], dtype: type) -> np.ndarray:
        samples = np.empty(shape, dtype)
        for generator, batch_samples in zip(self.generators, samples):
            generator.random(dtype=dtype, out=batch_samples)
        return samples


@dataclass(frozen=True)
class ForwardContext:
    """Weights for a forward pass and, in training only, the gradient buffers and the dropout RNG."""

    weights: Weights
    gradients: Weights | None = None
    random: np.random.Generator | StackedRandom | None = None


class SparseBatch(NamedTuple):
    """A batch of wide, sparse vectors, stored as their `values` in the `columns` where any vector is non-zero."""

    values: np.ndarray
    columns: np.ndarray


Layer = Callable[[np.ndarray, ForwardContext], tuple[np.ndarray, BackwardFn]]


def forward_layers(
    layers: Sequence[Layer], values: np.ndarray, ctx: ForwardContext
) -> tuple[np.ndarray, BackwardFn]:
    backward_fns = []
    for layer in layers:
        values, backward_fn = layer(values, ctx)
        backward_fns.append(backward_fn)

    def backward(grad):
        for backward_fn in reversed(backward_fns):
            grad = backward_fn(grad)
        return grad

    return values, backward


@dataclass(frozen=True)
class Dense:
    """Fully connected layer. For `SparseBatch` input, only the weights of the batch's columns are used.

    Sparse input is always data rather than another layer's output, so no input gradient is computed for it.
    """

    name: str

    def __call__(self, values, ctx):
        if isinstance(values, list):
            return self._one_by_one(values, ctx)
        values, columns = values if isinstance(values, SparseBatch) else (values, None)
        matrix, biases = ctx.weights[self.name]

        def backward(grad):
            grad_matrix, grad_biases = ctx.gradients[self.name]
            grad.sum(axis=-2, out=grad_biases)
            if columns is not None:
                grad_matrix[..., columns] = grad.mT @ values
                return None
            np.matmul(grad.mT, values, out=grad_matrix)
            return grad @ matrix

        outputs = values @ (matrix if columns is None else matrix[:, columns]).T
        outputs += biases
        return outputs, backward

    def _one_by_one(self, batches: list[SparseBatch], ctx: ForwardContext):
        """Apply the layer to each sparse batch separately, since their columns differ."""
        matrix, biases = ctx.weights[self.name]

        def backward(grad):
            grad_matrix, grad_biases = ctx.gradients[self.name]
            grad.sum(axis=-2, out=grad_biases)
            for batch_grad_matrix, batch_grad, (values, columns) in zip(
                grad_matrix, grad, batches
            ):
                batch_grad_matrix[:, columns] = batch_grad.T @ values

        return (
            np.stack([values @ matrix[:, columns].T for values, columns in batches])
            + biases,
            backward,
        )


@dataclass(frozen=True)
class Norm:
    """Layer normalization, or batch normalization if `statistics` names the running variances and means."""

    name: str
    statistics: str | None = None

    def __call__(self, values, ctx):
        scale, shift = ctx.weights[self.name]
        reduce_kwargs = {"axis": -2 if self.statistics else -1, "keepdims": True}
        if self.statistics and ctx.gradients is None:
            variance, mean = (stat.T for stat in ctx.weights[self.statistics])
        else:
            variance, mean = values.var(**reduce_kwargs), values.mean(**reduce_kwargs)
        std = np.sqrt(variance + NORM_EPSILON)
        normalized = (values - mean) / std

        def backward(grad):
            if self.statistics:
                running_stats = ctx.weights[self.statistics]
                deltas = ctx.gradients[self.statistics]
                for running_stat, batch_stat, delta in zip(
                    running_stats, (variance, mean), deltas
                ):
                    delta[:] = running_stat - batch_stat.reshape(delta.shape)
            grad_scale, grad_shift = ctx.gradients[self.name]
            grad_scale[..., 0], grad_shift[:] = (grad * normalized).sum(
                axis=-2
            ), grad.sum(axis=-2)
            grad_normalized = grad * scale.T
            return (
                grad_normalized
                - grad_normalized.mean(**reduce_kwargs)
                - normalized * (grad_normalized * normalized).mean(**reduce_kwargs)
            ) / std

        return normalized * scale.T + shift, backward


@dataclass(frozen=True)
class Dropout:
    rate: float

    def __call__(self, values, ctx):
        if ctx.random is None:
            return values, lambda grad: grad
        mask = (ctx.random.random(values.shape, np.float32) >= self.rate) * np.float32(
            1 / (1 - self.rate)
        )
        return values * mask, lambda grad: grad * mask


def relu(values, _run):
    return np.maximum(values, 0), lambda grad: grad * (values > 0)


def silu(values, _run):
    gate = 0.5 * values
    np.tanh(gate, out=gate)
    gate *= 0.5
    gate += 0.5
    output = values * gate
    return output, lambda grad: grad * (gate + output * (1 - gate))
