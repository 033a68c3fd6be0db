"""Four classifier architectures that fuse an image embedding with metadata, and their image backbone."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from lesionlake.models.layers import (
    BackwardFn,
    Dense,
    Dropout,
    Layer,
    Norm,
    ForwardContext,
    Weights,
    forward_layers,
    relu,
    silu,
)
from lesionlake.operators.images.networks import ImageNetwork

BACKBONE_KIND = "backbone"
BACKBONE_LAYER = "patch"


@dataclass(frozen=True)
class Architecture:
    """Layers of a fusion classifier.

    `gate` maps metadata to a scale and shift per image channel, `meta` maps it to an embedding that is concatenated
    to the image embedding, and `head` outputs two logits. Gating is affine, so it can be applied after pooling.

    Attributes:
        bounded: whether the gate's scale is limited to within 0.5 of 1.
        with_crop: whether the lesion crop embedding is concatenated after the full-image embedding.
    """

    head: Sequence[Layer]
    gate: Sequence[Layer] = ()
    meta: Sequence[Layer] = ()
    bounded: bool = False
    with_crop: bool = False

    @property
    def statistics(self) -> list[str]:
        """Names of the layers that store running variances and means instead of weights."""
        return [
            layer.statistics
            for layer in self.meta
            if isinstance(layer, Norm) and layer.statistics
        ]

    def shapes(
        self, n_image: int, n_metadata: int, widths: Mapping[str, int]
    ) -> dict[str, tuple[int, int]]:
        """Return the (n_out, n_in) shape of every layer, given the hidden layer `widths`."""
        widths = {
            **widths,
            self.head[-1].name: 2,
            **{layer.name: 2 * n_image for layer in self.gate[-1:]},
        }
        shapes = {}

        def infer_shapes(layers: Sequence[Layer], width: int) -> int:
            for layer in layers:
                if isinstance(layer, Dense):
                    shapes[layer.name] = (widths.get(layer.name, 0), width)
                    width = shapes[layer.name][0]
                elif isinstance(layer, Norm):
                    shapes.update(
                        {
                            name: (width, 1)
                            for name in (layer.name, layer.statistics)
                            if name
                        }
                    )
            return width if layers else 0

        infer_shapes(self.gate, n_metadata)
        infer_shapes(self.head, n_image + infer_shapes(self.meta, n_metadata))
        return shapes

    def margins(
        self, image: np.ndarray, metadata: np.ndarray, ctx: ForwardContext
    ) -> tuple[np.ndarray, BackwardFn]:
        """Return the margins (logit 1 minus logit 0) and a function that backpropagates to the image embedding."""
        fused = image
        if self.gate:
            gate_output, gate_backward = forward_layers(self.gate, metadata, ctx)
            gamma = gate_output[..., : image.shape[-1]]
            beta = gate_output[..., image.shape[-1] :]
            scale_delta = 0.5 * np.tanh(gamma) if self.bounded else gamma
            fused = (1 + scale_delta) * image + beta
        if self.meta:
            meta_embedding, meta_backward = forward_layers(self.meta, metadata, ctx)
            fused = np.concatenate([fused, meta_embedding], axis=-1)
        logits, head_backward = forward_layers(self.head, fused, ctx)

        def backward(grad_margins):
            grad = head_backward(np.stack([-grad_margins, grad_margins], axis=-1))
            if self.meta:
                meta_backward(grad[..., image.shape[-1] :])
            grad = grad[..., : image.shape[-1]]
            if not self.gate:
                return grad
            grad_gamma = (
                grad
                * image
                * (0.5 - 2 * scale_delta * scale_delta if self.bounded else 1)
            )
            gate_backward(np.concatenate([grad_gamma, grad], axis=-1))
            return grad * (1 + scale_delta)

        return logits[..., 1] - logits[..., 0], backward


_AFFINE_LAYERS = {
    "gate": (Dense("gate1"), relu, Dropout(0.4), Dense("gate2")),
    "head": (Dense("head1"), relu, Dropout(0.7), Dense("head2")),
}

# Architectures by classifier kind. Layer names match those stored in checkpoints.
ARCHITECTURES = {
    "late": Architecture(
        meta=(
            Dense("meta1"),
            Norm("meta_norm", "meta_stats"),
            relu,
            Dropout(0.5),
            Dense("meta2"),
            relu,
            Dropout(0.4),
        ),
        head=(Dense("head1"), relu, Dropout(0.6), Dense("head2")),
    ),
    "affine": Architecture(**_AFFINE_LAYERS),
    "dual": Architecture(**_AFFINE_LAYERS, with_crop=True),
    "bounded": Architecture(
        gate=(Dense("gate1"), relu, Dropout(0.1), Dense("gate2"), relu, Dense("gate3")),
        meta=(
            Dense("meta1"),
            Norm("meta_norm"),
            silu,
            Dropout(0.3),
            Dense("meta2"),
            silu,
        ),
        head=(Dense("head1"), silu, Dropout(0.2), Dense("head2")),
        bounded=True,
    ),
}


@dataclass(frozen=True)
class Model:
    """A classifier or backbone with its weights. A classifier trained on images also includes its backbone."""

    kind: str
    weights: Weights

    @property
    def architecture(self) -> Architecture:
        return ARCHITECTURES[self.kind]

    @property
    def n_metadata(self) -> int:
        first_layer, *_ = self.architecture.gate or self.architecture.meta
        return self.weights[first_layer.name][0].shape[1]

    @property
    def n_channels(self) -> int:
        """Embedding size of one image branch: the output size of a backbone or the input size of a classifier."""
        if self.kind == BACKBONE_KIND:
            return len(self.weights[BACKBONE_LAYER][1])
        meta_width = len(self.weights["meta2"][1]) if self.architecture.meta else 0
        return (self.weights["head1"][0].shape[1] - meta_width) // (
            1 + self.architecture.with_crop
        )

    @property
    def takes_edges(self) -> bool:
        """Whether the backbone's square patches have an edge channel after the RGB channels."""
        n_inputs = self.weights[BACKBONE_LAYER][0].shape[1]
        return 4 * math.isqrt(n_inputs // 4) ** 2 == n_inputs

    def with_edge_channel(self) -> Model:
        """Return a copy of this RGB backbone with a fourth channel initialized to the mean of the RGB weights."""
        matrix, biases = self.weights[BACKBONE_LAYER]
        edge_weights = matrix.reshape(len(matrix), 3, -1).mean(axis=1)
        return Model(
            self.kind,
            {
                **self.weights,
                BACKBONE_LAYER: (np.hstack([matrix, edge_weights]), biases),
            },
        )

    @property
    def network(self) -> ImageNetwork:
        """The backbone wrapped as an `ImageNetwork`, the interface for user-supplied networks."""
        return ImageNetwork(
            lambda: self.feature_maps, self.takes_edges, gains_from_batches=False
        )

    def feature_maps(self, tensors: np.ndarray) -> np.ndarray:
        """Apply the backbone's dense layer and ReLU to each square patch. Returns shape (batch, channels, patches)."""
        matrix, biases = self.weights[BACKBONE_LAYER]
        # Process one tensor at a time so its patches stay in the CPU cache for the matmul; a full batch would not fit.
        outputs = np.concatenate(
            [extract_patches(tensor[None], matrix) @ matrix.T for tensor in tensors]
        )
        return np.maximum(outputs + biases, 0).transpose(0, 2, 1)


def extract_patches(tensors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Split each tensor into non-overlapping patches sized for `matrix`, flattened in (channel, row, column) order."""
    n_tensors, channels, height, width = tensors.shape
    patch_size = math.isqrt(matrix.shape[1] // channels)
    # View each patch row as a single element, which is much faster to copy than individual values.
    patch_rows = np.ascontiguousarray(tensors).view(f"V{patch_size * tensors.itemsize}")
    grid = patch_rows.reshape(
        n_tensors, channels, height // patch_size, patch_size, width // patch_size
    ).transpose(0, 2, 4, 1, 3)
    return (
        np.ascontiguousarray(grid)
        .view(tensors.dtype)
        .reshape(n_tensors, -1, matrix.shape[1])
    )


def init_model(
    kind: str, n_image: int, n_metadata: int, widths: Mapping[str, int], seed: int
) -> Model:
    """Initialize a model with small uniform weights. Normalization parameters and gating start as the identity."""
    architecture = ARCHITECTURES[kind]
    rng = np.random.default_rng(seed)
    layers = (*architecture.gate[:-1], *architecture.meta, *architecture.head)
    random_init_names = {layer.name for layer in layers if isinstance(layer, Dense)}
    zero_init_names = {layer.name for layer in architecture.gate[-1:]}
    weights = {}
    for name, (n_out, n_in) in architecture.shapes(n_image, n_metadata, widths).items():
        if name in random_init_names:
            matrix = rng.uniform(-1, 1, (n_out, n_in)) / math.sqrt(max(n_in, 1))
        else:
            matrix = np.full((n_out, n_in), 0 if name in zero_init_names else 1)
        weights[name] = (matrix.astype(np.float32), np.zeros(n_out, np.float32))
    return Model(kind, weights)
