"""Binary classification losses, computed from the margin (the logit of label 1 minus the logit of label 0)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lesionlake.functions.numbers import sigmoid, softplus


@dataclass(frozen=True)
class Loss:
    """Cross-entropy on hard or soft labels, with optional class weights, label smoothing and focal weighting.

    Attributes:
        class_weights: the weights of label 0 and label 1, interpolated for soft labels.
        smoothing: the fraction of the target's probability mass assigned to the other class.
        gamma: the focal exponent, which down-weights well-classified examples.
        per_batch_weight: whether to normalise the batch loss by the sum of weights instead of the batch size.
    """

    class_weights: tuple[float, float] = (1.0, 1.0)
    smoothing: float = 0.0
    gamma: float = 0.0
    per_batch_weight: bool = False

    def weight(self, target):
        """Return the class weight for `target`, which may be a Column or an array."""
        neg_weight, pos_weight = self.class_weights
        return target * (pos_weight - neg_weight) + neg_weight

    def of_row(self, margin: Column, target: Column) -> Column:
        """Compute the weighted per-row loss. Numerically stable for large margins, without clamping."""
        target = target.cast("double")
        smoothed = self.smoothed(target)
        loss = self.weight(target) * (
            smoothed * softplus(-margin) + (1.0 - smoothed) * softplus(margin)
        )
        if not self.gamma:
            return loss
        return loss * F.pow(
            target * sigmoid(-margin) + (1.0 - target) * sigmoid(margin), self.gamma
        )

    def of_batch(
        self, margin: np.ndarray, target: np.ndarray
    ) -> tuple[float | list[float], np.ndarray]:
        """Compute the loss of a batch (or of each stacked batch) and its gradient with respect to the margins."""
        smoothed = self.smoothed(target)
        weight = self.weight(target)
        neg_log_prob = np.logaddexp(0, -margin)
        probability = np.exp(-neg_log_prob)
        loss = neg_log_prob + (1 - smoothed) * margin
        grad = probability - smoothed
        if self.gamma:
            error_prob = np.maximum(
                target + (1 - 2 * target) * probability, np.finfo(margin.dtype).tiny
            )
            error_prob_grad = (1 - 2 * target) * probability * (1 - probability)
            focal_weight = error_prob**self.gamma
            loss, grad = focal_weight * loss, focal_weight * (
                grad + self.gamma * loss * error_prob_grad / error_prob
            )
        normalised_weight = weight / (
            weight.sum(axis=-1, keepdims=True)
            if self.per_batch_weight
            else weight.shape[-1]
        )
        return np.vecdot(normalised_weight, loss).tolist(), normalised_weight * grad

    def smoothed(self, target):
        """Apply label smoothing to `target`, which may be a Column or an array."""
        return target * (1.0 - 2.0 * self.smoothing) + self.smoothing


# Focal loss presets: class weights (alpha), label smoothing and focal exponent (gamma).
FOCAL_PRESETS = {
    "plain": Loss(class_weights=(0.35, 0.65), smoothing=0.0, gamma=2.0),
    "smoothed": Loss(class_weights=(0.38, 0.62), smoothing=0.03, gamma=1.5),
}


def balanced_loss(class_sizes: Mapping[int, int]) -> Loss:
    """Build a cross-entropy loss that gives both classes equal total weight. A missing class gets weight 1."""
    total = sum(class_sizes.values())
    neg_weight, pos_weight = (
        total / (2 * class_sizes[label]) if class_sizes.get(label) else 1.0
        for label in (0, 1)
    )
    return Loss(class_weights=(neg_weight, pos_weight), per_batch_weight=True)


def smoothed_loss(
    class_sizes: Mapping[int, float], label_smoothing: float = 0.05
) -> Loss:
    """Build a cross-entropy loss with inverse-frequency weights summing to 2 and smoothing split across classes."""
    total = sum(class_sizes.values())
    prevalence = class_sizes.get(1, 0) / total if total else 0.5
    return Loss(
        class_weights=(2 * prevalence, 2 * (1 - prevalence)),
        smoothing=label_smoothing / 2,
    )
