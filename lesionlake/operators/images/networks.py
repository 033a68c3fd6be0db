"""User-supplied image networks, cached in each Python worker across tasks."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, lru_cache
from uuid import UUID, uuid4

import numpy as np

Network = Callable[[np.ndarray], np.ndarray]
NetworkLoader = Callable[[], Network]

# Number of networks a worker caches before evicting the least recently used.
MAX_CACHED_NETWORKS = 4


@dataclass(frozen=True)
class ImageNetwork:
    """A lazy network loader whose result is cached per Python worker and reused across tasks and jobs.

    Attributes:
        load: runs on the executor, so it may open a runtime that cannot be pickled. Returns a function that maps a
            batch of tensors to embeddings or channels-first feature maps.
        takes_edges: whether input tensors for two-branch models need a fourth (edge) channel.
        gains_from_batches: whether batched inference is faster. If false, tensors are passed one at a time.
    """

    load: NetworkLoader = field(compare=False)
    takes_edges: bool = False
    identity: UUID = field(default_factory=uuid4)
    gains_from_batches: bool = True

    @classmethod
    def of(cls, loader: NetworkLoader) -> ImageNetwork:
        return loader if isinstance(loader, cls) else cls(loader)

    def __call__(self) -> Network:
        return _load_cached_network(self)


@cache
def named_network(loader: str) -> ImageNetwork:
    """Return the network for a 'module:function' loader reference. The module is imported only on executors."""
    return ImageNetwork(lambda: pkgutil.resolve_name(loader)())


def global_average_pool(outputs: np.ndarray) -> np.ndarray:
    """Reduce a batch of feature maps to per-channel means. A batch of embeddings passes through."""
    outputs = np.asarray(outputs)
    return outputs.reshape(*outputs.shape[:2], -1).mean(axis=2).astype(np.float32)


@lru_cache(maxsize=MAX_CACHED_NETWORKS)
def _load_cached_network(network: ImageNetwork) -> Network:
    return network.load()
