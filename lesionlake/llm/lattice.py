"""Segmentation lattices that sum over all splits of byte strings into vocabulary pieces using the forward algorithm.

The algorithm is vectorised across a batch, one byte position per step, so each step takes a few array operations
regardless of the batch size. Very long strings are split into windows and vectorised the same way, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lesionlake.llm.words import (
    concat_string_bytes,
    lengths_to_offsets,
    iter_text_slices,
)

# Number of input bytes per lattice, to bound memory usage.
_LATTICE_BYTES = 2**18

# Strings longer than `LONG_BYTES` are split into windows and handled by `ChainedLattice`.
LONG_BYTES, _WINDOW_BYTES = 2048, 256


class PieceVocabulary:
    """A fixed vocabulary of distinct byte strings. It must contain all single bytes, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        if sum(len(piece) == 1 for piece in set(pieces)) < 256:
            raise ValueError("the vocabulary must hold all 256 single bytes")
        self.size = len(pieces)
        self.spellings = pa.array(pieces, pa.binary())
        self._inside_a_piece = np.zeros((256, 256), bool)
        # Build a trie of the reversed pieces. Each edge is keyed by `256 * parent + byte`, and its index is the id of
        # the child node. The root is -1.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in reversed(piece):
                node = edges.setdefault(256 * node + byte, len(edges))
            terminal_nodes.append(node)
            for pair in pairwise(piece):
                self._inside_a_piece[pair] = True
        self._branches = pd.Index(np.fromiter(edges, np.int64))
        self._piece_at = np.full(len(edges), -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(self.size)

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts between byte pairs that occur in no piece, and return the chunks and the chunk count per text.

        Every segmentation has a boundary at these positions, so the probability of a text is exactly the product over
        its chunks. Chunks are mostly words, and each distinct chunk only needs to be scored once.
        """
        data, offsets = concat_string_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return chunks.dictionary_encode(), np.diff(np.searchsorted(boundaries, offsets))

    def ending_at(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (indices into `ends`, piece ids) for the pieces ending there, per length from 1 up to `max_lengths`."""
        active = np.arange(len(ends))
        nodes = np.full(len(ends), -1)
        length = 1
        while len(active):
            nodes = self._branches.get_indexer(
                256 * nodes + data[ends[active] - length]
            )
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            ids = self._piece_at[nodes]
            yield active[ids >= 0], ids[ids >= 0]
            can_extend = max_lengths[active] > length
            active = active[can_extend]
            nodes = nodes[can_extend]
            length = length + 1

    def longest_in(self, string: bytes) -> int:
        """Return the length of the longest piece that occurs in `string`, or 1 if the string is empty."""
        data = np.frombuffer(string, np.uint8)
        lengths = {1}
        for start in range(0, len(data), _LATTICE_BYTES):
            ends = np.arange(start, min(start + _LATTICE_BYTES, len(data))) + 1
            lengths |= {
                length
                for length, (_, ids) in enumerate(self.ending_at(data, ends, ends), 1)
                if len(ids)
            }
        return max(lengths)


class Lattice:
    """Segmentation lattice for a batch of strings. Nodes are byte boundaries and arcs are piece occurrences.

    Probabilities are computed in log space with double precision, so long strings do not underflow.

    When the strings are windows of a longer string, each is prefixed with the preceding `overlap` bytes. Arcs may start
    but not end in this prefix, so the first `overlap` + 1 nodes of a window are its entry nodes and the last
    `overlap` + 1 are its exit nodes.
    """

    def __init__(self, pieces: PieceVocabulary, strings: pa.Array, overlap: int = 0):
        data, offsets = concat_string_bytes(strings)
        string_indices = np.arange(len(strings))
        lengths = np.diff(offsets)
        first_nodes = offsets[:-1] + string_indices
        self._lasts = offsets[1:] + string_indices
        self._entries, self._exits = first_nodes[:, None] + np.arange(
            overlap + 1
        ), self._lasts[:, None] + np.arange(-overlap, 1)
        self._owners = np.repeat(string_indices, lengths + 1)

        # Sort the non-entry nodes by position within their string. Arcs are grouped by target node in the same order.
        steps = np.arange(len(self._owners)) - first_nodes[self._owners]
        steps = steps.astype(
            np.min_scalar_type(steps.max(initial=0))
        )  # Narrow integer types sort in linear time.
        self._targets = np.argsort(steps, kind="stable")[self._entries.size :]
        steps = steps[self._targets]
        self._step_borders = lengths_to_offsets(np.bincount(steps))[
            overlap + 1 :
        ].tolist()

        matches = list(
            pieces.ending_at(data, self._targets - self._owners[self._targets], steps)
        )
        n_arcs = np.zeros(len(steps), np.int32)
        for indices, _ in matches:
            n_arcs[indices] += 1
        self._arc_borders = lengths_to_offsets(n_arcs)
        self._sources, self._ids = np.empty((2, self._arc_borders[-1]), np.int32)
        next_slot = self._arc_borders[:-1].copy()
        for length, (indices, ids) in enumerate(matches, 1):
            arcs = next_slot[indices]
            self._sources[arcs], self._ids[arcs], next_slot[indices] = (
                self._targets[indices] - length,
                ids,
                arcs + 1,
            )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each string's log-likelihood over all segmentations. `log_probabilities` has one row per piece."""
        return self._forward(log_probabilities)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under a single model, where `weights` is the frequency of each string."""
        forward = self._forward(log_probabilities)
        return self._uses(
            log_probabilities,
            forward,
            (np.log(weights) - forward[self._lasts])[:, None],
        )

    def transfers(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-space transfer matrix of each window, indexed by window, exit node, model and entry node."""
        log_identity = np.where(np.eye(self._entries.shape[1]), 0, -np.inf)
        entry_scores = np.expand_dims(
            log_identity, (0, *range(2, log_probabilities.ndim + 1))
        )
        return self._forward(log_probabilities[..., None], entry_scores)[self._exits]

    def counts_between(
        self,
        log_probabilities: np.ndarray,
        entry_scores: np.ndarray,
        exit_scores: np.ndarray,
    ) -> np.ndarray:
        """Return expected piece counts, given forward log scores at entry nodes and backward log scores at exit nodes."""
        return self._uses(
            log_probabilities,
            self._forward(log_probabilities, entry_scores),
            exit_scores,
        )

    def _uses(
        self,
        log_probabilities: np.ndarray,
        forward: np.ndarray,
        exit_scores: np.ndarray,
    ) -> np.ndarray:
        backward = np.full(len(self._owners), -np.inf)
        backward[self._exits] = exit_scores
        targets = np.repeat(self._targets, np.diff(self._arc_borders))
        arc_log_probs = log_probabilities[self._ids]
        for stop, start in pairwise(self._arc_borders[self._step_borders[::-1]]):
            np.logaddexp.at(
                backward,
                self._sources[start:stop],
                backward[targets[start:stop]] + arc_log_probs[start:stop],
            )
        arc_counts = np.exp(forward[self._sources] + arc_log_probs + backward[targets])
        return np.bincount(self._ids, arc_counts, len(log_probabilities))

    def _forward(
        self, log_probabilities: np.ndarray, entry_scores: np.ndarray | float = 0.0
    ) -> np.ndarray:
        node_shape = np.broadcast_shapes(
            log_probabilities.shape[1:], np.shape(entry_scores)[2:]
        )
        forward = np.zeros((len(self._owners), *node_shape))
        forward[self._entries] = entry_scores
        for start, stop in pairwise(self._step_borders):
            arc_offsets = self._arc_borders[start : stop + 1]
            arcs = slice(arc_offsets[0], arc_offsets[-1])
            path_scores = forward.take(
                self._sources[arcs], axis=0
            ) + log_probabilities.take(self._ids[arcs], axis=0)
            forward[self._targets[start:stop]] = np.logaddexp.reduceat(
                path_scores, arc_offsets[:-1] - arc_offsets[0]
            )
        return forward


class ChainedLattice:
    """Windowed `Lattice` for one long string, such as a line of dots, that avoids storing all arcs or looping per byte.

    The forward algorithm is linear, so each window reduces to a small transfer matrix. The matrices are computed in
    batches, with identical windows deduplicated, and the forward pass then takes one step per window.
    """

    def __init__(
        self,
        pieces: PieceVocabulary,
        string: bytes,
        window_bytes: int = _WINDOW_BYTES,
        max_bytes: int = _LATTICE_BYTES,
    ):
        self._pieces = pieces
        self._lead = pieces.longest_in(string) - 1
        self._last_only = np.append(np.full(self._lead, -np.inf), 0)
        padded = bytes(self._lead) + string
        starts = range(0, len(string), window_bytes)
        windows = pa.array(
            (padded[start : start + self._lead + window_bytes] for start in starts),
            pa.large_binary(),
        )
        batch_size = max(1, max_bytes // (window_bytes * (self._lead + 1)))
        self._stretches = [
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._forward(log_probabilities)[-1][None, ..., -1]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        *checkpoints, final_scores = self._forward(log_probabilities)
        backward = self._last_only + np.log(weights) - final_scores[-1]
        counts = np.zeros(len(log_probabilities))
        for windows, forward in zip(reversed(self._stretches), reversed(checkpoints)):
            transfers = self._transfers(windows, log_probabilities)
            *entry_scores, _ = accumulate(
                transfers, _apply_transfer_matrix, initial=forward
            )
            *exit_scores, backward = accumulate(
                transfers[::-1].swapaxes(1, 2), _apply_transfer_matrix, initial=backward
            )
            lattice = Lattice(self._pieces, windows, self._lead)
            counts += lattice.counts_between(
                log_probabilities, np.array(entry_scores), np.array(exit_scores[::-1])
            )
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> list[np.ndarray]:
        """Return the forward scores at the entry nodes of each window batch, then at the exit nodes of the last batch."""
        checkpoints = [self._last_only]
        for windows in self._stretches:
            checkpoints.append(
                reduce(
                    _apply_transfer_matrix,
                    self._transfers(windows, log_probabilities),
                    checkpoints[-1],
                )
            )
        return checkpoints

    def _transfers(
        self, windows: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        encoded = windows.dictionary_encode()
        transfers = Lattice(self._pieces, encoded.dictionary, self._lead).transfers(
            log_probabilities
        )
        return transfers[encoded.indices.to_numpy()]


def iter_lattices(
    pieces: PieceVocabulary, strings: pa.Array
) -> Iterator[tuple[slice, Lattice | ChainedLattice]]:
    """Yield consecutive slices of `strings` with their lattices. Each long string gets its own slice."""
    long_indices = np.flatnonzero(
        pc.binary_length(strings).to_numpy() > LONG_BYTES
    ).tolist()
    for prev_long, stop in pairwise([-1, *long_indices, len(strings)]):
        for local_rows in iter_text_slices(
            strings[prev_long + 1 : stop], _LATTICE_BYTES
        ):
            rows = slice(
                prev_long + 1 + local_rows.start, prev_long + 1 + local_rows.stop
            )
            yield rows, Lattice(pieces, strings[rows])
        if stop < len(strings):
            yield slice(stop, stop + 1), ChainedLattice(pieces, strings[stop].as_py())


def _apply_transfer_matrix(sums: np.ndarray, transfer: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(transfer + sums, axis=-1).T
