"""Segmentation lattice representing every way to split a batch of texts into pieces.

A path's probability is proportional to the product of its pieces' probabilities, each raised to
``alpha``. Every path has a boundary between two bytes that are never adjacent within a piece. These
boundaries split a text into *words*, even if it has no spaces, and the lattice is built only once
per distinct word.
"""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.common.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    get_binary_buffers,
    factorize,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_batch_slices,
)
from ledgerflow.llm.training.piece_vocabulary import PieceVocabulary

# Words are processed in batches of this many bytes so the working arrays fit in the CPU cache.
WALK_BATCH_SIZE = 1 << 16


class Lattice:
    """Segmentation lattice over the normalized texts ``data[offsets[i]:offsets[i + 1]]``.

    Each edge is a piece matched at a position. ``log_probability`` holds the log probability of
    taking each edge, conditional on the path reaching its position.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ) -> None:
        self.offsets = offsets
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = ~vocabulary.adjacent[data[:-1], data[1:]]
        is_word_start[offsets] = True
        self.word_starts = np.flatnonzero(is_word_start)
        self.first_word = np.searchsorted(self.word_starts, offsets)
        codes, unique_words = factorize(binary_array(data, self.word_starts))
        word_bytes, word_offsets = get_binary_buffers(unique_words)
        # A node is a position in the deduplicated words: the text position plus its word's shift.
        self._shift = word_offsets[codes] - self.word_starts[:-1]
        max_lengths = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
            len(word_bytes)
        )

        matches = list(vocabulary.matches(word_bytes, max_lengths))
        degree = np.bincount(
            np.concatenate([starts for starts, _ in matches]), minlength=len(word_bytes)
        )
        self._first_edge = lengths_to_offsets(degree)
        self.piece = np.empty(self._first_edge[-1], np.int32)
        # Store each node's longest piece first, since it is the most likely.
        next_slot = self._first_edge[1:] - 1
        for starts, pieces in matches:
            self.piece[next_slot[starts]] = pieces
            next_slot[starts] -= 1
        self.length = vocabulary.lengths.astype(np.int16)[self.piece]
        self.log_probability = (alpha * vocabulary.log_probabilities)[self.piece]
        self._cumulative = np.empty_like(self.log_probability)
        for batch in iter_batch_slices(np.diff(word_offsets), WALK_BATCH_SIZE):
            nodes = slice(word_offsets[batch.start], word_offsets[batch.stop] + 1)
            edges = slice(*self._first_edge[nodes][[0, -1]])
            first_edge = self._first_edge[nodes] - edges.start
            scores = self.log_probability[edges]
            batch_offsets = word_offsets[batch.start : batch.stop + 1] - nodes.start
            _normalize_edge_scores(
                scores, self.length[edges], first_edge, batch_offsets
            )
            self._cumulative[edges] = _cumulative_probabilities(
                np.exp(scores), first_edge
            )

    def edges_at(self, position: int) -> range:
        node = (
            position + self._shift[self.word_starts.searchsorted(position, "right") - 1]
        )
        return range(self._first_edge[node], self._first_edge[node + 1])

    def next_word(self, position: int) -> int:
        """Return the index of the first word that starts at or after ``position``."""
        return int(self.word_starts.searchsorted(position))

    def choose(self, edges: range, uniform: float) -> int:
        return next(edge for edge in edges if uniform < self._cumulative[edge])

    def random_paths(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text and return the edges and each word's offset into them.

        Each edge choice depends only on the text's seed and the position within that text.
        """
        base_seeds = seeds - self.offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64
        word_seeds = np.repeat(base_seeds, np.diff(self.first_word))
        word_seeds -= self._shift.view(np.uint64) * GOLDEN_RATIO_64
        batches = iter_batch_slices(np.diff(self.word_starts), WALK_BATCH_SIZE)
        empty = (np.zeros(0, np.int32), np.zeros(0, np.int64))
        edges, counts = zip(
            empty, *(self._walk(batch, word_seeds[batch]) for batch in batches)
        )
        return np.concatenate(edges), lengths_to_offsets(np.concatenate(counts))

    def _walk(
        self, words: slice, word_seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized random walk over ``words`` and return the edges and per-word counts."""
        shift = self._shift[words]
        bounds = self.word_starts[words.start : words.stop + 1]
        word = np.arange(len(shift))
        node = bounds[:-1] + shift
        end = bounds[1:] + shift
        steps, counts = [], np.zeros(len(shift), np.int64)
        while len(word):
            bits = (
                mix64(word_seeds.take(word) + node.view(np.uint64) * GOLDEN_RATIO_64)
                >> 11
            )
            uniform = bits.view(np.int64) * 2.0**-53
            edge = self._first_edge.take(node)
            edge += uniform >= self._cumulative.take(edge)
            (pending,) = (uniform >= self._cumulative.take(edge)).nonzero()
            while len(pending):
                edge[pending] += 1
                pending = pending[uniform[pending] >= self._cumulative[edge[pending]]]
            steps.append((word, edge))
            counts[word] = len(steps)
            node = node + self.length.take(edge)
            (active,) = (node < end.take(word)).nonzero()
            word, node = word.take(active), node.take(active)
        offsets = lengths_to_offsets(counts)
        edges = np.empty(offsets[-1], np.int64)
        for step, (word, edge) in enumerate(steps):
            edges[offsets.take(word) + step] = edge
        return edges.astype(np.int32), counts


def _normalize_edge_scores(
    scores: np.ndarray,
    lengths: np.ndarray,
    first_edge: np.ndarray,
    word_offsets: np.ndarray,
) -> None:
    """Convert edge scores to log probabilities in place, using a backward pass over each word."""
    degree = np.diff(first_edge)
    backward_scores = np.zeros(len(first_edge))
    nodes = word_offsets[1:] - 1
    starts = word_offsets[:-1]
    while len(nodes):
        node_index = lengths_to_parent_indices(degree[nodes])
        edges = concat_ranges(first_edge[nodes], degree[nodes])
        path_scores = (
            scores[edges] + backward_scores[nodes[node_index] + lengths[edges]]
        )
        max_scores = np.full(len(nodes), -np.inf)
        np.maximum.at(max_scores, node_index, path_scores)
        path_scores -= max_scores[node_index]
        log_sums = np.log(np.bincount(node_index, np.exp(path_scores)))
        scores[edges] = path_scores - log_sums[node_index]
        # A word's start is also the previous word's end, so its backward score must stay zero.
        interior = np.flatnonzero(nodes > starts)
        backward_scores[nodes[interior]] = (max_scores + log_sums)[interior]
        nodes = nodes[interior] - 1
        starts = starts[interior]


def _cumulative_probabilities(
    probabilities: np.ndarray, first_edge: np.ndarray
) -> np.ndarray:
    """Compute each node's cumulative edge probabilities in place, ending at exactly 1."""
    edges = first_edge[:-1] + 1
    last_edge = first_edge[1:] - 1
    while len(interior := np.flatnonzero(edges < last_edge)):
        edges = edges[interior]
        last_edge = last_edge[interior]
        probabilities[edges] += probabilities[edges - 1]
        edges += 1
    probabilities[first_edge[1:] - 1] = 1.0
    return probabilities
