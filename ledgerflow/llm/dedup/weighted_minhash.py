"""Weighted sets, weighted Jaccard similarity, and MinHash signatures that estimate it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import zstandard

from ledgerflow.llm.common.arrays import (
    factorize,
    decode_byte_planes,
    mix64,
    lengths_to_offsets,
    encode_byte_planes,
)

# Weights are fixed-point integers with this scale factor, so sums and comparisons are exact.
WEIGHT_UNIT = 1 << 16
DRAW_BITS = 12
FEATURE_BATCH_SIZE = 256


class WeightedSet(NamedTuple):
    """Distinct 64-bit features with positive weights."""

    features: np.ndarray
    weights: np.ndarray

    def packed(self) -> bytes:
        return zstandard.compress(encode_byte_planes(self))

    @staticmethod
    def unpacked(packed: bytes) -> WeightedSet:
        return WeightedSet(*decode_byte_planes(zstandard.decompress(packed), 2))


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum of per-feature minimum weights divided by the sum of maximum weights."""
    _, left_idx, right_idx = np.intersect1d(
        left.features, right.features, assume_unique=True, return_indices=True
    )
    intersection = np.minimum(left.weights[left_idx], right.weights[right_idx]).sum()
    return intersection / (left.weights.sum() + right.weights.sum() - intersection)


def pairwise_weighted_jaccard(
    left_sets: Sequence[WeightedSet], right_sets: Sequence[WeightedSet]
) -> Iterator[np.ndarray]:
    """For each of ``left_sets``, yield its :func:`weighted_jaccard` with each of ``right_sets``."""
    offsets = lengths_to_offsets(
        np.array([len(s.features) for s in (*right_sets, *left_sets)])
    )
    codes, uniques = factorize(
        np.concatenate([s.features for s in (*right_sets, *left_sets)])
    )
    weights = np.concatenate([right.weights for right in right_sets])
    starts = offsets[: len(right_sets)]
    right_totals = np.add.reduceat(weights, starts)
    dense_weights = np.zeros(len(uniques), np.int64)
    for left, start in zip(left_sets, offsets[len(right_sets) :]):
        left_codes = codes[start : start + len(left.features)]
        dense_weights[left_codes] = left.weights
        intersection = np.add.reduceat(
            np.minimum(dense_weights[codes[: len(weights)]], weights), starts
        )
        dense_weights[left_codes] = 0
        yield intersection / (left.weights.sum() + right_totals - intersection)


@dataclass(frozen=True)
class BandedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010) with LSH banding.

    Two sets collide on a sample with probability equal to their similarity. With the defaults they
    collide on at least one band with probability 0.9993 at a similarity of 0.8, and 0.02 at 0.3.
    """

    bands: int = 24
    rows: int = 6
    seed: int = 0

    def band_keys(self, weighted_set: WeightedSet) -> np.ndarray:
        hashes = mix64(
            self.samples(weighted_set)
            + np.arange(self.bands * self.rows, dtype=np.uint64)
        )
        return hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)

    def samples(self, weighted_set: WeightedSet) -> np.ndarray:
        """Return the signature: a hash of each sample's selected feature and quantised weight."""
        columns = np.arange(self.bands * self.rows)
        min_log_a = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        hashes = mix64(weighted_set.features)
        log_weights = np.log(weighted_set.weights / WEIGHT_UNIT).astype(np.float32)[
            :, None
        ]
        for start in range(0, len(hashes), FEATURE_BATCH_SIZE):
            batch_slice = slice(start, start + FEATURE_BATCH_SIZE)
            r, log_c, beta = (
                table[
                    hashes[batch_slice].view(np.int64) >> DRAW_BITS * i & len(table) - 1
                ]
                for i, table in enumerate(self._draws)
            )
            t = np.floor(log_weights[batch_slice] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            best = log_a.argmin(axis=0)
            improved = log_a[best, columns] < min_log_a
            sample = mix64(
                hashes[batch_slice][best]
                + t[best, columns].astype(np.int64).view(np.uint64)
            )
            min_log_a[improved], signature[improved] = (
                log_a[best, columns][improved],
                sample[improved],
            )
        return signature

    @cached_property
    def _draws(self) -> list[np.ndarray]:
        """Lookup tables for the algorithm's three random variables, indexed by feature hash."""
        rng = np.random.default_rng(self.seed)
        shape = (1 << DRAW_BITS, self.bands * self.rows)
        r, c = rng.gamma(2.0, size=(2, *shape))
        return [table.astype(np.float32) for table in (r, np.log(c), rng.random(shape))]
