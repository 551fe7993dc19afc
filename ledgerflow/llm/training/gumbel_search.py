"""Sample distinct segmentations of a text using A* search over Gumbel-perturbed scores.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` samples
them without replacement (Kool et al., 2019). There are far too many to perturb individually, so the
noise is drawn top-down (Maddison et al., 2014): a set of segmentations is scored by the maximum of
its members' perturbed scores, which is an exact heuristic. One subset inherits that score, while
the others draw scores truncated at it. The search pops the highest-scoring set from a priority
queue and so emits the samples in order.

The descent from a prefix always follows the subset that inherits the score, which amounts to a
random path. All branches off that path are stored as a single queue entry. When that entry is
popped, it is split at the depth where its best member diverges from the path.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import count
from math import exp, expm1, inf, log, log1p, nextafter
from random import Random
from typing import NamedTuple

import numpy as np

from ledgerflow.llm.training.lattice import Lattice


class Sample(NamedTuple):
    edges: np.ndarray
    log_probability: float
    # Log inclusion probability, given the highest perturbed score among unsampled segmentations.
    log_inclusion: float


class _Prefix(NamedTuple):
    """The set of segmentations that start with ``edges``, which end at ``position``."""

    edges: np.ndarray
    position: int
    log_mass: float


class _Detours(NamedTuple):
    """The set of segmentations that diverge from a sampled ``path`` at a depth in ``[start, stop)``."""

    path: np.ndarray
    # Cumulative negative log probability of the path at each depth.
    cost: np.ndarray
    start: int
    stop: int

    @property
    def share(self) -> float:
        """Probability of diverging in this range, given that the path was followed to ``start``."""
        return -expm1(self.cost[self.start] - self.cost[self.stop])

    @property
    def log_mass(self) -> float:
        return log(self.share) - self.cost[self.start] if self.share else -inf


def sample_top_segmentations(
    lattice: Lattice,
    text_idx: int,
    seed: int,
    random_paths: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[Sample]:
    """Sample up to ``len(random_paths)`` distinct segmentations of the lattice's text ``text_idx``.

    ``random_paths`` are independent results of :meth:`Lattice.random_paths`. Each descent follows
    one of them from the next word boundary onwards.
    """
    text_start = int(lattice.offsets[text_idx])
    end_word = lattice.first_word[text_idx + 1]
    queue, samples = _SearchQueue(Random(seed)), []
    queue.add_below(inf, _Prefix(np.zeros(0, np.int32), text_start, 0.0))
    while queue.entries and len(samples) < len(random_paths):
        score, entry = queue.pop()
        if isinstance(entry, _Detours):
            entry = _best_detour(lattice, text_start, entry, score, queue)
        path = _complete_path(
            lattice, entry, end_word, random_paths[len(samples)], queue.random
        )
        cost = np.zeros(len(path) + 1)
        np.cumsum(-lattice.log_probability.take(path), out=cost[1:])
        samples.append((path, 0.0 - cost[-1]))
        queue.add_below(score, _Detours(path, cost, len(entry.edges), len(path)))
    threshold = queue.pop()[0] if queue.entries else -inf
    return [
        Sample(path, log_prob, _gumbel_log_survival(log_prob, threshold))
        for path, log_prob in samples
    ]


class _SearchQueue:
    """Priority queue of disjoint segmentation sets, ordered by their maximum perturbed score."""

    def __init__(self, random: Random) -> None:
        self.random = random
        self.entries: list[tuple[float, int, _Prefix | _Detours]] = []
        self._order = count()

    def pop(self) -> tuple[float, _Prefix | _Detours]:
        neg_score, _, entry = heapq.heappop(self.entries)
        return -neg_score, entry

    def add_below(self, bound: float, entry: _Prefix | _Detours) -> None:
        """Push a set with a Gumbel score truncated at ``bound``. Empty sets are skipped."""
        if (score := self.perturbed(entry)) > -inf:
            truncated = min(score, bound) - log1p(exp(-abs(score - bound)))
            heapq.heappush(self.entries, (-truncated, next(self._order), entry))

    def perturbed(self, entry: _Prefix | _Detours) -> float:
        uniform = (self.random.getrandbits(52) + 0.5) / 2**52
        return entry.log_mass - log(-log(uniform))


def _complete_path(
    lattice: Lattice,
    prefix: _Prefix,
    end_word: int,
    path: tuple[np.ndarray, np.ndarray],
    random: Random,
) -> np.ndarray:
    """Extend ``prefix`` randomly to the end of its word, then follow ``path`` up to ``end_word``."""
    position = prefix.position
    next_word = lattice.next_word(prefix.position)
    sampled_edges = []
    while position < lattice.word_starts[next_word]:
        sampled_edges.append(
            lattice.choose(lattice.edges_at(position), random.random())
        )
        position += int(lattice.length[sampled_edges[-1]])
    edges, offsets = path
    suffix_edges = edges[offsets[next_word] : offsets[end_word]]
    return np.concatenate(
        [prefix.edges, np.array(sampled_edges, np.int32), suffix_edges]
    )


def _best_detour(
    lattice: Lattice,
    text_start: int,
    detours: _Detours,
    score: float,
    queue: _SearchQueue,
) -> _Prefix:
    """Return the prefix that inherits the ``score`` of ``detours`` and requeue the other subsets."""
    path, cost, start, stop = detours
    sampled_cost = cost[start] - log1p(-queue.random.random() * detours.share)
    depth = (
        int(cost.searchsorted(min(sampled_cost, nextafter(cost[stop], 0)), "right")) - 1
    )
    position = text_start + int(lattice.length[path[:depth]].sum())
    branches = [
        _Prefix(
            np.concatenate([path[:depth], [edge]], dtype=np.int32),
            position + int(lattice.length[edge]),
            lattice.log_probability[edge] - cost[depth],
        )
        for edge in lattice.edges_at(position)
        if edge != path[depth]
    ]
    *other_branches, best_branch = sorted(branches, key=queue.perturbed)
    for subset in (
        detours._replace(stop=depth),
        *other_branches,
        detours._replace(start=depth + 1),
    ):
        queue.add_below(score, subset)
    return best_branch


def _gumbel_log_survival(location: float, threshold: float) -> float:
    """Return the log probability that a Gumbel variable at ``location`` exceeds ``threshold``."""
    margin = location - threshold
    return margin if margin < -30 else log(-expm1(-exp(min(margin, 30))))
