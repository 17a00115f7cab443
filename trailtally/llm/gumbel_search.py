"""Sample distinct paths through a lattice: Gumbel top-k by A* search (Maddison et al., 2014; Kool et al., 2019).

Every path's log-probability is perturbed with Gumbel noise, and the k largest are a sample without replacement.
The noise is sampled top-down, so a branch's priority is exactly the maximum perturbed score of its paths. The
child containing that maximum is distributed like an ordinary sample and inherits the priority. The search can
therefore roll out each popped branch to a complete path, pushing the alternative branches onto the frontier.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from trailtally.llm.pieces import Lattice


class Sample(NamedTuple):
    """A sampled path's edges, log-probability and log inclusion probability."""

    edges: np.ndarray
    log_probability: float
    log_inclusion: float


@dataclass(order=True)
class _SearchBranch:
    """All paths that begin with ``prefix`` and then take one of the edges in ``options``."""

    negated_score: float
    prefix: np.ndarray = field(compare=False)
    options: list[int] = field(compare=False)


class PathSearch:
    """Gumbel top-k search over one text, given as the range ``words`` within a block.

    Pieces never cross word boundaries, so a rollout can use independent samples after the word where it
    branches. ``presampled_paths`` holds one such path through every word of the block for each rollout.
    """

    def __init__(
        self,
        lattice: Lattice,
        presampled_paths: Sequence[tuple[np.ndarray, np.ndarray]],
        words: range,
        seed: int,
    ):
        self._lattice = lattice
        self._draws = presampled_paths
        self._words = words
        self._random = np.random.default_rng(seed)

    def samples(self) -> list[Sample]:
        """Return one path per rollout by descending perturbed score, or all paths if there are fewer."""
        frontier = [_SearchBranch(-self._random.gumbel(), np.empty(0, np.int64), [])]
        paths = []
        while frontier and len(paths) < len(self._draws):
            branch = heapq.heappop(frontier)
            path = self._dive(branch, *self._draws[len(paths)])
            log_probs = self._lattice.log_chance.take(path)
            for alternative in self._alternatives(
                branch, path, log_probs, len(self._draws) - len(paths)
            ):
                heapq.heappush(frontier, alternative)
            paths.append((path, float(log_probs.sum())))
        threshold = -frontier[0].negated_score if frontier else -math.inf
        return [
            Sample(path, score, _gumbel_log_survival(score - threshold))
            for path, score in paths
        ]

    def _dive(
        self, branch: _SearchBranch, presampled_edges: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        lattice = self._lattice
        options = branch.options
        new_edges = []
        while options:
            new_edges.append(
                options[
                    np.argmax(
                        lattice.log_chance[options]
                        + self._random.gumbel(size=len(options))
                    )
                ]
            )
            options = list(lattice.edges(lattice.target[new_edges[-1]]))
        prefix = np.concatenate([branch.prefix, np.array(new_edges, np.int64)])
        next_word = self._words.start + np.count_nonzero(
            lattice.target.take(prefix) < lattice.words
        )
        return np.concatenate(
            [prefix, presampled_edges[offsets[next_word] : offsets[self._words.stop]]]
        )

    def _alternatives(
        self, branch: _SearchBranch, path: np.ndarray, log_probs: np.ndarray, k: int
    ) -> Iterator[_SearchBranch]:
        """Yield the top ``k`` sub-branches that diverge from ``path``. Lower-ranked ones would never be popped."""
        lattice, depth = self._lattice, len(branch.prefix)
        log_masses = lattice.log_others(path[depth:])
        unexplored = [edge for edge in branch.options if edge != path[depth]]
        if branch.options:
            log_masses[0] = np.logaddexp.reduce(lattice.log_chance[unexplored])
        log_masses += (np.cumsum(log_probs) - log_probs)[depth:]
        perturbed = log_masses - np.log(
            self._random.standard_exponential(len(log_masses))
        )
        for _ in range(min(k, np.count_nonzero(log_masses > -np.inf))):
            step = int(perturbed.argmax())
            path_edge = path[depth + step]
            siblings = lattice.edges(
                np.searchsorted(lattice.first_edge, path_edge, "right") - 1
            )
            options = (
                unexplored
                if branch.options and step == 0
                else [edge for edge in siblings if edge != path_edge]
            )
            # Truncate at the parent branch's score to condition on the rollout being its highest-scoring path.
            yield _SearchBranch(
                np.logaddexp(branch.negated_score, -perturbed[step]),
                path[: depth + step],
                options,
            )
            perturbed[step] = -np.inf


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a score ``margin`` above a threshold exceeds it after adding Gumbel noise."""
    return margin if margin < -36 else math.log(-math.expm1(-math.exp(min(margin, 36))))
