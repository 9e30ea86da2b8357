"""Per-source quota allocation, and a min-cost flow that fills quotas from overlapping sources.

Both operate on totals per source or membership pattern, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
MembershipPattern = tuple[Source, ...]

# The number of times a pattern's marginal cost per word increases during one pass over it.
COST_STEPS_PER_PASS = 16


def allocate_capped_quotas(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate a total by weight, redistributing any excess until no cap is exceeded."""
    quotas = dict.fromkeys(caps, Fraction(0))
    exact_weights = {
        source: Fraction(weights[source]) for source in caps if weights[source] > 0
    }
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: caps[source] / exact_weights[source]
    ):
        quotas[source] = min(
            Fraction(caps[source]), total * exact_weights[source] / remaining_weight
        )
        total -= quotas[source]
        remaining_weight -= exact_weights[source]
    return quotas


class QuotaFlow:
    """A min-cost flow of words from membership patterns to the quotas of their sources.

    A pattern's marginal cost grows with its load, and the edges to its sources have zero cost.
    The successive shortest paths algorithm therefore reduces to adding the capacity of every
    pattern's next cost step and augmenting until no path remains. If the quotas exceed the
    available words, the result is a maximum flow, and earlier sources take priority within a step.
    """

    def __init__(
        self,
        sizes: Mapping[MembershipPattern, int],
        quotas: Mapping[Source, int],
        passes: int,
    ):
        self.routed = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self._spare: dict[MembershipPattern, int] = {}
        self._patterns_of: dict[Source, list[MembershipPattern]] = defaultdict(list)
        for pattern in sizes:
            for source in pattern:
                self._patterns_of[source].append(pattern)

        unmet_demand = dict(quotas)
        for step in range(1, passes * COST_STEPS_PER_PASS + 1):
            for pattern, size in sizes.items():
                self._spare[pattern] = size * step // COST_STEPS_PER_PASS - self.load(
                    pattern
                )
            for source in unmet_demand:
                while unmet_demand[source] and (path := self._path_from(source)):
                    unmet_demand[source] -= self._augment(path, unmet_demand[source])

    def load(self, pattern: MembershipPattern) -> int:
        """Return the number of words routed from a pattern, including repeats."""
        return sum(self.routed[pattern].values())

    def _path_from(self, start: Source) -> list[tuple[Source, MembershipPattern]]:
        """Return the shortest augmenting path from a source, or an empty list if there is none.

        Each source on the path takes over flow from the next, and the last uses residual capacity.
        """
        queue, visited = deque([(start, [])]), {start}
        while queue:
            source, path_prefix = queue.popleft()
            for pattern in self._patterns_of[source]:
                path = [*path_prefix, (source, pattern)]
                if self._spare[pattern]:
                    return path
                for next_source, flow in self.routed[pattern].items():
                    if flow and next_source not in visited:
                        visited.add(next_source)
                        queue.append((next_source, path))
        return []

    def _augment(
        self, path: list[tuple[Source, MembershipPattern]], demand: int
    ) -> int:
        reverse_edges = [
            (pattern, next_source)
            for (_, pattern), (next_source, _) in zip(path, path[1:])
        ]
        last_pattern = path[-1][1]
        amount = min(
            demand,
            self._spare[last_pattern],
            *(self.routed[p][s] for p, s in reverse_edges),
        )
        for source, pattern in path:
            self.routed[pattern][source] += amount
        for pattern, next_source in reverse_edges:
            self.routed[pattern][next_source] -= amount
        self._spare[last_pattern] -= amount
        return amount
