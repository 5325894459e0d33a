"""Quota allocation for a data mix: compute a target for each source and fill it at minimum cost.

Operates on aggregates per membership pattern and source, never on individual documents.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
# The sources that a document belongs to.
Pattern = tuple[Source, ...]


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Split ``budget`` by weight, redistributing any excess over a source's cap among the other sources."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    targets = dict.fromkeys(caps, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(
            remaining_budget * active_weights[source] / remaining_weight, caps[source]
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def allocate_min_cost_supply(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 8,
) -> dict[Pattern, Counter]:
    """Allocate each pattern's tokens to its sources by solving a min-cost max-flow problem.

    Tokens flow from a pattern to its sources, up to their quotas. A pattern supplies its tokens over parallel
    arcs of increasing cost, one per step of an epoch. This convex cost spreads repetition evenly: no pattern
    advances to a step while a cheaper arc elsewhere could be used, even if that means rerouting existing flow.

    Uses the successive shortest path algorithm. Only a path's first arc has a cost, so the shortest paths are
    exactly those that start on the cheapest step that can still reach an unfilled quota.
    """
    flow = {pattern: Counter() for pattern in sizes}
    remaining_quota = dict(quotas)
    patterns_by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    # Sources with no path to an unfilled quota. Later augmentations never create one.
    saturated = set()

    def find_augmenting_path(start: Pattern) -> list[tuple[Pattern, Source, Source]]:
        """Return (pattern, source gaining flow, source losing flow) hops, from the unfilled quota back to ``start``."""
        predecessors = {
            source: (start, None) for source in start if source not in saturated
        }
        queue = deque(predecessors)
        while queue:
            source = queue.popleft()
            if remaining_quota[source]:
                path = []
                while not path or path[-1][0] != start:
                    pattern, from_source = predecessors[source]
                    path.append((pattern, source, from_source))
                    source = from_source
                return path
            for pattern in patterns_by_source[source]:
                if flow[pattern][source]:
                    unvisited = [
                        other
                        for other in pattern
                        if other not in predecessors and other not in saturated
                    ]
                    predecessors.update(
                        (other, (pattern, source)) for other in unvisited
                    )
                    queue.extend(unvisited)
        saturated.update(predecessors)
        return []

    for step in range(1, max_epochs * steps_per_epoch + 1):
        for start, size in sizes.items():
            capacity = size * step // steps_per_epoch - flow[start].total()
            while capacity and (path := find_augmenting_path(start)):
                target_source, rerouted = path[0][1], path[:-1]
                amount = min(
                    capacity,
                    remaining_quota[target_source],
                    *(
                        flow[pattern][from_source]
                        for pattern, _, from_source in rerouted
                    ),
                )
                for pattern, to_source, _ in path:
                    flow[pattern][to_source] += amount
                for pattern, _, from_source in rerouted:
                    flow[pattern][from_source] -= amount
                remaining_quota[target_source] -= amount
                capacity -= amount
    return {pattern: +allocation for pattern, allocation in flow.items()}
