"""Plan sequence packing from a length histogram, so that the plan size is independent of the corpus size.

A configuration is a multiset of chunk lengths that fit in one sequence. The cutting-stock LP relaxation
minimizes the number of sequences, allowing fractional counts per configuration, such that every chunk has a
slot (Gilmore and Gomory, 1961). `counts[n]` is the number of chunks of length n; the last index is the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain, compress
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]

_EPSILON = 1e-3


class RelaxedSolution(NamedTuple):
    """Fractional sequence counts per configuration, and a lower bound on the sequences any packing needs."""

    amounts: dict[Configuration, float]
    lower_bound: float


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, such that each chunk has exactly one slot.

    The LP solution is rounded down, then rounded up in descending order of fractional part while
    enough chunks remain. The few remaining chunks are packed with best-fit decreasing.
    """
    remaining, plan = counts.tolist(), Counter()
    amounts = solve_relaxation(counts).amounts
    rounded_down = [
        (lengths, int(amounts[lengths]))
        for lengths in sorted(amounts, key=sum, reverse=True)
    ]
    rounded_up = [
        (lengths, 1)
        for lengths in sorted(amounts, key=lambda lengths: -(amounts[lengths] % 1))
    ]
    for lengths, requested in rounded_down + rounded_up:
        if copies := min(
            requested,
            *(
                remaining[length] // required
                for length, required in Counter(lengths).items()
            ),
        ):
            plan[lengths] += copies
            for length in lengths:
                remaining[length] -= copies
    return pack_best_fit_decreasing(remaining, plan)


def solve_relaxation(
    counts: np.ndarray,
    pricing_rounds: int = 30,
    steps: int = 30,
    learning_rate: float = 0.2,
) -> RelaxedSolution:
    """Solve the LP relaxation approximately, using column generation and multiplicative weights.

    The dual price of each length is its weight times its ratio of demand to available slots. Each pricing
    round solves a knapsack to find configurations whose value exceeds the unit cost of a sequence. The amount
    of each known configuration is then multiplied by its value for `steps` iterations. Finally, each
    weight is multiplied by the clipped demand ratio raised to the power `learning_rate`.
    """
    capacity = len(counts) - 1
    demand = np.maximum(counts, 1)
    prices = weights = np.where(counts > 0, np.arange(capacity + 1) / capacity, 0.0)
    amounts: dict[Configuration, float] = {}
    lower_bound = 0.0
    for round_idx in range(pricing_rounds if counts.any() else 0):
        best_values, best_configs = solve_unbounded_knapsack(prices)
        # The prices are dual feasible once scaled so that no configuration's value exceeds 1.
        lower_bound = max(lower_bound, counts @ prices / best_values[-1])
        for length in np.flatnonzero(counts).tolist():
            copies = max(capacity // length - round_idx % 3, 1)
            free_space = capacity - copies * length
            if not round_idx or copies * prices[length] + best_values[free_space] > 1:
                amounts.setdefault(
                    tuple(
                        sorted(
                            (length,) * copies + best_configs[free_space], reverse=True
                        )
                    ),
                    0.0,
                )

        slots = np.fromiter(chain.from_iterable(amounts), np.int64)
        sizes = np.fromiter(map(len, amounts), np.int64)
        offsets = np.cumsum(sizes) - sizes
        amount_scale = 1 / np.add.reduceat(1 / demand[slots], offsets)
        solution = np.fromiter(amounts.values(), float)
        solution = np.where(solution > 0, solution, amount_scale / (10 + 2 * round_idx))
        for _ in range(steps):
            demand_ratio = demand / np.maximum(
                np.bincount(slots, np.repeat(solution, sizes), capacity + 1), 1e-9
            )
            prices = weights * demand_ratio
            solution *= np.add.reduceat(prices[slots], offsets)
        weights = weights * np.clip(demand_ratio, 0.8, 1.25) ** learning_rate
        amounts = dict(
            compress(
                zip(amounts, solution.tolist()), solution > _EPSILON * amount_scale
            )
        )
    return RelaxedSolution(amounts, lower_bound)


def solve_unbounded_knapsack(
    prices: np.ndarray,
) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack for every capacity, returning the maximum values and their configurations."""
    best_values = np.zeros(len(prices))
    best_configs = [()]
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + best_values[:capacity]
        rest = int((candidates >= candidates.max() - 1e-12).argmax())
        best_values[capacity] = candidates[rest]
        best_configs.append(
            (capacity - rest, *best_configs[rest])
            if prices[capacity - rest] > 0
            else best_configs[rest]
        )
    return best_values, best_configs


def pack_best_fit_decreasing(
    counts: list[int], plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Extend `plan` by placing each chunk, longest first, in the tightest-fitting sequence or a new one if none fits.

    Identical sequences are filled in bulk, so the runtime does not depend on the counts.
    """
    capacity = len(counts) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, copies) for lengths, copies in plan.items()
    )
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            best_idx = bisect_left(groups, (length,))
            free_space, lengths, copies = (
                groups.pop(best_idx)
                if best_idx < len(groups)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(copies, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if lengths and n_filled < copies:
                insort(groups, (free_space, lengths, copies - n_filled))
            remaining -= per_sequence * n_filled
    packed_plan: Counter[Configuration] = Counter()
    for _, lengths, copies in groups:
        packed_plan[tuple(sorted(lengths, reverse=True))] += copies
    return packed_plan
