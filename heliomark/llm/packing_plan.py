"""Bin packing by linear grouping, computed on the histogram of piece lengths.

Based on Fernandez de la Vega and Lueker (1981). Large lengths are sorted into groups of equal
cardinality and rounded up to their group's maximum. That leaves few distinct sizes, so a linear
program can choose how many sequences of each configuration to create. Actual lengths then replace
the rounded ones, and the small lengths fill the remaining space by best fit.

Sequences with identical contents are planned as one run. Plan size and planning time depend on
the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver stops within this relative gap of the optimum. Any intermediate solution is a valid packing.
OPTIMALITY_GAP = 2e-4
MAX_PRICING_ROUNDS = 400
TOLERANCE = 1e-9


class Run(NamedTuple):
    """`count` identical sequences, each with `room` unused tokens and `contents` as (length, piece count) pairs."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...]


def _linear_groups(
    length_counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to its [length, count] pairs, longest first. Groups with the same size are merged."""
    cardinality = -(-sum(length_counts.values()) // n_groups)
    groups, rounded_size, free_slots = {}, 0, 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            groups.setdefault(rounded_size, deque()).append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-priced configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        totals = np.where(
            (remaining >= 0) & (prices > 0),
            best_value[np.maximum(remaining, 0)] + prices,
            0,
        )
        best_value[capacities] = totals.max(axis=1)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, totals.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_added[capacities] >= 0)):
        size_indices = last_added[capacities[active]]
        configurations[active, size_indices] += 1
        capacities[active] -= sizes[size_indices]
    return configurations


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply without BLAS, whose threads wait on each other for every small product when the cores are busy."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations and fractional amounts that meet the demands with the fewest sequences.

    Uses the simplex method with the column generation of Gilmore and Gomory (1961).
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    # Groups have equal demands, so perturb them slightly to keep the simplex method from stalling on ties.
    amounts = inverse @ (
        demands * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    lower_bound = demands @ sizes / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = _best_configurations(sizes, prices, capacity)
        lower_bound = max(
            lower_bound, amounts.sum() / _matvec(candidates, prices).max()
        )
        if amounts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in range(len(sizes)):
            candidate_values = _matvec(candidates, prices)
            if candidate_values.max() <= 1 + TOLERANCE:
                break
            entering = candidates[candidate_values.argmax()]
            direction = _matvec(inverse, entering)
            leaving = np.where(
                direction > TOLERANCE,
                amounts / np.maximum(direction, TOLERANCE),
                np.inf,
            ).argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            amount = amounts[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            amounts -= amount * direction
            prices -= (candidate_values.max() - 1) * pivot_row
            inverse[leaving], amounts[leaving], basis[leaving] = (
                pivot_row,
                amount,
                entering,
            )
    return basis.astype(int), np.maximum(inverse @ demands, 0)


def _fill_sequences(
    groups: list[deque[list[int]]], count: int, capacity: int
) -> Iterator[Run]:
    """Fill `count` sequences with one actual length from each of `groups`, which may list a group several times."""
    queues = []
    for group in groups:
        queue, n_needed = deque(), count
        while n_needed and group:
            n_assigned = min(n_needed, group[0][1])
            queue.append([group[0][0], n_assigned])
            n_needed -= n_assigned
            _consume_pieces(group, n_assigned)
        queues.append(queue)
    while queues := [queue for queue in queues if queue]:
        run_count = min(queue[0][1] for queue in queues)
        lengths = [queue[0][0] for queue in queues]
        yield Run(capacity - sum(lengths), run_count, tuple(Counter(lengths).items()))
        for queue in queues:
            _consume_pieces(queue, run_count)


def _consume_pieces(queue: deque[list[int]], count: int) -> None:
    queue[0][1] -= count
    if not queue[0][1]:
        queue.popleft()


def _best_fit(
    runs: list[Run], length_counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Apply best-fit decreasing: add each piece, longest first, to the fullest sequence it fits, or to a new one."""
    runs = sorted(runs)
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            index = bisect_left(runs, length, key=lambda run: run.room)
            run = runs.pop(index) if index < len(runs) else Run(capacity, count, ())
            per_sequence = min(run.room // length, count)
            n_filled = min(run.count, count // per_sequence)
            insort(
                runs,
                Run(
                    run.room - per_sequence * length,
                    n_filled,
                    (*run.contents, (length, per_sequence)),
                ),
            )
            if run.contents and n_filled < run.count:
                insort(runs, run._replace(count=run.count - n_filled))
            count -= n_filled * per_sequence
    return runs


def plan_sequences(
    length_counts: Mapping[int, int],
    capacity: int,
    n_groups: int,
    small_fraction: float,
) -> list[Run]:
    """Plan a packing from piece counts by length. Pieces of at most `small_fraction` of the capacity count as small."""
    if any(not 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if small_fraction * capacity < length < capacity
    }
    unplaced_counts = Counter(
        {
            length: count
            for length, count in length_counts.items()
            if length not in large_counts
        }
    )
    runs = []
    if large_counts:
        groups = _linear_groups(large_counts, n_groups)
        sizes = np.array(list(groups))
        demands = np.array(
            [sum(count for _, count in group) for group in groups.values()], float
        )
        for configuration, amount in zip(
            *_solve_configurations(sizes, demands, capacity)
        ):
            selected_groups = [
                groups[size] for size in np.repeat(sizes, configuration).tolist()
            ]
            runs += _fill_sequences(selected_groups, int(amount + 1e-6), capacity)
        for length, count in (
            leftover for group in groups.values() for leftover in group
        ):
            unplaced_counts[length] += count
    return _best_fit(runs, unplaced_counts, capacity)
