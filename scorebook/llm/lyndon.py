"""Find runs (maximal repetitions) in a block of sequences using Lyndon arrays built by Baier's grouping.

For every run, under either the given alphabet order or its reverse, each Lyndon rotation of its period
is the longest Lyndon word starting at its position (Bannai et al., "The runs theorem", 2017). The two
Lyndon arrays therefore yield all candidate roots, which longest common extensions expand into runs.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from scorebook.llm.blocks import RaggedArray, concat_ranges


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word starting at each position, and a group id identifying that word.

    This is the first phase of Baier's algorithm ("Linear-time suffix sorting", 2016). Suffixes are first
    grouped by their leading symbol, which is their initial *context*. Groups are processed in descending
    order: each member appends its context to that of the nearest unprocessed suffix on its left, which moves
    to a new group directly above its old one. A suffix's final context is its longest Lyndon prefix.
    """
    order = np.argsort(symbols, kind="stable")
    _, group_starts, groups = np.unique(
        symbols[order], return_index=True, return_inverse=True
    )
    members = [part.tolist() for part in np.split(order, group_starts[1:])]
    groups[order] = groups.copy()
    group_of = groups.tolist()
    lengths = [1] * len(members)
    # Group order is a doubly linked list. Position -1 maps to a trailing sentinel that is never processed.
    prev_group = list(range(-1, len(members) - 1))
    next_group = list(range(1, len(members) + 1))
    parent_of: list[int | None] = [None] * (len(symbols) + 1)

    group = len(members) - 1
    while group >= 0:
        child_counts: dict[int, int] = {}
        for position in members[group]:
            if group_of[position] == group:
                parent = position - 1
                while (ancestor := parent_of[parent]) is not None:
                    parent = ancestor
                parent_of[position] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1
        child_counts.pop(-1, None)
        members[group] = []

        parents_to_move = defaultdict(list)
        for parent, n_children in child_counts.items():
            parents_to_move[n_children, group_of[parent]].append(parent)
        # More children give a higher-ranked context, so insert those groups first to leave them highest in the list.
        for n_children, old_group in sorted(parents_to_move, reverse=True):
            new_group = len(members)
            members.append(parents_to_move[n_children, old_group])
            lengths.append(lengths[old_group] + n_children * lengths[group])
            prev_group.append(old_group)
            next_group.append(next_group[old_group])
            prev_group[next_group[old_group]] = new_group
            next_group[old_group] = new_group
            for parent in members[new_group]:
                group_of[parent] = new_group
        group = prev_group[group]
    groups = np.array(group_of, np.int64)
    return np.array(lengths, np.int64)[groups], groups


def common_extensions(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the longest common extension length for each pair of distinct positions. The last symbol must be unique.

    All pairs advance together with a doubling stride, so each costs about twice its extension length.
    """
    lengths, active, stride = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        left, right = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active, stride = active[~has_mismatch], 2 * stride
    return lengths


def find_runs(sequences: RaggedArray, min_repeats: int = 2) -> np.ndarray:
    """Return (sequence, start, length, period) for every run with at least `min_repeats` full periods.

    Rows are sorted by position, then period. Symbols must be non-negative. Each run is reported with its
    smallest period and cannot be extended in either direction.
    """
    starts = sequences.offsets + np.arange(len(sequences.offsets)) + 1
    # Separators are unique so that no extension crosses one. They rank lowest in both orders.
    text = -1 - np.arange(starts[-1])
    text[concat_ranges(starts[:-1], sequences.lengths)] = sequences.values
    orders = (text + 1, text.max() + 1 - text)
    runs = np.hstack(
        [
            _find_runs_from_roots(text, np.where(text < 0, 0, ranks), min_repeats)
            for ranks in orders
        ]
    )
    start, period, length = np.unique(runs, axis=1)
    sequence = np.searchsorted(starts, start, side="right") - 1
    return np.column_stack([sequence, start - starts[sequence], length, period])


def _find_runs_from_roots(
    text: np.ndarray, ranks: np.ndarray, min_repeats: int
) -> np.ndarray:
    """Return the starts, periods and lengths of runs whose roots are longest Lyndon words under one alphabet order."""
    lengths, groups = lyndon_groups(ranks)
    roots = np.flatnonzero(text >= 0)
    # Consecutive equal roots belong to the same run, so extend only the first.
    equals_next = groups[roots + lengths[roots]] == groups[roots]
    equals_prev = np.zeros(len(text), bool)
    equals_prev[(roots + lengths[roots])[equals_next]] = True
    roots = roots[~equals_prev[roots] & (equals_next | (min_repeats == 2))]

    periods = lengths[roots]
    forward = common_extensions(text, roots, roots + periods)
    backward = common_extensions(
        text[::-1].copy(), len(text) - roots, len(text) - roots - periods
    )
    runs = np.stack([roots - backward, periods, backward + periods + forward])
    return runs[:, runs[2] >= min_repeats * periods]
