"""Hamming distance self-join of 64-bit keys using binary tries."""

from typing import NamedTuple

import numpy as np

_PAIRS_PER_STEP = 2**16


class _Tries(NamedTuple):
    """Nodes of path-compressed tries. Each node spans the sorted keys from `first` to `last`.

    `ones` and `zeros` are masks of the bits set and unset in all of a node's keys, including bits
    beyond their common prefix. Its children are nodes `child` and `child + 1`, unless it is a leaf.
    """

    first: np.ndarray
    last: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray
    child: np.ndarray


def cluster_keys(keys: np.ndarray, bounds: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each key with the index of the first key in its connected component.

    `bounds` splits the keys into groups, each sorted and distinct. Keys in the same group share an
    edge if their Hamming distance is at most `max_distance`. Nodes are traversed in pairs, starting
    from the children of every internal node. A pair is pruned once its fixed bits alone exceed that
    distance or all its keys are already connected, which avoids listing every edge of a dense group.
    """
    tries = _build_tries(keys, bounds)
    spans = tries.last - tries.first
    labels = np.arange(len(keys))
    node_labels = _get_common_labels(tries, labels)
    left_children = tries.child[spans > 0]
    stack = [np.stack([left_children, left_children + 1])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        a, b = pairs
        differing_bits = tries.ones[a] & tries.zeros[b] | tries.zeros[a] & tries.ones[b]
        a, b = pairs[
            :,
            (np.bitwise_count(differing_bits) <= max_distance)
            & (node_labels[a] != node_labels[b]),
        ]
        larger, smaller = np.where(spans[a] >= spans[b], [a, b], [b, a])
        is_leaf_pair = spans[larger] == 0
        if is_leaf_pair.any():
            labels = _union_components(
                labels,
                tries.first[larger[is_leaf_pair]],
                tries.first[smaller[is_leaf_pair]],
            )
            node_labels = _get_common_labels(tries, labels)
        if not is_leaf_pair.all():
            child = tries.child[larger[~is_leaf_pair]]
            other = smaller[~is_leaf_pair]
            stack.append(np.block([[child, child + 1], [other, other]]))
    return labels


def _build_tries(keys: np.ndarray, bounds: np.ndarray) -> _Tries:
    """Build one trie per group in breadth-first order."""
    padded = np.append(keys, np.zeros(2, keys.dtype)).view(np.uint64)
    # Split each node between the adjacent keys that differ in the most significant bit.
    xor_order = np.argsort(padded[:-1] ^ padded[1:])
    xor_ranks = np.argsort(xor_order)
    starts, ends = bounds[:-1], bounds[1:]
    levels, num_nodes = [], 0
    while len(starts):
        num_nodes += len(starts)
        is_internal = ends - starts > 1
        ones = _reduce_ranges(np.bitwise_and, padded, starts, ends)
        zeros = ~_reduce_ranges(np.bitwise_or, padded, starts, ends)
        levels.append(
            (
                starts,
                ends - 1,
                ones,
                zeros,
                num_nodes + 2 * (np.cumsum(is_internal) - 1),
            )
        )
        starts = starts[is_internal]
        ends = ends[is_internal]
        splits = xor_order[_reduce_ranges(np.maximum, xor_ranks, starts, ends - 1)] + 1
        starts = np.ravel([starts, splits], "F")
        ends = np.ravel([splits, ends], "F")
    return _Tries(*map(np.concatenate, zip(*levels)))


def _reduce_ranges(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return ufunc.reduceat(values, np.ravel([starts, ends], "F"))[::2]


def _get_common_labels(tries: _Tries, labels: np.ndarray) -> np.ndarray:
    """Return the label shared by each node's keys, or a unique negative sentinel if they differ."""
    run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
    is_uniform = run_ids[tries.first] == run_ids[tries.last]
    return np.where(is_uniform, labels[tries.first], -1 - np.arange(len(is_uniform)))


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels
