"""Signature trees and a dual-tree traversal for finding similar sets.

A leaf represents a set by its token bitmap and size. Each internal node stores the bitwise OR of
its children's bitmaps and the range of their sizes. The intersection of two nodes' bitmaps bounds
the overlap of any two sets below them, so a node pair whose upper bound is below the threshold is
pruned along with its descendants. Each shared token has a dedicated bit, which makes the same
check exact at the leaves.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 4
# Number of 64-bit bitmap words the traversal compares per batch.
WORDS_AT_ONCE = 1 << 18


class Level(NamedTuple):
    """The nodes at one level of a tree. The children of node i start at index ``FANOUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def token_bitmaps(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one bitmap per set from concatenated token sets. Tokens unique to one set are omitted."""
    _, token_indices, token_freqs = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_freqs > 1
    has_bit = is_shared[token_indices]
    bit_indices = (np.cumsum(is_shared) - 1)[token_indices[has_bit]]
    set_indices = np.repeat(np.arange(len(counts)), counts)[has_bit]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(counts) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_indices * width + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """Build the tree levels from the leaves up to the root. Similar leaves should be adjacent."""
    levels = [Level(bitmaps, sizes, sizes)]
    while len((children := levels[-1]).smallest) > 1:
        starts = np.arange(0, len(children.smallest), FANOUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(children.bitmaps, starts),
                np.minimum.reduceat(children.smallest, starts),
                np.maximum.reduceat(children.largest, starts),
            )
        )
    return levels


def find_similar_leaves(
    one: list[Level], other: list[Level], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of leaf pairs whose Jaccard similarity meets the threshold.

    If both trees are the same object (a self-join), each pair of distinct leaves is yielded once.
    """
    batch_size = max(WORDS_AT_ONCE // (one[0].bitmaps.shape[1] * FANOUT**2), 1)
    root = np.zeros(1, np.int64)
    stack = [(max(len(one), len(other)) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        is_candidate = _may_link(
            _get_level(one, height), left, _get_level(other, height), right, threshold
        )
        if one is other:
            is_candidate &= (left <= right) if height else (left < right)
        left = left[is_candidate]
        right = right[is_candidate]
        if not height:
            yield left, right
            continue
        level_sizes = len(_get_level(one, height - 1).smallest), len(
            _get_level(other, height - 1).smallest
        )
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            stack.append(
                (height - 1, *_child_pairs(left[batch], right[batch], *level_sizes))
            )


def _get_level(tree: list[Level], height: int) -> Level:
    """Return the level at ``height``, clamped to the root to support trees of unequal height."""
    return tree[min(height, len(tree) - 1)]


def _may_link(
    one: Level, left: np.ndarray, other: Level, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    n_shared_bits = np.bitwise_count(one.bitmaps[left] & other.bitmaps[right]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        n_shared_bits, np.minimum(one.largest[left], other.largest[right])
    )
    size_sum = np.maximum(one.smallest[left], max_overlap) + np.maximum(
        other.smallest[right], max_overlap
    )
    return (
        max_overlap * threshold.denominator
        >= (size_sum - max_overlap) * threshold.numerator
    )


def _child_pairs(
    left: np.ndarray, right: np.ndarray, n_left: int, n_right: int
) -> tuple[np.ndarray, np.ndarray]:
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    left = FANOUT * left[:, None] + left_offsets
    right = FANOUT * right[:, None] + right_offsets
    in_bounds = (left < n_left) & (right < n_right)
    return left[in_bounds], right[in_bounds]
