"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of the same size are interchangeable, and the best-fit bin for one of them remains the best fit until it is
full. Packing them in batches therefore produces the same bins as packing them one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class BinAssignment(NamedTuple):
    """Assignment of ``count`` items to a bin, starting at zero-based offset ``first`` among the items of that size."""

    size: int
    first: int
    count: int
    bin: int


def pack_to_capacity(
    histogram: Iterable[tuple[int, int]], capacity: int
) -> Iterator[BinAssignment]:
    """Pack (size, count) pairs, largest first, opening a bin only if none has room. Oversized items each get a bin."""
    tree, num_bins = None, 0
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            target_bin = _find_fullest_bin(tree, capacity - size)
            if target_bin is None:
                target_bin = _Bin(0, num_bins)
                num_bins = num_bins + 1
            else:
                tree = _remove_bin(tree, target_bin)
            batch_count = _count_items_to_place(
                capacity - target_bin.load, size, count - num_placed
            )
            yield BinAssignment(size, num_placed, batch_count, target_bin.number)
            num_placed += batch_count
            tree = _insert_bin(
                tree, _Bin(target_bin.load + batch_count * size, target_bin.number)
            )


def pack_evenly(
    histogram: Iterable[tuple[int, int]], total_size: int, num_bins: int
) -> Iterator[BinAssignment]:
    """Pack (size, count) pairs, largest first, into ``num_bins`` bins that each hold an equal share of ``total_size``.

    An item that fits in no bin overfills the least-loaded one. That bin is then closed, and the remaining total is
    split among the others. As a result, no two bin loads differ by more than the size of the largest item.
    """
    tree = None
    for bin_number in range(num_bins):
        tree = _insert_bin(tree, _Bin(0, bin_number))
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            target_bin = _find_fullest_bin(
                tree, total_size // num_bins - size
            ) or _find_emptiest_bin(tree)
            batch_count = _count_items_to_place(
                total_size // num_bins - target_bin.load, size, count - num_placed
            )
            yield BinAssignment(size, num_placed, batch_count, target_bin.number)
            num_placed += batch_count
            tree = _insert_bin(
                _remove_bin(tree, target_bin),
                _Bin(target_bin.load + batch_count * size, target_bin.number),
            )
            while (
                fullest_bin := _find_fullest_bin(tree, math.inf)
            ).load > total_size // num_bins:
                tree = _remove_bin(tree, fullest_bin)
                total_size = total_size - fullest_bin.load
                num_bins = num_bins - 1


def _count_items_to_place(free_capacity: int, size: int, num_remaining: int) -> int:
    return max(1, min(num_remaining, free_capacity // size)) if size else num_remaining


class _Bin(NamedTuple):
    load: int
    number: int


class _AvlNode(NamedTuple):
    """A node in an AVL tree of bins ordered by load."""

    bin: _Bin
    left: _AvlNode | None
    right: _AvlNode | None
    height: int


def _find_fullest_bin(tree: _AvlNode | None, max_load: float) -> _Bin | None:
    best = None
    while tree:
        best, tree = (
            (tree.bin, tree.right) if tree.bin.load <= max_load else (best, tree.left)
        )
    return best


def _find_emptiest_bin(tree: _AvlNode) -> _Bin:
    return _find_emptiest_bin(tree.left) if tree.left else tree.bin


def _insert_bin(tree: _AvlNode | None, new_bin: _Bin) -> _AvlNode:
    if tree is None:
        return _make_node(new_bin, None, None)
    if new_bin < tree.bin:
        return _rebalance(tree.bin, _insert_bin(tree.left, new_bin), tree.right)
    return _rebalance(tree.bin, tree.left, _insert_bin(tree.right, new_bin))


def _remove_bin(tree: _AvlNode, target_bin: _Bin) -> _AvlNode | None:
    if target_bin < tree.bin:
        return _rebalance(tree.bin, _remove_bin(tree.left, target_bin), tree.right)
    if target_bin > tree.bin:
        return _rebalance(tree.bin, tree.left, _remove_bin(tree.right, target_bin))
    if tree.right is None:
        return tree.left
    successor = _find_emptiest_bin(tree.right)
    return _rebalance(successor, tree.left, _remove_bin(tree.right, successor))


def _rebalance(
    root_bin: _Bin, left: _AvlNode | None, right: _AvlNode | None
) -> _AvlNode:
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _make_node(
                left.right.bin,
                _make_node(left.bin, left.left, left.right.left),
                left.right.right,
            )
        return _make_node(left.bin, left.left, _make_node(root_bin, left.right, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _make_node(
                right.left.bin,
                right.left.left,
                _make_node(right.bin, right.left.right, right.right),
            )
        return _make_node(
            right.bin, _make_node(root_bin, left, right.left), right.right
        )
    return _make_node(root_bin, left, right)


def _make_node(
    root_bin: _Bin, left: _AvlNode | None, right: _AvlNode | None
) -> _AvlNode:
    return _AvlNode(root_bin, left, right, 1 + max(_height(left), _height(right)))


def _height(tree: _AvlNode | None) -> int:
    return tree.height if tree else 0
