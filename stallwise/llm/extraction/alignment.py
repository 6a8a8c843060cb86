"""Longest common subsequence (LCS) of two line sequences, computed in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    left_lines = set(left)
    line_ids: dict[Hashable, int] = {}
    right_ids = [
        line_ids.setdefault(line, len(line_ids)) for line in right if line in left_lines
    ]
    positions = [position for position, line in enumerate(left) if line in line_ids]
    left_ids = [line_ids[left[position]] for position in positions]
    return [
        positions[index] for index in _align(np.array(left_ids), np.array(right_ids), 0)
    ]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS indices by Hirschberg's algorithm: bisect ``left``, split ``right`` optimally."""
    min_len = min(len(left), len(right))
    prefix_len = int(np.argmin(np.append(left[:min_len] == right[:min_len], False)))
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        middle = len(left) // 2
        forward_lengths = _compute_lcs_lengths(left[:middle], right)
        backward_lengths = _compute_lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
        split = int(np.argmax(forward_lengths + backward_lengths))
        yield from _align(left[:middle], right[:split], offset)
        yield from _align(left[middle:], right[split:], offset + middle)


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == line)))
    return row
