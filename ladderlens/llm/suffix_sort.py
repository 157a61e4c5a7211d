"""Executor-side helpers for `repeats`: split texts into runs of suffixes and radix sort the suffix buckets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ladderlens.llm.texts import TextBatch, hash_ranges

_RADIX_DIGIT_BYTES = 8
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of consecutive windows that share an anchor (minimizer).

    Attributes:
        owners: Index of the text containing each run.
        starts: Byte offset of the run's first window within the batch.
        counts: Number of windows in the run.
        anchors: Offset of the anchor within the first window. It decreases by one in each subsequent window.
        buckets: Hash of the anchor.
    """

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray


def count_anchor_positions(length: int) -> int:
    """Return the number of start positions in a ``length``-byte window for an anchor a quarter of that length."""
    return length - max(1, length // 4) + 1


def find_anchored_runs(texts: TextBatch, length: int) -> AnchoredRuns:
    """Group all ``length``-byte windows into runs that share an anchor.

    A window's anchor is its minimizer: the n-gram with the smallest hash, with ties going to the leftmost. It
    depends only on the window's bytes, so identical windows have the same anchor at the same offset.
    """
    num_positions = count_anchor_positions(length)
    anchor_length = length - num_positions + 1
    hashes = hash_ranges(
        texts.data, slice(None, -anchor_length), slice(anchor_length, None)
    )
    minimizers = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < num_positions:
        step = min(covered, num_positions - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    past_last_window = texts.offsets[:-1] + np.maximum(texts.sizes - length + 1, 0)
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[1 : max(1, len(minimizers))] = minimizers[1:] != minimizers[:-1]
    is_boundary[texts.offsets[:-1]] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < past_last_window[text_indices]
    starts = boundaries[:-1][is_valid]
    anchors = (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    return AnchoredRuns(
        text_indices[is_valid],
        starts,
        np.diff(boundaries)[is_valid],
        anchors - starts,
        hashes[anchors].view(np.int64),
    )


def find_duplicate_suffixes(
    data: bytes, suffixes: np.ndarray, leading_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share both their leading digit and their first ``depth`` bytes with another suffix.

    Uses a most-significant-digit (MSD) radix sort limited to ``depth`` bytes. Each pass sorts the groups
    that are still tied by their next eight bytes, and drops a suffix as soon as it is unique.
    """
    digit_at = np.ndarray(
        len(data), ">u8", data + bytes(_RADIX_DIGIT_BYTES), strides=1
    ).astype(np.uint64)
    order = np.argsort(leading_digits, kind="stable")
    suffixes, is_group_start = _drop_singleton_groups(
        suffixes[order], np.diff(leading_digits[order], prepend=-1) != 0
    )
    for offset in range(0, depth, _RADIX_DIGIT_BYTES):
        digits = digit_at[offset:][suffixes] >> np.uint64(
            8 * max(0, offset + _RADIX_DIGIT_BYTES - depth)
        )
        is_split = (digits[1:] != digits[:-1]) & ~is_group_start[1:]
        if not is_split.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][is_split]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        order = indices[np.lexsort((digits[indices], group_ids[indices]))]
        suffixes[indices], digits[indices] = suffixes[order], digits[order]
        is_group_start[1:] |= digits[1:] != digits[:-1]
        suffixes, is_group_start = _drop_singleton_groups(suffixes, is_group_start)
    return suffixes


def _drop_singleton_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop groups that contain only one suffix. ``is_group_start`` marks the first suffix of each group."""
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[is_tied], is_group_start[is_tied]
