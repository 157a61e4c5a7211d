"""Executor-side helpers for `decontamination`: word window (n-gram) hashing, Bloom filtering and index lookups."""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ladderlens.llm.texts import (
    NON_ASCII,
    TextBatch,
    build_byte_class_table,
    chained,
    hash_ranges,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_BYTES = build_byte_class_table(
    (string.ascii_letters + string.digits).encode() + NON_ASCII
)
_BITS_PER_WINDOW = 32
_MAX_FILTER_WORDS = 2**23

# Returns a mask over windows, given their length, their hashes, and the word count of each one's source text.
WindowPredicate = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class Windows(NamedTuple):
    """Windows of ``length`` words, each with its hash, source text index, first word position and byte range.

    The ranges index into ``words``, a normalized segment of the texts: see `TextBatch.words`.
    """

    words: bytes
    length: int
    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    ranges: np.ndarray

    def listed(
        self, selection: np.ndarray | slice = slice(None)
    ) -> Iterator[tuple[int, int, int, bytes]]:
        """Iterate over the hash, text index, word position and phrase of each selected window."""
        phrases = (
            self.words[start:end] for start, end in self.ranges[selection].tolist()
        )
        return zip(
            *(
                arr[selection].tolist()
                for arr in (self.hashes, self.owners, self.places)
            ),
            phrases,
            strict=True,
        )


@dataclass(frozen=True)
class BloomFilter:
    """A single-hash Bloom filter of at most 64 MiB, with the ``lengths`` of the windows it contains."""

    bits: np.ndarray
    lengths: Collection[int]

    @staticmethod
    def size_for(windows: int) -> int:
        """Return the filter size in 64-bit words for the given number of windows. It is always a power of two."""
        return min(
            2 ** (windows * _BITS_PER_WINDOW // 64).bit_length(), _MAX_FILTER_WORDS
        )

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: Collection[int]) -> BloomFilter:
        """Build a filter. The upper 32 bits of a hash select a 64-bit word, and the top six select a bit in it."""
        bits = np.zeros(cls.size_for(len(hashes)), np.int64)
        np.bitwise_or.at(
            bits, (hashes >> 32) & (len(bits) - 1), 1 << ((hashes >> 58) & 63)
        )
        return cls(bits, lengths)

    def suspects(self, texts: TextBatch) -> Iterator[Windows]:
        """Iterate over the candidate windows that pass the filter, which may include false positives."""

        def might_contain(
            length: int, hashes: np.ndarray, word_counts: np.ndarray
        ) -> np.ndarray:
            return (
                self.bits[(hashes >> 32) & (len(self.bits) - 1)]
                >> ((hashes >> 58) & 63)
            ) & 1

        return _iter_windows(texts, self.lengths, might_contain)


@dataclass(frozen=True)
class WindowIndex(BloomFilter):
    """A hash index of a benchmark's windows, using 16 bytes per window plus one copy of the items' words.

    The Bloom filter rejects most non-matching windows with a single memory access.

    Attributes:
        hashes: The sorted hashes of all windows.
        ranges: The byte range of each window in ``words``.
        words: The normalized item texts, concatenated.
        item_starts: The start offset in ``words`` of each item that has at least one window.
        item_ids: The ids of those items.
    """

    hashes: np.ndarray
    ranges: np.ndarray
    words: bytes
    item_starts: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of_items(cls, items: pa.Table, window: int) -> WindowIndex:
        """Build an index of the `item_windows` of a table with ``item_id`` and ``text`` columns."""
        hashes = [np.empty(0, np.int64)]
        ranges = [np.empty((0, 2), np.uint32)]
        lengths = set()
        words = bytearray()
        current_segment = None
        item_offset = 0
        starts = np.full(len(items), np.iinfo(np.int64).max)
        for texts in TextBatch.chunks(items["text"]):
            for windows in item_windows(texts, window):
                if windows.words is not current_segment:
                    byte_offset = len(words)
                    current_segment = windows.words
                    words += current_segment
                hashes.append(windows.hashes)
                ranges.append((windows.ranges + byte_offset).astype(np.uint32))
                lengths.add(windows.length)
                np.minimum.at(starts, windows.owners + item_offset, ranges[-1][:, 0])
            item_offset += len(texts)
        hashes = np.concatenate(hashes)
        ranges = np.concatenate(ranges)
        order = np.argsort(hashes)
        has_words = starts < len(words)
        ids = items["item_id"].to_numpy()[has_words]
        bloom = BloomFilter.of(hashes, lengths)
        return cls(
            bloom.bits,
            lengths,
            hashes[order],
            ranges[order],
            bytes(words),
            starts[has_words],
            ids,
        )

    def hits(self, texts: TextBatch) -> Iterator[tuple[int, range, set[str | None]]]:
        """Yield the text index, word positions and item ids of each window with an exact match in the benchmark."""
        cache: dict[bytes, set[str | None]] = {}
        for candidates in self.suspects(texts):
            is_indexed = (
                self.hashes.take(
                    np.searchsorted(self.hashes, candidates.hashes), mode="clip"
                )
                == candidates.hashes
            )
            for window_hash, text_index, position, phrase in candidates.listed(
                is_indexed
            ):
                if phrase not in cache:
                    cache[phrase] = self._items_with(window_hash, phrase)
                if cache[phrase]:
                    yield text_index, range(
                        position, position + candidates.length
                    ), cache[phrase]

    def _items_with(self, value: int, phrase: bytes) -> set[str | None]:
        candidate_ranges = self.ranges[
            self.hashes.searchsorted(value) : self.hashes.searchsorted(value, "right")
        ]
        starts = [
            start
            for start, end in candidate_ranges.tolist()
            if self.words[start:end] == phrase
        ]
        return set(self.item_ids[self.item_starts.searchsorted(starts, "right") - 1])


def item_windows(items: TextBatch, window: int) -> Iterator[Windows]:
    """Iterate over all sliding windows of ``window`` words. A shorter item forms a single window."""
    return _iter_windows(
        items,
        range(1, window + 1),
        lambda length, _, counts: np.minimum(counts, window) == length,
    )


def count_words(texts: TextBatch) -> np.ndarray:
    """Return the number of words in each text."""
    is_word_byte = texts.array(_WORD_BYTES)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(is_word_byte[:-1] > is_word_byte[1:]), texts.offsets
        )
    )


def _iter_windows(
    texts: TextBatch, lengths: Collection[int], predicate: WindowPredicate
) -> Iterator[Windows]:
    max_length = max(lengths, default=1)
    word_offset = 0
    for segment in texts.stretches(_WORD_BYTES, after=max_length - 1):
        normalized, words = segment.texts.words(_WORD_BYTES)
        word_hashes = hash_ranges(normalized, words.starts, words.ends)
        text_indices = words.owners
        window_hashes = np.zeros(len(words) + 1, np.uint64)
        word_counts = words.counts[text_indices]
        for length in range(1, max_length + 1):
            window_hashes = chained(window_hashes[:-1], word_hashes[length - 1 :])
            if length in lengths:
                hashes = window_hashes.view(np.int64)[segment.own]
                starts = np.flatnonzero(
                    predicate(length, hashes, word_counts[: len(hashes)])
                )
                if len(
                    starts := starts[
                        text_indices[starts] == text_indices[starts + length - 1]
                    ]
                ):
                    positions = (
                        word_offset + starts - words.offsets[text_indices[starts]]
                    )
                    ranges = np.column_stack(
                        [words.starts[starts], words.ends[starts + length - 1]]
                    )
                    yield Windows(
                        normalized,
                        length,
                        hashes[starts],
                        text_indices[starts],
                        positions,
                        ranges,
                    )
        word_offset += segment.own.stop
