"""Text batches stored as flat byte arrays, so tasks can vectorize NumPy operations across many documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NON_ASCII = bytes(range(128, 256))
# Byte class table (see `build_byte_class_table`) for splitting words on ASCII whitespace.
NON_SPACE = bytes(not bytes([code]).isspace() for code in range(256))

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
# SplitMix64 constants: the increment and the finalizer multipliers.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Tokens:
    """Token byte ranges within a `TextBatch`. Tokens ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token (behind if negative), or 0 outside the token's text."""
        result = np.roll(values, -offset)
        for step in range(abs(offset)):
            in_bounds = self.counts > step
            result[
                (
                    self.offsets[1:][in_bounds] - 1 - step
                    if offset > 0
                    else self.offsets[:-1][in_bounds] + step
                )
            ] = 0
        return result


@dataclass(frozen=True)
class TextSegment:
    """A segment of a batch starting at byte offset ``origin``. Tokens outside the ``own`` slice are context only."""

    texts: TextBatch
    origin: int
    own: slice


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, each terminated by a newline. Text ``i`` starts at ``offsets[i]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: Iterable[bytes | None]) -> TextBatch:
        """Build a batch from the given texts, treating nulls as empty."""
        terminated = [(value or b"") + b"\n" for value in values]
        return cls(
            b"".join(terminated), sizes_to_offsets([len(value) for value in terminated])
        )

    @classmethod
    def chunks(
        cls, values: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
    ) -> Iterator[TextBatch]:
        """Split a text column into consecutive batches of at most ``max_bytes``. A longer text gets its own batch."""
        sizes = pc.binary_length(values).fill_null(0).to_numpy() + 1
        for batch_slice in slice_by_total_size(sizes, max_bytes):
            yield cls.of(values[batch_slice].cast(pa.binary()).to_pylist())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1] - 1]

    @property
    def sizes(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets) - 1

    def array(self, table: bytes | None = None) -> np.ndarray:
        """Return the data as a uint8 array, optionally translated through the lookup ``table``."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def strings(self) -> pa.Array:
        """Return the texts, including trailing newlines, as a zero-copy Arrow array. The data is not validated."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )

    def contain(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the texts that contain a match for an RE2 pattern."""
        return pc.match_substring_regex(self.strings(), pattern).to_numpy(
            zero_copy_only=False
        )

    def tokens(self, class_table: bytes) -> Tokens:
        """Tokenize into maximal runs of one byte class. Class 0 marks delimiters and must include the newline."""
        byte_classes = self.array(class_table)
        boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(0)) != 0)
        is_token_start = byte_classes[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_token_start]
        return Tokens(
            starts,
            boundaries[1:][is_token_start],
            np.searchsorted(starts, self.offsets),
        )

    def stretches(
        self, class_table: bytes, before: int = 0, after: int = 0
    ) -> Iterator[TextSegment]:
        """Split a single long text into overlapping segments to keep arrays small. Any other batch is one segment.

        Each token belongs to exactly one segment. Segments also include ``before`` and ``after`` tokens of context.
        """
        origin, first, size = 0, 0, CHUNK_BYTES
        while len(self) == 1 and origin + size < len(self.data):
            chunk = TextBatch.of([self.data[origin : origin + size]])
            starts = chunk.tokens(class_table).starts
            # The last token may be truncated.
            stop = len(starts) - 1 - after
            if stop > before:
                yield TextSegment(chunk, origin, slice(first, stop))
                origin = origin + int(starts[stop - before])
                first = before
                size = CHUNK_BYTES
            else:
                size *= 2
        yield TextSegment(
            TextBatch.of([self.data[origin:-1]]) if origin else self,
            origin,
            slice(first, len(self.data)),
        )

    def words(self, class_table: bytes) -> tuple[bytes, Tokens]:
        """Return the class-1 tokens as one ASCII-lowercased string with a space after each, and their ranges in it."""
        tokens = self.tokens(class_table)
        in_word = self.array(class_table).view(bool)
        lowercase_table = bytes(
            code if class_table[code] else ord(" ") for code in range(256)
        ).lower()
        normalized = self.array(lowercase_table)[in_word | np.roll(in_word, 1)]
        word_offsets = sizes_to_offsets(tokens.ends - tokens.starts + 1)
        return normalized.tobytes(), Tokens(
            word_offsets[:-1], word_offsets[1:] - 1, tokens.offsets
        )


def build_byte_class_table(*groups: bytes) -> bytes:
    """Build a lookup table mapping bytes in the first group to 1, the second to 2, and so on, and all others to 0."""
    return bytes(
        next((class_id for class_id, group in enumerate(groups, 1) if code in group), 0)
        for code in range(256)
    )


def dictionary_encode_words(
    split_texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Dictionary-encode the non-empty tokens of split texts, and return them with each text's offset into them."""
    tokens = pc.list_flatten(split_texts)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = split_texts.offsets.to_numpy()
    return pc.dictionary_encode(tokens.filter(is_word)), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def hash_ranges(
    data: bytes, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each range. Cost is independent of range length, but collisions can be forged."""
    powers = np.cumprod(np.full(len(data) + 1, _GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        (np.frombuffer(data, np.uint8) + np.uint64(1)) * powers[:-1],
        out=prefix_sums[1:],
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * np.uint64(pow(_GOLDEN_RATIO_64, -len(powers), 2**64))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def chained(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of values into one hash. The high bits are the best mixed."""
    return (first * np.uint64(_GOLDEN_RATIO_64) + second) * _MIX_MULTIPLIERS[0]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spans_to_positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of positions, in range order."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_total_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of items whose total size is at most ``limit``. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
