"""Encode batches of texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from ladderlens.llm.texts import slice_by_total_size

# Settings of tokenizers that lowercase their input, drop whitespace and encode each run of letters independently.
_WORDWISE_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORD_END = "</w>"
# A stem is the leading Latin-1 letters up to the word's end, a digit or ASCII punctuation. Non-matching words have no stem.
_STEM_AND_REST_PATTERN = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-@\[-`{-~].*|)$"
_BYTES_PER_CALL = 256 * 1024


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer encodes words independently, word stems are encoded once and kept in a cache of about
    ``memo_bytes``, which is many times faster on prose. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = 8 * 1024 * 1024) -> None:
        self._whole = load_task_tokenizer(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self._works_by_word = is_wordwise_tokenizer(settings)
        if self._works_by_word:
            self._stems = _TokenIdCache(memo_bytes)
            # Lowercased stems are already normalized and pre-tokenized, and those steps cost more than the BPE merges.
            self._bare = Tokenizer(self._whole.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            vocabulary = settings["model"]["vocab"]
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(_WORD_END)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Nulls produce an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        if not (self._works_by_word and len(texts)):
            return self._encode_whole(texts)
        split_texts = pc.ascii_split_whitespace(texts)
        words = split_texts.flatten().dictionary_encode()
        return _gather_and_concat(
            self._encode_words(words.dictionary), words.indices, split_texts.offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        stems, remainders = pc.extract_regex(words, _STEM_AND_REST_PATTERN).flatten()
        stems = pc.utf8_lower(stems).dictionary_encode()
        remainders = pc.coalesce(remainders, words).dictionary_encode()
        empty_ids = pa.array([[]], pa.list_(pa.uint32()))
        stem_ids = self._stems.look_up(stems.dictionary, self._encode_stems)
        id_lists = pa.concat_arrays(
            [empty_ids, stem_ids, self._encode_whole(remainders.dictionary)]
        )
        index_pairs = [
            stems.indices.fill_null(-1).to_numpy() + 1,
            remainders.indices.to_numpy() + 1 + len(stems.dictionary),
        ]
        return _gather_and_concat(
            id_lists,
            np.column_stack(index_pairs).ravel(),
            2 * np.arange(len(words) + 1),
        )

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        lines = (
            " ".join(stems[start : start + 256].to_numpy(zero_copy_only=False))
            for start in range(0, len(stems), 256)
        )
        encoded = (
            self._bare.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(np.int32), ids
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in slice_by_total_size(
            pc.binary_length(texts).to_numpy() + 64, _BYTES_PER_CALL
        ):
            encodings = self._whole.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], id_batches[0].type)
            )
        return pa.concat_arrays(id_batches)


class _TokenIdCache:
    """Caches token ids by string. Above ``max_bytes`` it evicts the newer half, which tends to hold the rarer strings."""

    def __init__(self, max_bytes: int) -> None:
        self._limit = max_bytes
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def look_up(
        self, keys: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids for each of ``keys``, which must be distinct. Only cache misses are passed to ``encode``."""
        while len(self._known) and self._known.nbytes + self._ids.nbytes > self._limit:
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        # Look up cached strings in the requested keys, not the reverse, so the hash table is only as large as the chunk.
        key_indices = pc.index_in(self._known, keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(keys), -1, np.int32)
        hits = np.flatnonzero(key_indices >= 0)
        cache_indices[key_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            missing_keys = keys.take(misses)
            self._known = pa.concat_arrays([self._known, missing_keys])
            self._ids = pa.concat_arrays([self._ids, encode(missing_keys)])
        return self._ids.take(cache_indices)


def load_task_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, single-threaded by default to fit its task's one core.

    Each thread in the library's pool would keep its own cache and heap, which the worker never reclaims.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_wordwise_tokenizer(settings: dict) -> bool:
    """Return whether a tokenizer drops whitespace, encodes each run of letters independently and marks word ends."""
    return (
        all(settings[key] == expected for key, expected in _WORDWISE_SETTINGS.items())
        and settings["model"].get("end_of_word_suffix") == _WORD_END
        and all(_is_plain_added_token(token) for token in settings["added_tokens"])
    )


def _is_plain_added_token(token: dict) -> bool:
    """Return whether an added token, e.g. ``<|endoftext|>``, matches identically in a full text and a word's remainder."""
    has_options = any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return (
        token["content"].startswith("<")
        and token["content"].split() == [token["content"]]
        and not has_options
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array | np.ndarray, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` by ``indices``, then concatenate the gathered lists within each range delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)
