"""Load a ``tokenizers`` vocabulary file for `bpe`: how to split text into words, and how to decode token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from ladderlens.llm.tokenizing import is_wordwise_tokenizer

# Characters with the Unicode White_Space property.
_SPACES = (
    r"\t-\r \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_INVALID_UTF8_BYTE = b"\xff"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Bytes that byte-level vocabularies map to the same code point. The rest map to code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer for which encoding a text equals encoding each word and concatenating the ids.

    Attributes:
        definition: The contents of the tokenizer file.
        words: Splits a text column into words, only at boundaries where the tokenizer also splits. Each text
            stays a single delimited binary value, which is far cheaper to transfer than an array of strings.
        delimiter: The byte that separates those words. It never occurs inside a word.
        pieces: Mapping from token id to its decoded bytes.
        separator: The bytes inserted between pieces when decoding.
    """

    definition: str
    words: Callable[[Column], Column]
    delimiter: bytes
    pieces: dict[int, bytes]
    separator: bytes

    @classmethod
    def load(cls, tokenizer_file: str) -> Vocabulary:
        """Load a byte-level BPE or a BPE with end-of-word markers. Raise ``ValueError`` for any other tokenizer."""
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        settings = json.loads(definition)
        splitter = _get_word_splitter(settings)
        tokens = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in settings["added_tokens"]}
        if settings["decoder"] is None:
            return cls(
                definition,
                *splitter,
                {token_id: token.encode() for token_id, token in tokens.items()},
                b" ",
            )
        if settings["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"cannot decode by {settings['decoder']['type']}")
        return cls(definition, *splitter, _decode_byte_level_tokens(tokens), b"")

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id and leaves its maximum value unused."""
        return np.min_scalar_type(max(self.pieces) + 1).newbyteorder("<")


def _get_word_splitter(settings: dict) -> tuple[Callable[[Column], Column], bytes]:
    if settings["model"]["type"] != "BPE" or settings["model"].get("dropout"):
        raise ValueError("the tokenizer must be a BPE without dropout")
    for token in settings["added_tokens"]:
        if (
            re.search(r"[\s.,;:!?]", token["content"])
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
        ):
            raise ValueError(
                f"the added token {token['content']!r} can reach beyond one word"
            )
    if is_wordwise_tokenizer(settings):
        return _split_words, b" "
    if (
        settings["normalizer"] is None
        and _BYTE_LEVEL.items() <= (settings["pre_tokenizer"] or {}).items()
    ):
        return _split_words_keeping_spaces, _INVALID_UTF8_BYTE
    raise ValueError("the tokenizer is not known to treat each word by itself")


def _split_words(text: Column) -> Column:
    """Delimit words with spaces. Splitting off commas and periods saves two table entries for nearly every word."""
    spaced = regexp_replace(text, r"[.,](?<=[a-z].)", " $0")
    return replace(spaced, lit("\n"), lit(" ")).cast("binary")


def _split_words_keeping_spaces(text: Column) -> Column:
    """Split text into words that keep their leading whitespace, as byte-level vocabularies expect."""
    words = regexp_extract_all(
        text, lit(f"[{_SPACES}]*+[^{_SPACES}]++|[{_SPACES}]++"), 0
    )
    return call_function(
        "array_join", words, lit(_INVALID_UTF8_BYTE).cast("string")
    ).cast("binary")


def _decode_byte_level_tokens(tokens: dict[int, str]) -> dict[int, bytes]:
    """Decode byte-level tokens to bytes. Added tokens with characters outside the byte alphabet are UTF-8 encoded."""
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
    char_to_byte |= {
        chr(256 + offset): byte
        for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
    }
    return {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token_id, token in tokens.items()
    }
