"""Secret detection using regex patterns for common formats and a trained sequence tagger for the rest.

The tagger is a conditional random field (CRF). Its features are each token's shape, the surrounding words and
shapes, and the inferred file type, so it can detect keys in formats that no pattern covers.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from random import Random
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ladderlens.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from ladderlens.llm.frames import annotate
from ladderlens.llm.sampling import sample_training_data
from ladderlens.llm.secret_examples import Span, inject_synthetic_secrets
from ladderlens.llm.texts import (
    NON_ASCII,
    TextSegment,
    TextBatch,
    Tokens,
    build_byte_class_table,
    chained,
    hash_ranges,
)

TAGGED_KIND = "tagged"
# Maps each secret kind to (regex, capture group holding the secret value, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

_KINDS = [*PATTERNS, TAGGED_KIND]
_SCHEMA = "spans array<struct<kind string, start bigint, end bigint, value_start bigint>>, redacted_text string"
_FEATURE_BITS = 16
_CHAIN_TOKENS = 24
_CHAINS_PER_BATCH = 256
_CONTEXT_TOKENS = 256
# A token is a run of letters and digits, or a run of the same punctuation character.
_TOKEN_BYTES = build_byte_class_table(
    (string.ascii_letters + string.digits).encode() + NON_ASCII,
    *(char.encode() for char in string.punctuation),
)
# One bit flag each for lowercase, uppercase and digits. Non-ASCII bytes set the lowercase bit and a fourth bit.
_CLASS_BITS = build_byte_class_table(
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    NON_ASCII,
).translate(bytes.maketrans(bytes([1, 2, 3, 4]), bytes([1, 2, 4, 9])))
_LENGTH_BINS = np.searchsorted([2, 3, 5, 8, 12, 16, 20, 28, 40], np.arange(41), "right")


class Finding(NamedTuple):
    """A secret's code point range. For an assignment, ``start`` points to the name and ``value_start`` to the value."""

    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(docs: DataFrame, tagger: Crf, mask: str = "[REDACTED]") -> DataFrame:
    """Scan each text in full, adding secret ``spans`` and a ``redacted_text`` with secrets replaced by ``mask``.

    Spans are `Finding` records sorted by start, then kind. They include all `PATTERNS` matches and all
    tagger predictions (kind ``tagged``), so the same secret may be reported under several kinds.
    Null and empty texts produce no spans and an empty ``redacted_text``.

    No shuffle is needed. Duplicate rows get the same spans, and empty input gives empty output. Long texts are
    tagged in 256 KiB segments with 256 tokens of context on each side, using about 10x the text size in memory.
    Each segment is classified as code or prose independently.
    """
    return annotate(docs, partial(_scan_texts, tagger, mask), _SCHEMA)


def fit_secret_tagger(
    docs: DataFrame, max_rows: int = 1000, max_bytes: int = 2_000_000
) -> Crf:
    """Train a tagger on unlabelled documents, using `sample_training_data` capped at ``max_rows`` and ``max_bytes``.

    Positive labels come from `PATTERNS` matches in the sample and from keys added by `inject_synthetic_secrets`.
    If there is no text to train on, the resulting tagger detects nothing.
    """
    sample = sample_training_data(
        docs, docs.selectExpr("doc_id", "true AS label"), max_rows, max_bytes
    )
    texts = [value.decode(errors="replace") for value in sample["text"].to_pylist()]
    rng = Random(0)
    return train_tagger(
        [
            inject_synthetic_secrets(
                text, [(hit.value_start, hit.end) for hit in match_patterns(text)], rng
            )
            for text in texts
        ]
    )


def train_tagger(
    examples: Sequence[tuple[str, Iterable[Span]]], steps: int = 150
) -> Crf:
    """Train a tagger on texts labelled with the code point ranges of their secrets."""
    texts = TextBatch.of(text.encode() for text, _ in examples)
    tokens = texts.tokens(_TOKEN_BYTES)
    tagger = Crf.untrained(2**_FEATURE_BITS)
    if not len(tokens):
        return tagger
    tags = np.full(len(tokens), OUTSIDE)
    for (text, spans), offset in zip(examples, texts.offsets[:-1], strict=True):
        for span in spans:
            first, stop = np.searchsorted(
                tokens.starts, [offset + len(text[:pos].encode()) for pos in span]
            )
            tags[first:stop] = INSIDE
            tags[first : min(first + 1, stop)] = BEGIN
    features = np.array(
        [
            feature_ids.astype(np.int32)
            for feature_ids in _extract_features(texts, tokens)
        ]
    )
    chain_length = min(_CHAIN_TOKENS, len(tokens))
    padded_tags = np.append(OUTSIDE, tags)
    chain_starts = np.random.default_rng(0).integers(
        len(tokens) - chain_length + 1, size=(steps, _CHAINS_PER_BATCH)
    )
    batches = (starts + np.arange(chain_length + 1)[:, None] for starts in chain_starts)
    tagger.train(
        (features[:, positions[:-1]], padded_tags[positions]) for positions in batches
    )
    return tagger


def match_patterns(text: str) -> list[Finding]:
    """Return the leftmost non-overlapping matches of each regex in `PATTERNS` that meet its minimum length."""
    return [
        Finding(kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def _scan_texts(tagger: Crf, mask: str, texts: TextBatch) -> dict[str, Any]:
    redacted = [texts[row].decode(errors="replace") for row in range(len(texts))]
    spans = _tag_texts(tagger, texts)
    # Prefilter with RE2, which rejects most texts many times faster than Python's regex engine.
    for row in np.flatnonzero(
        texts.contain("|".join(pattern for pattern, _, _ in PATTERNS.values()))
    ):
        spans[row] += match_patterns(redacted[row])
    for row, findings in enumerate(spans):
        if findings:
            findings.sort(
                key=lambda finding: (finding.start, _KINDS.index(finding.kind))
            )
            redacted[row] = _redact(redacted[row], findings, mask)
    return {"spans": spans, "redacted_text": redacted}


def _tag_texts(tagger: Crf, texts: TextBatch) -> list[list[Finding]]:
    """Return the tagger's findings for each text, merging overlapping or adjacent spans."""
    merged_ranges = []
    for segment in texts.stretches(_TOKEN_BYTES, _CONTEXT_TOKENS, _CONTEXT_TOKENS):
        for start, end in (
            _find_tagged_ranges(tagger, segment) + segment.origin
        ).tolist():
            while merged_ranges and start <= merged_ranges[-1][1]:
                start, end = min(start, merged_ranges[-1][0]), max(
                    end, merged_ranges.pop()[1]
                )
            merged_ranges.append((start, end))
    findings = [[] for _ in range(len(texts))]
    if merged_ranges:
        text_indices = (
            np.searchsorted(
                texts.offsets, [start for start, _ in merged_ranges], "right"
            )
            - 1
        )
        byte_offsets = np.column_stack([texts.offsets[text_indices], merged_ranges])
        continuation_bytes = np.flatnonzero(texts.array() & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).T
        for text_index, start, end in np.column_stack(
            [text_indices, starts - text_starts, ends - text_starts]
        ).tolist():
            findings[text_index].append(Finding(TAGGED_KIND, start, end, start))
    return findings


def _find_tagged_ranges(tagger: Crf, segment: TextSegment) -> np.ndarray:
    """Return the byte ranges of tagged spans that contain at least one of the segment's non-context tokens."""
    tokens = segment.texts.tokens(_TOKEN_BYTES)
    tags = tagger.decode(
        _extract_features(segment.texts, tokens), tokens.offsets[:-1][tokens.counts > 0]
    )
    first_tokens = np.flatnonzero(
        (tags == BEGIN) | ((tags == INSIDE) & (tokens.shifted(tags, -1) == OUTSIDE))
    )
    last_tokens = np.flatnonzero(
        (tags != OUTSIDE) & (tokens.shifted(tags, 1) != INSIDE)
    )
    in_segment = (last_tokens >= segment.own.start) & (first_tokens < segment.own.stop)
    return np.column_stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])[
        in_segment
    ]


def _extract_features(texts: TextBatch, tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield one array per feature template, holding each token's hashed feature id."""
    token_classes = texts.array(_TOKEN_BYTES)[tokens.starts]
    shapes = _encode_token_shapes(texts, tokens, token_classes)
    words = hash_ranges(texts.data.lower(), tokens.starts, tokens.ends)
    prev_shapes = tokens.shifted(shapes, -1)
    next_shapes = tokens.shifted(shapes, 1)
    # Find the nearest preceding word, skipping punctuation. In an assignment, this is the variable name.
    last_word_indices = np.maximum.accumulate(
        np.where((token_classes == 1) | (prev_shapes == 0), np.arange(len(tokens)), 0)
    )
    prev_words = tokens.shifted(words[last_word_indices], -1)
    context_shapes = [
        prev_shapes,
        next_shapes,
        tokens.shifted(shapes, -2),
        tokens.shifted(shapes, 2),
    ]
    word_features = [
        words,
        prev_words,
        tokens.shifted(prev_words, -1),
        tokens.shifted(words, 1),
    ]
    feature_crosses = [
        chained(prev_shapes, shapes),
        chained(shapes, next_shapes),
        chained(_encode_file_kinds(texts, tokens, token_classes), shapes),
    ]
    for template, values in enumerate(
        [shapes, *context_shapes, *word_features, *feature_crosses]
    ):
        yield (chained(values, template) >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        )


def _encode_token_shapes(
    texts: TextBatch, tokens: Tokens, token_classes: np.ndarray
) -> np.ndarray:
    """Pack each token's punctuation type, length bin, character classes and class transition rate into an integer."""
    bits = texts.array(_CLASS_BITS)
    sizes = tokens.ends - tokens.starts
    char_classes = np.bitwise_or.reduceat(bits, tokens.starts)
    transitions = np.flatnonzero(
        (bits[1:] & bits[:-1] == 0) & (bits[1:] != 0) & (bits[:-1] != 0)
    )
    transition_counts = np.bincount(
        np.searchsorted(tokens.ends, transitions, "right"), minlength=len(tokens)
    )
    transition_bins = np.minimum(np.ceil(5 * transition_counts / sizes), 3).astype(
        np.int64
    )
    length_bins = _LENGTH_BINS.take(sizes, mode="clip")
    return (
        ((length_bins * 4 + transition_bins) * 16 + char_classes) * 256 + token_classes
    ).view(np.uint64)


def _encode_file_kinds(
    texts: TextBatch, tokens: Tokens, token_classes: np.ndarray
) -> np.ndarray:
    """For each token, encode its text's average line length and punctuation density to distinguish code from prose."""
    text_indices = tokens.owners
    punctuation_bins = (
        np.bincount(text_indices[token_classes > 1], minlength=len(texts))
        * 3
        // (tokens.counts + 1)
    )
    line_counts = np.diff(
        np.searchsorted(np.flatnonzero(texts.array() == ord("\n")), texts.offsets)
    )
    return (punctuation_bins * 2 + (texts.sizes < 80 * line_counts)).astype(np.uint64)[
        text_indices
    ]


def _redact(text: str, findings: Iterable[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
