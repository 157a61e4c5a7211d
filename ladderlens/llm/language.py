"""Language identification with a byte-level recurrent network.

The network processes each full text in both directions and classifies every byte. A text's probabilities are the
mean over all its bytes. Only training uses short excerpts, which truncates backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ladderlens.llm import gru
from ladderlens.llm.frames import annotate
from ladderlens.llm.sampling import sample_training_data
from ladderlens.llm.texts import TextBatch

UNDETERMINED = "und"

_EXCERPT_BYTES = 48
_EXCERPTS_PER_BATCH = 128
# Large enough to vectorize over thousands of segments at once.
_CHUNK_BYTES = 2 * 1024 * 1024
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose output classes correspond to ``languages``."""

    languages: tuple[str, ...]
    network: gru.BidirectionalGru

    def probabilities(self, texts: TextBatch, segment_length: int = 1024) -> np.ndarray:
        """Return a (text, language) matrix of probabilities.

        The row for an empty text is all zeros. ``segment_length`` affects only performance.
        """
        symbols = texts.array().astype(np.uint16)
        symbols[texts.offsets[1:] - 1] = gru.PAD
        totals = np.zeros((len(texts), len(self.languages)))
        slab_offset = 0
        for slab in gru.predict_position_probabilities(
            self.network, symbols, segment_length
        ):
            bounds = np.clip(texts.offsets - slab_offset, 0, slab.shape[1])
            text_indices = np.flatnonzero(np.diff(bounds))
            totals[text_indices] += np.add.reduceat(
                slab, bounds[text_indices], axis=1, dtype=np.float64
            ).T
            slab_offset += slab.shape[1]
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: TextBatch) -> dict[str, Any]:
        """Return the most likely language of each text and its probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = texts.contain(_LETTER_PATTERN)
            probs = self.probabilities(texts)[has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = probs.max(axis=1)
        return {"lang_pred": predictions, "score": scores}


def fit_language_model(
    docs: DataFrame,
    hidden_size: int = 10,
    steps: int = 300,
    rows_per_language: int = 1000,
    max_rows: int = 20_000,
    max_bytes: int = 32_000_000,
) -> LanguageModel:
    """Train a language classifier on the documents that have a ``doc_id``, a ``lang`` and a letter in their ``text``.

    `sample_training_data` selects about ``rows_per_language`` texts per language, capped at ``max_rows``
    and ``max_bytes`` in total. Each of the ``steps`` samples a class-balanced batch of excerpts from random
    offsets in those texts. The defaults suit a handful of languages; dozens need a larger ``hidden_size``
    and more steps.
    """
    labels_df = docs.selectExpr("doc_id", "string(lang) AS label")
    sample = sample_training_data(
        docs, labels_df, max_rows, max_bytes, rows_per_language
    )
    sample = sample.filter(
        TextBatch.of(sample["text"].to_pylist()).contain(_LETTER_PATTERN)
    )
    languages, class_ids = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(0)
    network = gru.init_network(hidden_size, len(languages), rng)
    if len(languages) > 1:
        gru.train(
            network,
            _sample_training_batches(
                TextBatch.of(sample["text"].to_pylist()), class_ids, rng
            ),
            steps,
        )
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its probability as ``score``.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the model has
    no languages. Ties are broken alphabetically.

    No shuffle is needed. Duplicate rows get the same language, and empty input gives empty output. A long text is
    processed in slabs with the hidden state carried between them, using less than ten times its size in memory.
    """
    return annotate(docs, model.predict, "lang_pred string, score double", _CHUNK_BYTES)


def _sample_training_batches(
    texts: TextBatch, class_ids: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sample_weights = 1 / np.bincount(class_ids)[class_ids]
    while True:
        text_indices = rng.choice(
            len(texts), _EXCERPTS_PER_BATCH, p=sample_weights / sample_weights.sum()
        )
        yield _extract_excerpts(
            texts, text_indices, rng.integers(texts.sizes[text_indices])
        ), class_ids[text_indices]


def _extract_excerpts(
    texts: TextBatch, text_indices: np.ndarray, start_offsets: np.ndarray
) -> np.ndarray:
    """Return the excerpts at ``start_offsets`` within the selected texts, as the columns of a padded matrix."""
    positions = (
        texts.offsets[text_indices] + start_offsets + np.arange(_EXCERPT_BYTES)[:, None]
    )
    symbols = texts.array().take(positions, mode="clip").astype(np.intp)
    return np.where(positions < texts.offsets[text_indices + 1] - 1, symbols, gru.PAD)
