"""Test that processing very long texts in overlapping chunks preserves results and limits memory use."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ladderlens.llm import gru, secret_scan
from ladderlens.llm.crf import Crf
from ladderlens.llm.language import LanguageModel
from ladderlens.llm.quality import ngram_features
from ladderlens.llm.simhash import compute_fingerprints
from ladderlens.llm.texts import TextBatch, build_byte_class_table
from ladderlens.llm.window_index import WindowIndex
from tests.llm.corpora import junk, prose

PASSAGE = prose(Random(1), 40, "de")


def benchmark_hits(texts):
    index = WindowIndex.of_items(
        pa.table({"item_id": ["long", "short"], "text": [PASSAGE, "zwei Wörter"]}), 10
    )
    return sorted(
        (span.start, span.stop, *items) for _, span, items in index.hits(texts)
    )


EXACT_OPERATORS = {
    "quality": lambda texts: ngram_features(texts)[0].tolist(),
    "simhash": lambda texts: compute_fingerprints(texts, 3).tolist(),
    "decontamination": benchmark_hits,
}
MODEL_OPERATORS = {
    "secrets": lambda texts: secret_scan._scan_texts(Crf.untrained(2**16), "#", texts),
    "language": LanguageModel(
        ("de", "en"), gru.init_network(2, 2, np.random.default_rng(0))
    ).predict,
}


@pytest.mark.parametrize(("before", "after"), [(0, 0), (2, 3), (20, 1)])
def test_each_token_belongs_to_one_chunk_that_includes_its_context(
    monkeypatch, before, after
):
    monkeypatch.setattr("ladderlens.llm.texts.CHUNK_BYTES", 64)
    rng = Random(2)
    byte_classes = build_byte_class_table(b"0123456789")
    words = [str(i).encode() * rng.choice([1, 1, 1, 100]) for i in range(500)]
    offset = 0
    for chunk in TextBatch.of([b" " * 300 + b"  ".join(words)]).stretches(
        byte_classes, before, after
    ):
        chunk_words = chunk.texts[0].split()
        start, stop, _ = chunk.own.indices(len(chunk_words))
        assert (
            start == min(before, offset)
            and chunk_words[: stop + after]
            == words[offset - start : offset + stop - start + after]
        )
        offset += stop - start
    assert offset == len(words)


@pytest.mark.parametrize("name", EXACT_OPERATORS)
def test_chunking_does_not_change_results(monkeypatch, name):
    rng = Random(3)
    parts = [
        rng.choice([PASSAGE, "zwei Wörter", junk(rng, 9), "x" * 300, prose(rng, 9)])
        for _ in range(100)
    ]
    texts = TextBatch.of([" ".join(parts).encode()])
    expected = EXACT_OPERATORS[name](texts)
    monkeypatch.setattr("ladderlens.llm.texts.CHUNK_BYTES", 100)
    assert expected and EXACT_OPERATORS[name](texts) == expected


@pytest.mark.parametrize("name", ["quality", "decontamination", *MODEL_OPERATORS])
def test_peak_memory_for_20mb_text_is_under_6x_input_size(name):
    texts = TextBatch.of([(prose(Random(4), 30_000, "de").encode() + b"\n") * 100])
    assert len(texts.data) > 20_000_000
    tracemalloc.start()
    try:
        (EXACT_OPERATORS | MODEL_OPERATORS)[name](texts)
        assert tracemalloc.get_traced_memory()[1] < 6 * len(texts.data)
    finally:
        tracemalloc.stop()
