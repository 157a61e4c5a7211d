"""Test sequence packing with tokenizer round trips and against a reference Karmarkar-Karp implementation."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from ladderlens.llm.differencing import differencing_partition, pack_into_windows
from ladderlens.llm.packing import assemble_sequences, pack_documents
from ladderlens.llm.queries import VOCABULARY_FILE
from ladderlens.llm.tokenizing import Encoder
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose


def get_tokenizer_path(filename=VOCABULARY_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_differencing(sizes, num_bins):
    partitions = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(
            sorted(
                left_load + right_load
                for left_load, right_load in zip(left, right[::-1], strict=True)
            )
        )
    return partitions[0]


@pytest.mark.parametrize("count", [1, 2, 7, 40, 70])
def test_differencing_loads_match_reference(count):
    sizes = Random(count).sample(range(1, 10**12), 60)
    loads = np.bincount(differencing_partition(sizes, count), sizes, count)
    assert sorted(loads) == reference_differencing(sizes, count)


def test_window_count_increases_until_no_window_overflows():
    sizes = np.array([8, 7, 6, 5, 4])
    assert [
        sorted(np.bincount(pack_into_windows(sizes, capacity), sizes))
        for capacity in (16, 15)
    ] == [[14, 16], [8, 11, 11]]


@pytest.mark.parametrize(
    ("name", "memo_bytes"),
    [
        *((VOCABULARY_FILE, limit) for limit in (0, 5000, 10**7)),
        ("byte_bpe_50k.json", 10**7),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, memo_bytes):
    rng = Random(1)
    parts = [
        *"aAsStéÉßÿµª×İΣ中ǅ7'’.,_<|> \t\n\x0b\x1c\x00\x85\xa0\u0663\u2003\u0301\u0338\U0001f3c1"
    ]
    parts += ["'ll", "<|endoftext|>", "Word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    expected = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [*texts, "", *texts[:500]], add_special_tokens=False
    )
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), memo_bytes
    )
    chunks = texts[:7000], [], texts[7000:], [None], texts[:500]
    encoded = [encoder.encode(pa.array(chunk, pa.string())) for chunk in chunks]
    assert pa.chunked_array(encoded).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("longest_tail", [0, 16])
def test_packing_and_assembly_round_trip_every_document(spark, longest_tail):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [
        *enumerate(prose(rng, rng.randrange(300)) for _ in range(400)),
        (400, "a " * 255),
        *make_edge_case_rows(),
    ]
    docs_df = make_docs_df(spark, rows).withColumns(
        {name: lit("x") for name in ("start", "ids", "offset")}
    )
    pieces_df = pack_documents(
        docs_df,
        get_tokenizer_path(),
        2,
        capacity=256,
        longest_tail=longest_tail,
        block_bytes=100_000,
    )

    packed_tokens, sequences = Counter(), {}
    for piece in sorted(
        pieces_df.toArrow().to_pylist(), key=lambda piece: piece["offset"]
    ):
        ids, sequence = np.frombuffer(
            piece["ids"], "<u4"
        ).tolist(), sequences.setdefault(piece["sequence_id"], [])
        assert (piece["offset"], piece["length"]) == (len(sequence), len(ids))
        assert longest_tail or piece["start"] % 256 == 0
        packed_tokens.update(
            (piece["doc_id"], piece["doc_tokens"], *token)
            for token in enumerate(ids, piece["start"])
        )
        sequence += ids
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert max(map(len, sequences.values())) == 256
    assert packed_tokens.total() / (256 * len(sequences)) > (
        0.98 if longest_tail else 0.95
    )

    for sequence_id, size, padded_ids in collect_sorted_rows(
        assemble_sequences(pieces_df, 7, capacity=256)
    ):
        padding = [] if size.bit_count() == 1 else [7] * (256 - size)
        assert (
            np.frombuffer(padded_ids, "<u4").tolist()
            == sequences.pop(sequence_id) + padding
        )
    assert not sequences


def test_small_partitions_are_packed_together(spark):
    rng = Random(3)
    docs_df = make_docs_df(
        spark, enumerate(prose(rng, rng.randrange(100)) for _ in range(300))
    ).repartition(16)
    by_sequence = pack_documents(
        docs_df, get_tokenizer_path(), 2, capacity=1024
    ).groupBy("sequence_id")
    lengths, end_offsets = zip(
        *collect_sorted_rows(
            by_sequence.agg(F.sum("length"), expr("max(offset + length)")).drop(
                "sequence_id"
            )
        )
    )
    assert (
        lengths == end_offsets
        and max(lengths) <= 1024
        and len(lengths) <= sum(lengths) // 1024 + 2
    )


def test_handles_empty_input_and_null_text(spark):
    assert not collect_sorted_rows(
        pack_documents(make_docs_df(spark, []), get_tokenizer_path(), 2)
    )
    pieces_df = pack_documents(
        make_docs_df(spark, [(5, None)]), get_tokenizer_path(), 2
    )
    assert collect_sorted_rows(pieces_df.drop("sequence_id")) == [
        (5, 0, 1, 1, 0, b"\2\0\0\0")
    ]
