"""Tests for join-based BPE encoding and decoding, using the tokenizers library on full texts as the reference."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ladderlens.llm import bpe
from ladderlens.llm.bpe import decode_ids, encode_texts, round_trip, build_word_table
from ladderlens.llm.vocabulary import Vocabulary
from ladderlens.operators.joins import BROADCAST_LIMIT_KEY
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    make_edge_case_rows,
    prose,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
# Fragments that exercise boundary interactions between normalization, pre-tokenization and special tokens.
EDGE_CASE_TOKENS = [
    *"aZéßİΣς漢7½.,!?'_-<|> \t\n\r\v\f",
    *map(
        chr,
        [
            0,
            0x1C,
            0x85,
            0xA0,
            0x301,
            0x958,
            0x180E,
            0x2000,
            0x200B,
            0x2028,
            0x3000,
            0xFEFF,
            0x1F3C1,
            0x1E4D0,
        ],
    ),
    *[
        "  ",
        "'s",
        "'LL",
        "word",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_tokenizer_edge_case_rows():
    random = Random(1)
    texts = [
        "".join(random.choices(EDGE_CASE_TOKENS, k=random.randrange(60)))
        for _ in range(400)
    ]
    texts += [prose(random, 300, lang) for lang in ("en", "de", "ru")] + [
        "x" * 3000,
        " " * 200 + "end",
        "hot " * 5000,
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("name", "limit"),
    [(BY_WORD, 0), (BY_WORD, 20_000), (BY_WORD, 2**25), (BY_BYTE, 20_000)],
)
def test_round_trip_matches_reference_tokenizer_at_any_broadcast_limit(
    large, monkeypatch, name, limit
):
    monkeypatch.setattr(bpe, "_ITEMS_PER_JOIN", 400)
    large.conf.set(BROADCAST_LIMIT_KEY, limit)
    rows = make_tokenizer_edge_case_rows()
    vocabulary = Vocabulary.load(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                ids,
                np.array(ids, "<u4").tobytes(),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
        )
    actual = collect_sorted_rows(
        round_trip(make_docs_df(large, rows), vocabulary, block_words=1000)
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    if name == BY_BYTE:
        assert Counter((row[0], row[-1]) for row in actual) == Counter(
            (doc_id, text or "") for doc_id, text in rows
        )


def test_fills_rare_word_ids_regardless_of_row_order(monkeypatch):
    monkeypatch.setattr(bpe, "_ITEMS_PER_JOIN", 1)
    texts = pa.table(
        {
            "doc_id": [3, 2, 1],
            "gap": [1, 0, 0],
            "bytes": [b"\xff\x01", b"\xff", b"\x01"],
        }
    )
    filled_batches = bpe._fill_rare_word_ids(
        np.dtype("u1"),
        texts,
        pa.table({"gap": [1, 0], "bytes": [b"\x08\x09", b"\x07"]}),
    )
    assert pa.Table.from_batches(filled_batches).sort_by("doc_id")[
        "ids"
    ].to_pylist() == [[1], [7], [8, 9, 1]]


def test_encode_shuffles_only_rare_words(large, capsys):
    encode_texts(
        make_docs_df(large, [(1, "one two")]),
        Vocabulary.load(get_tokenizer_path(BY_WORD)),
    ).explain()
    (exchange,) = re.findall(r"Exchange .*\n.*", capsys.readouterr().out)
    assert "doc_id" not in exchange


def test_word_table_has_one_row_per_distinct_word(spark):
    docs_df = make_docs_df(spark, enumerate(["the cat, the end.", "the\ncat"]))
    vocabulary = Vocabulary.load(get_tokenizer_path(BY_WORD))
    words_df = build_word_table(
        docs_df.select(vocabulary.words(docs_df.text).alias("words")), vocabulary
    )
    assert collect_sorted_rows(words_df, "word", "count") == [
        (",", 1),
        (".", 1),
        ("cat", 2),
        ("end", 1),
        ("the", 3),
    ]


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_decode_matches_reference_tokenizer_without_shuffle(spark, capsys, name):
    random = Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    id_lists = [
        [random.randrange(id_limit) for _ in range(random.randrange(30))]
        for id_limit in [256, 60_000] * 100
    ]
    id_lists += [None, [], [None, 5], [60_000], list(range(51_000))]
    ids_df = create_literal_df(
        spark, enumerate(id_lists), "doc_id bigint, ids array<int>"
    )
    decoded_df = decode_ids(ids_df, Vocabulary.load(get_tokenizer_path(name)))
    non_null_ids = [
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    ]
    expected = tokenizer.decode_batch(non_null_ids, skip_special_tokens=False)
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == list(
        enumerate(expected)
    )
    decoded_df.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_handles_extra_columns_invalid_utf8_and_empty_input(spark):
    vocabulary = Vocabulary.load(get_tokenizer_path(BY_BYTE))
    extra_columns = {
        name: lit(name)
        for name in (*CONFLICTING_COLUMNS, "word", "place", "id", "decoded")
    }
    docs_df = (
        spark.range(1)
        .selectExpr("id AS doc_id", "string(X'61FF2062') AS text", "1 AS ids")
        .withColumns(extra_columns)
    )
    decoded_df = decode_ids(
        encode_texts(docs_df, vocabulary).select("ids").withColumns(extra_columns),
        vocabulary,
    )
    assert collect_sorted_rows(decoded_df.drop("ids")) == [
        (*CONFLICTING_COLUMNS, "word", "place", "id", "a\N{REPLACEMENT CHARACTER} b")
    ]
    assert not collect_sorted_rows(
        decode_ids(encode_texts(make_docs_df(spark, []), vocabulary), vocabulary)
    )


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {"normalizer": {"type": "Strip"}},
        {"decoder": {"type": "Metaspace"}},
        {"added_tokens": [{"id": 1, "content": "two words"}]},
    ],
)
def test_rejects_tokenizer_that_crosses_word_boundaries(tmp_path, change):
    config = (
        json.loads(Path(get_tokenizer_path(BY_BYTE)).read_text(encoding="utf-8"))
        | change
    )
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary.load(str(tmp_path / "changed.json"))


def test_frequent_words_are_not_rehashed_per_batch(monkeypatch):
    hashed_sizes, index_in = [], bpe.pc.index_in
    monkeypatch.setattr(
        bpe.pc,
        "index_in",
        lambda values, value_set: hashed_sizes.append(len(value_set))
        or index_in(values, value_set),
    )
    lookup_table = pa.table(
        {"word": list(map(str, range(1000))), "number": range(1000)}
    )
    batches = [pa.record_batch({"words": [["7", "rare", "7"], ["0"]]})] * 3
    assert [
        matches.to_pylist()
        for _, _, matches in bpe._hash_join_list_items(batches, "words", lookup_table)
    ] == [[7, None, 7, 0]] * 3
    assert sum(hashed_sizes) < len(lookup_table)


def test_counts_words_without_explode(large, capsys, monkeypatch):
    monkeypatch.setattr(bpe, "stage_in_buckets", lambda df, key: df)
    docs_df = make_docs_df(large, [(1, "one, two\n" * 500 + "two")])
    vocabulary = Vocabulary.load(get_tokenizer_path(BY_WORD))
    words_df = build_word_table(
        docs_df.select(vocabulary.words(docs_df.text).alias("words")), vocabulary
    )
    assert collect_sorted_rows(words_df, "word", "count") == [
        (",", 500),
        ("one", 500),
        ("two", 501),
    ]
    words_df.explain()
    assert "Generate" not in capsys.readouterr().out
