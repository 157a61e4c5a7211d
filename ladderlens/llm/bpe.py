"""BPE encoding through a lookup table of distinct words, and decoding through a lookup table of token pieces.

Spark splits the texts into words and pre-aggregates word counts per batch, and each distinct word is encoded once.
Two joins then map the token ids back to every occurrence of the word:

* The most frequent words, up to the broadcast limit, use a broadcast join, which avoids skew from hot keys.
  The texts are staged in blocks as token ids, with a placeholder (a *gap*) for each remaining rare word.
* Only the rare words are shuffled: once to join the rest of the word table, and once to return to their
  placeholders. The blocks are never shuffled.

The broadcast joins, including the one for decoding, run on flattened Arrow lists, because exploding to one row per
token would require a sort to rebuild the lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from ladderlens.llm.frames import (
    BATCH_BYTES_KEY,
    wrap_rows,
    fixed_shuffle_partitions,
    eager_shuffle_cleanup,
    release_memory,
    stage_with_shuffle_cleanup,
    unwrap_rows,
)
from ladderlens.llm.texts import sizes_to_offsets, slice_by_total_size
from ladderlens.llm.tokenizing import Encoder
from ladderlens.llm.vocabulary import Vocabulary
from ladderlens.operators.joins import get_broadcast_limit
from ladderlens.session import overridden
from ladderlens.storage.scratch import stage_in_buckets

Batches = Iterable[pa.RecordBatch]

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, id_bytes binary"
_DECODED_TEXT_SQL = "make_valid_utf8(string(pieces))"
_BYTES_PER_CALL = 256 * 1024
_ITEMS_PER_JOIN = 1024 * 1024
# Per-entry overhead of a broadcast hash table, excluding the word and its ids.
_ENTRY_BYTES = 32
# Words are selected for broadcast by log-scale frequency bucket. There are at most about a thousand buckets.
_FREQUENCY_BUCKET_SQL = "int(16 * log2(count))"


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = 2_000_000
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``id_bytes`` holds the same ids as little-endian uint32 values, the format used by training files.
    No truncation or padding is applied, and special token strings are encoded as those tokens.

    Null or empty texts produce no ids, and invalid UTF-8 is read as U+FFFD. Each input row produces one output
    row, regardless of its id or any duplicates, so empty input gives empty output. Other columns are ignored.
    Splitting a text takes up to twenty times its size in memory, and each word is encoded whole, regardless of
    length. Blocks hold about ``block_words`` words; larger blocks produce fewer files but use more memory.
    """
    return _encode_and_map(docs, vocabulary, block_words, iter, _ENCODED_SCHEMA)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` text of each row's ``ids``, matching ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    Null and out-of-vocabulary ids are skipped, and a null or empty list decodes to an empty string. All rows and
    their other columns are preserved, so empty input gives empty output. The vocabulary has a fixed size, so its
    pieces are broadcast and no shuffle is needed. Each list takes about thirty bytes of memory per id.
    """
    passthrough = col("row").withField("decoded", lit("")).dropFields("ids")
    ids_df = wrap_rows(rows).select(
        passthrough.alias("row"), col("row.ids").cast("array<int>").alias("ids")
    )
    schema = StructType(list(ids_df.schema)).add("pieces", "binary")
    pieces_df = ids_df.mapInArrow(_make_decoder(rows.sparkSession, vocabulary), schema)
    return unwrap_rows(pieces_df, ids="ids", decoded=expr(_DECODED_TEXT_SQL))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = 2_000_000
) -> DataFrame:
    """Apply `encode_texts` then `decode_ids` in a single Python worker, to show the text as a model sees it."""
    decode = _make_decoder(docs.sparkSession, vocabulary)
    pieces_df = _encode_and_map(
        docs, vocabulary, block_words, decode, f"{_ENCODED_SCHEMA}, pieces binary"
    )
    return pieces_df.withColumn("decoded", expr(_DECODED_TEXT_SQL)).drop("pieces")


def build_word_table(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the ``words`` column, with its ``count`` and its token ids as ``bytes``."""
    spark = words_df.sparkSession
    encode = partial(
        _encode_words,
        spark.sparkContext.broadcast(vocabulary.definition),
        vocabulary.id_type,
    )
    partial_counts = words_df.select("words").mapInArrow(
        partial(_count_words, vocabulary.delimiter), "word string, count bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    # Fix the partition count so that each task holds the words of exactly one bucket.
    with fixed_shuffle_partitions(spark):
        return stage_in_buckets(
            word_counts.mapInArrow(encode, "word string, count bigint, bytes binary"),
            "word",
        )


def _encode_and_map(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_words: int,
    postprocess: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Encode the texts as described in `encode_texts`, and apply ``postprocess`` to the resulting batches."""
    spark = docs.sparkSession
    id_type = vocabulary.id_type
    words = vocabulary.words(expr("nvl(string(text), '')"))
    words_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), words.alias("words")
    )
    with eager_shuffle_cleanup(spark), overridden(spark, {BATCH_BYTES_KEY: "4m"}):
        word_table = build_word_table(words_df, vocabulary)
        is_frequent = expr(_FREQUENCY_BUCKET_SQL).isin(
            _select_broadcast_buckets(word_table)
        )
        frequent_words = (
            word_table.filter(is_frequent)
            .select("word", "bytes")
            .toArrow()
            .combine_chunks()
        )
        broadcast_words = spark.sparkContext.broadcast(frequent_words)
        join_frequent = partial(
            _join_frequent_words,
            broadcast_words,
            vocabulary.delimiter,
            id_type,
            block_words,
        )
        partially_encoded = words_df.mapInArrow(
            join_frequent,
            "block bigint, doc_id bigint, bytes binary, gap int, rare array<string>",
        )
        blocks = stage_in_buckets(partially_encoded, "block")
    exploded = blocks.selectExpr("block", "gap", "posexplode(rare) AS (place, word)")
    rare_words = exploded.selectExpr("block", "gap + place AS gap", "word")
    rare_ids_df = stage_with_shuffle_cleanup(
        rare_words.join(word_table.filter(~is_frequent).hint("merge"), "word").select(
            "block", "gap", "bytes"
        )
    )

    def fill_block(texts: pa.Table, rare_ids: pa.Table) -> pa.Table:
        release_memory()
        return pa.Table.from_batches(
            postprocess(_fill_rare_word_ids(id_type, texts, rare_ids))
        )

    return (
        blocks.drop("rare")
        .groupBy("block")
        .cogroup(rare_ids_df.groupBy("block"))
        .applyInArrow(fill_block, schema)
    )


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    pieces = pa.table(
        {
            "id": pa.array(vocabulary.pieces.keys(), pa.int32()),
            "bytes": list(vocabulary.pieces.values()),
        }
    )
    return partial(
        _decode_batches, spark.sparkContext.broadcast(pieces), vocabulary.separator
    )


def _select_broadcast_buckets(table: DataFrame) -> list[int]:
    """Greedily select frequency buckets, highest first, whose combined size fits the session's broadcast limit."""
    size_sql = f"sum(octet_length(word) + length(bytes) + {_ENTRY_BYTES})"
    remaining_bytes = get_broadcast_limit(table.sparkSession)
    buckets = []
    for bucket, bucket_bytes in sorted(
        table.groupBy(expr(_FREQUENCY_BUCKET_SQL)).agg(expr(size_sql)).collect(),
        reverse=True,
    ):
        if bucket_bytes <= remaining_bytes:
            remaining_bytes -= bucket_bytes
            buckets.append(bucket)
    return buckets


def _split_word_lists(delimiter: bytes, batches: Batches) -> Batches:
    """Split the delimited ``words`` column of each batch into lists of strings."""
    for batch in batches:
        words = pc.split_pattern(batch["words"], delimiter)
        word_lists = pa.ListArray.from_arrays(
            words.offsets, words.values.cast(pa.binary()).view(pa.string())
        )
        yield batch.drop_columns("words").append_column("words", word_lists)


def _count_words(delimiter: bytes, batches: Batches) -> Batches:
    for batch in _split_word_lists(delimiter, batches):
        yield pa.record_batch(
            batch["words"].flatten().value_counts().flatten(), ["word", "count"]
        )
    release_memory()


def _encode_words(
    definition: Broadcast, id_type: np.dtype, batches: Batches
) -> Batches:
    encoder = None
    for batch in batches:
        # The words are already distinct, so disable the encoder's cache.
        encoder = encoder or Encoder(definition.value, memo_bytes=0)
        for chunk in slice_by_total_size(
            pc.binary_length(batch["word"]).to_numpy() + _ENTRY_BYTES, _BYTES_PER_CALL
        ):
            ids = encoder.encode(batch["word"][chunk])
            offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
            yield batch[chunk].append_column(
                "bytes", _pack_ids(offsets, ids.flatten().to_numpy().astype(id_type))
            )
    del encoder
    release_memory()


def _pack_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    buffers = map(pa.py_buffer, ((ids.itemsize * offsets).astype(np.int32), ids))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _join_frequent_words(
    table: Broadcast,
    delimiter: bytes,
    id_type: np.dtype,
    block_words: int,
    batches: Batches,
) -> Batches:
    """Encode each text's frequent words as ``bytes``, using the maximum id value as a placeholder for other words.

    ``rare`` lists those other words, and ``gap`` is the index of the text's first placeholder within its block.
    """
    block_id = TaskContext.get().partitionId() << 32
    word_count = 0
    gap_count = 0
    for rows, offsets, word_ids in _hash_join_list_items(
        _split_word_lists(delimiter, batches), "words", table.value
    ):
        rare_indices = pc.indices_nonzero(word_ids.is_null()).to_numpy()
        partial_ids = pa.ListArray.from_arrays(
            offsets, word_ids.fill_null(b"\xff" * id_type.itemsize)
        )
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, offsets),
            rows["words"].flatten().take(rare_indices),
        )
        yield pa.record_batch(
            {
                "block": np.full(len(rows), block_id),
                "doc_id": rows["doc_id"],
                "bytes": pc.binary_join(partial_ids, b""),
                "gap": gap_count + rare_words.offsets.to_numpy()[:-1],
                "rare": rare_words,
            }
        )
        word_count = word_count + len(word_ids) + len(rows)
        gap_count = gap_count + len(rare_indices)
        if word_count >= block_words:
            block_id = block_id + 1
            word_count = 0
            gap_count = 0


def _decode_batches(table: Broadcast, separator: bytes, batches: Batches) -> Batches:
    for rows, offsets, token_bytes in _hash_join_list_items(
        batches, "ids", table.value
    ):
        unknown_indices = pc.indices_nonzero(token_bytes.is_null()).to_numpy()
        pieces = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), token_bytes.drop_null()
        )
        yield rows.append_column("pieces", pc.binary_join(pieces, separator))


def _hash_join_list_items(
    batches: Batches, name: str, table: pa.Table
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array]]:
    """Left hash join the elements of the list column ``name`` with a key-value table.

    Yields chunks of rows, each with its list offsets and the matched value (or null) for every list element.
    """
    keys, values = (column.combine_chunks() for column in table.columns)
    for batch in batches:
        sizes = pc.list_value_length(batch[name]).fill_null(0).to_numpy()
        for chunk in slice_by_total_size(sizes, _ITEMS_PER_JOIN):
            items = batch[name][chunk].flatten().dictionary_encode()
            # Arrow rebuilds its hash table on every call, so use the chunk's few distinct items as the build side.
            key_to_item = pc.index_in(keys, items.dictionary).fill_null(-1).to_numpy()
            item_to_key = np.full(len(items.dictionary), -1)
            matched_key_indices = np.flatnonzero(key_to_item >= 0)
            item_to_key[key_to_item[matched_key_indices]] = matched_key_indices
            item_values = values.take(pa.array(item_to_key, mask=item_to_key < 0))
            yield batch[chunk], sizes_to_offsets(sizes[chunk]), item_values.take(
                items.indices
            )
    release_memory()


def _fill_rare_word_ids(
    id_type: np.dtype, texts: pa.Table, rare_ids: pa.Table
) -> Batches:
    texts = texts.sort_by("gap")
    rare_ids = rare_ids.sort_by("gap")["bytes"]
    for chunk in slice_by_total_size(
        pc.binary_length(texts["bytes"]).to_numpy(), _ITEMS_PER_JOIN
    ):
        partial_bytes = texts["bytes"][chunk].to_pylist()
        partial_ids = np.frombuffer(b"".join(partial_bytes), id_type)
        is_gap = partial_ids == np.iinfo(id_type).max
        token_counts = np.ones(len(partial_ids), np.int32)
        chunk_rare_ids = rare_ids[: is_gap.sum()]
        rare_ids = rare_ids[is_gap.sum() :]
        token_counts[is_gap] = (
            pc.binary_length(chunk_rare_ids).to_numpy() // id_type.itemsize
        )
        ids = np.repeat(partial_ids, token_counts).astype("<i4")
        ids[np.repeat(is_gap, token_counts)] = np.frombuffer(
            b"".join(chunk_rare_ids.to_pylist()), id_type
        )
        offsets = sizes_to_offsets(token_counts)[
            sizes_to_offsets(list(map(len, partial_bytes))) // id_type.itemsize
        ].astype(np.int32)
        doc_ids = texts["doc_id"][chunk].combine_chunks()
        packed_ids = _pack_ids(offsets, ids)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "ids": pa.ListArray.from_arrays(offsets, ids),
                "id_bytes": packed_ids,
            }
        )
