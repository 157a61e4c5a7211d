"""Packing of tokenized documents into fixed-length training sequences.

Each task tokenizes its documents and packs them in blocks of a few thousand sequences. That is enough for the
differencing method to fill the sequences almost completely, so memory use does not grow with the input. Only
pieces from undersized blocks are shuffled: those that do not fill a sequence are pooled and packed together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ladderlens.llm.differencing import pack_into_windows
from ladderlens.llm.frames import BATCH_BYTES_KEY, release_memory
from ladderlens.llm.texts import (
    sizes_to_offsets,
    slice_by_total_size,
    spans_to_positions,
)
from ladderlens.llm.tokenizing import Encoder
from ladderlens.session import overridden
from ladderlens.storage.scratch import stage, stage_with_metrics

_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
# Per-row overhead counted toward the block size, so that blocks of empty texts are bounded too.
_BYTES_PER_ROW = 128
_CHUNKS_PER_BLOCK = 6
# A block can waste up to one sequence, which is significant if it has fewer sequences than this.
_MIN_SEQUENCES = 128
# The high 32 bits of a sequence id hold the partition id. This bit flags pieces pooled from undersized blocks.
_POOLED_ID_OFFSET = 1 << 31
_POOL_BYTES = 16 * 1024 * 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    longest_tail: int = 96,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, split the tokens into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``, the piece's ``start`` token in the document, its ``length``, the
    document's ``doc_tokens``, the ``sequence_id``, the ``offset`` in that sequence (pieces are contiguous), and
    the token ``ids`` as little-endian uint32 values. Sequence ids are unique but not consecutive.

    A long document first fills whole sequences. Its remainder is one piece, and the remainders are bin-packed by
    `pack_into_windows`. Differencing can only balance sequences to the granularity of the smallest pieces, so
    tails of up to ``longest_tail`` tokens are split off the longest pieces. With ``longest_tail=0``, documents
    that fit in a sequence are never split, at the cost of one or two percent more padding.

    A null or empty text yields only ``end_id``. Every row is packed, regardless of its id and including
    duplicates, and empty input gives empty output. Other columns are ignored. Text is packed in blocks of
    ``block_bytes``. A longer text needs about ten times its size in memory if the tokenizer works word by word.
    """
    if capacity < 1 or longest_tail < 0:
        raise ValueError("capacity must be positive, and longest_tail not negative")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    pack_fn = partial(
        _pack_partition, definition, end_id, capacity, longest_tail, block_bytes
    )
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    # Keep Arrow batches slightly smaller than a chunk, so that they rarely need to be split.
    batch_size_conf = {BATCH_BYTES_KEY: str(block_bytes // (_CHUNKS_PER_BLOCK + 1) + 1)}
    is_pooled_sql = f"(sequence_id & {_POOLED_ID_OFFSET}) > 0"
    with overridden(docs.sparkSession, batch_size_conf):
        # A retried task may read its rows in a different order. Staging ensures all readers see the same sequences.
        pieces_df, metrics = stage_with_metrics(
            texts_df.mapInArrow(pack_fn, _SCHEMA),
            ids=f"sum(if({is_pooled_sql}, length, 0))",
        )
    if not metrics["ids"]:
        return pieces_df
    pooled_df = pieces_df.filter(is_pooled_sql).repartition(
        4 * metrics["ids"] // _POOL_BYTES + 1
    )
    return pieces_df.filter(f"NOT {is_pooled_sql}").union(
        stage(pooled_df.mapInArrow(partial(_pack_pooled_pieces, capacity), _SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, padding to ``capacity`` unless ``n_tokens`` is a power of two."""
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    pad_length_sql = f"if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens)"
    padding_sql = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_sql}))"
    )
    return sequences_df.selectExpr(
        "sequence_id", "n_tokens", f"concat(ids, {padding_sql}) AS ids"
    )


def _pack_partition(
    definition: Broadcast,
    end_id: int,
    capacity: int,
    longest_tail: int,
    block_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    for block in _iter_tokenized_blocks(batches, definition, end_id, block_bytes):
        doc_bounds = sizes_to_offsets(pc.list_value_length(block["ids"]).to_numpy())
        piece_bounds = _compute_piece_bounds(doc_bounds, capacity, longest_tail)
        doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
        lengths = np.diff(piece_bounds)
        sequence_indices, offsets = _place(lengths, capacity)
        is_pooled = (lengths < capacity) & (sequence_indices.max() < _MIN_SEQUENCES)
        yield from pa.table(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": piece_bounds[:-1] - doc_bounds[doc_indices],
                "length": lengths,
                "doc_tokens": np.diff(doc_bounds)[doc_indices],
                "sequence_id": np.where(
                    is_pooled, _POOLED_ID_OFFSET, next_sequence_id + sequence_indices
                ),
                "offset": offsets,
                "ids": _split_token_bytes(block["ids"], piece_bounds),
            }
        ).to_batches()
        next_sequence_id += int(sequence_indices.max()) + 1
        del block
        release_memory()


def _pack_pooled_pieces(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        pieces = pa.concat_batches(batches)
        sequence_indices, offsets = _place(pieces["length"].to_numpy(), capacity)
        updated_columns = {
            "sequence_id": (TaskContext.get().partitionId() << 32)
            + _POOLED_ID_OFFSET
            + sequence_indices,
            "offset": offsets,
        }
        yield pa.record_batch(
            {
                name: updated_columns.get(name, pieces[name])
                for name in pieces.schema.names
            }
        )


def _iter_tokenized_blocks(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    block_bytes: int,
) -> Iterator[pa.Table]:
    """Yield a table of ``doc_id`` and ``ids`` per roughly ``block_bytes`` of text, holding one text chunk at a time."""
    encoder = None
    buffered_batches = []
    buffered_bytes = 0
    for batch in batches:
        if encoder is None:
            encoder = Encoder(definition.value)
            release_memory()
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        for row_slice in slice_by_total_size(
            row_sizes, block_bytes // _CHUNKS_PER_BLOCK
        ):
            token_ids = _append_end_id(encoder.encode(batch["text"][row_slice]), end_id)
            # take() copies the doc ids. A slice would keep the whole batch in memory, including its texts.
            buffered_batches.append(
                pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(
                            np.arange(row_slice.start, row_slice.stop)
                        ),
                        "ids": token_ids,
                    }
                )
            )
            buffered_bytes += int(row_sizes[row_slice].sum())
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _append_end_id(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = token_ids.offsets.to_numpy()
    terminated_ids = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), terminated_ids
    )


def _split_token_bytes(
    token_ids: pa.ChunkedArray, bounds: np.ndarray
) -> pa.ChunkedArray:
    """Return the token bytes between consecutive ``bounds`` as zero-copy binary values, preserving the chunking."""
    token_chunks = [
        list_array.values.to_numpy().astype("<u4", copy=False)
        for list_array in token_ids.chunks
    ]
    binary_chunks = []
    chunk_bounds = np.searchsorted(
        bounds, sizes_to_offsets([len(chunk) for chunk in token_chunks])
    )
    for chunk, (start, stop) in zip(
        token_chunks, pairwise(chunk_bounds.tolist()), strict=True
    ):
        offsets = (4 * (bounds[start : stop + 1] - bounds[start])).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(chunk)]
        binary_chunks.append(pa.Array.from_buffers(pa.binary(), stop - start, buffers))
    return pa.chunked_array(binary_chunks)


def _compute_piece_bounds(
    doc_bounds: np.ndarray, capacity: int, longest_tail: int
) -> np.ndarray:
    """Return the start offset of each piece in the concatenated token ids, followed by the end of the last piece."""
    piece_counts = -(-np.diff(doc_bounds) // capacity)
    starts = np.repeat(doc_bounds[:-1], piece_counts) + capacity * spans_to_positions(
        np.zeros_like(piece_counts), piece_counts
    )
    bounds = np.append(starts, doc_bounds[-1])
    remainders = np.diff(bounds) % capacity
    split_indices = np.argsort(-remainders, kind="stable")[
        : 2 * (remainders.sum() // capacity)
    ]
    tail_lengths = np.minimum(
        np.linspace(longest_tail, 0, len(split_indices)).astype(np.int64),
        remainders[split_indices] // 2,
    )
    return np.union1d(bounds, bounds[split_indices + 1] - tail_lengths)


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset within that sequence."""
    is_full = lengths == capacity
    sequence_indices = np.cumsum(is_full) - 1
    if not is_full.all():
        sequence_indices[~is_full] = is_full.sum() + pack_into_windows(
            lengths[~is_full], capacity
        )
    order = np.argsort(sequence_indices, kind="stable")
    prefix_sums = sizes_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(lengths)
    offsets[order] = (
        prefix_sums
        - prefix_sums[np.searchsorted(sequence_indices[order], sequence_indices[order])]
    )
    return sequence_indices, offsets
