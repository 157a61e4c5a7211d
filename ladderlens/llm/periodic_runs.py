"""Detection and collapsing of consecutively repeated phrases, typical of looping generators and scraped widgets.

Texts are processed independently, so there is no shuffle. `suffix_automaton` finds runs of any period and length.
Every word in a run occurs at least twice within that run, so a text can be split at each word that occurs only
once in it, and each segment can be split again the same way. The automaton then processes only short segments,
and no run is ever split.
"""

from __future__ import annotations

from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ladderlens.llm.frames import annotate
from ladderlens.llm.suffix_automaton import find_runs
from ladderlens.llm.texts import TextBatch, dictionary_encode_words, spans_to_positions

_SCHEMA = "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed_text string"
# Further passes would shorten few segments. The number of passes does not affect the result.
_PRUNING_PASSES = 4


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add each text's ``n_words``, its ``runs`` of at least ``min_length`` words, and its ``collapsed_text``.

    Words are split on ASCII whitespace and compared exactly. A run has a zero-based word index ``start``, a
    ``length``, and a minimal ``period`` that repeats at least twice; it cannot be extended in either direction.
    Runs may overlap, and are sorted by start and then by period. Collapsing drops every word that lies in a run
    beyond its first period, and joins the remaining words with single spaces.

    Null and blank texts have no words, no runs and an empty ``collapsed_text``. Rows are processed independently,
    so duplicate rows get the same result and empty input gives empty output. A text needs about fifteen times its
    size in memory, since a period can span up to half of it.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    return annotate(docs, partial(_collapse_runs, min_length), _SCHEMA)


def _collapse_runs(min_length: int, texts: TextBatch) -> dict[str, Any]:
    words, offsets = dictionary_encode_words(pc.ascii_split_whitespace(texts.strings()))
    word_ids = words.indices.to_numpy()
    keep_mask = np.ones(len(words), bool)
    runs = [[] for _ in range(len(texts))]
    starts, ends = _find_candidate_ranges(word_ids, offsets, min_length)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    for text_index, text_start, range_start, range_end in np.column_stack(
        [text_indices, offsets[text_indices], starts, ends]
    ).tolist():
        long_runs = (
            run
            for run in find_runs(word_ids[range_start:range_end].data)
            if run.length >= min_length
        )
        for start, length, period in sorted(
            long_runs, key=lambda run: (run.start, run.period)
        ):
            keep_mask[range_start + start + period : range_start + start + length] = (
                False
            )
            runs[text_index].append((range_start + start - text_start, length, period))
    kept_positions = np.flatnonzero(keep_mask)
    words_by_text = pa.LargeListArray.from_arrays(
        np.searchsorted(kept_positions, offsets),
        words.dictionary.take(word_ids[kept_positions]),
    )
    collapsed = pc.binary_join(
        words_by_text, pa.scalar(" ", words.dictionary.type)
    ).cast(pa.string())
    return {"n_words": np.diff(offsets), "runs": runs, "collapsed_text": collapsed}


def _find_candidate_ranges(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of disjoint word ranges. Each run of at least ``min_length`` words lies within one."""
    order = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids))).astype(
        np.int32
    )
    is_same_word = np.diff(word_ids[order]) == 0
    earlier = order[:-1][is_same_word]
    later = order[1:][is_same_word]
    prev_occurrence = np.full_like(order, -1)
    next_occurrence = np.full_like(order, len(order))
    prev_occurrence[later], next_occurrence[earlier] = earlier, later

    starts, ends = offsets[:-1], offsets[1:]
    for _ in range(_PRUNING_PASSES):
        sizes = ends - starts
        positions = spans_to_positions(starts, sizes)
        singletons = positions[
            (prev_occurrence[positions] < starts.repeat(sizes))
            & (next_occurrence[positions] >= ends.repeat(sizes))
        ]
        starts = np.sort(np.append(starts, singletons + 1))
        ends = np.sort(np.append(ends, singletons))
        is_long_enough = ends - starts >= min_length
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
    return starts, ends
