"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from ladderlens.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    make_edge_case_rows,
    prose,
)

UINT64_MODULUS = 2**64


def to_signed_int64(bits):
    return (bits + UINT64_MODULUS // 2) % UINT64_MODULUS - UINT64_MODULUS // 2


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_groups(fingerprints, edges):
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for src, dst in edges:
        groups |= dict.fromkeys(groups[src] | groups[dst], groups[src] | groups[dst])
    return groups


def brute_force_hamming_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % UINT64_MODULUS).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_combination_within_radius(radius):
    free_bits = -1
    while len(positions := [bit for bit in range(64) if free_bits >> bit & 1]) > radius:
        masks = build_covering_masks(free_bits, radius)
        assert all(mask & free_bits == mask != free_bits for mask in masks)
        for flipped_bits in combinations(positions, radius):
            assert any(all(mask >> bit & 1 for bit in flipped_bits) for mask in masks)
        free_bits = max(masks, key=lambda mask: (mask % UINT64_MODULUS).bit_count())


@pytest.mark.parametrize("bucket_size", [8, 512])
def test_dense_cluster_preserves_connectivity_with_few_edges(large, bucket_size):
    random = Random(1)
    centre = random.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in random.sample(range(40, 64), 4))
        )
        for _ in range(400)
    }
    fingerprints_df = create_literal_df(
        large, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(link_fingerprints(fingerprints_df, 2, bucket_size))
    assert find_connected_groups(fingerprints, edges) == find_connected_groups(
        fingerprints, brute_force_hamming_pairs(fingerprints, 2)
    )
    assert bucket_size < len(fingerprints) or len(edges) <= 7 * len(fingerprints)


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(either):
    random = Random(2)
    words = prose(random, 1500).split()
    texts = ["One", "one\x0b", "two words", "TWO\twords", "É", "é", "a b a b"]
    for _ in range(40):
        words[random.randrange(len(words))] = prose(random, 1)
        texts.append(" ".join(words))
    rows = [*enumerate(texts + ["a hot text"] * 30), *make_edge_case_rows()]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = find_connected_groups(
        fingerprints, brute_force_hamming_pairs(set(fingerprints), 2)
    )
    min_doc_ids = {}
    assert max(map(len, groups.values())) > 3
    for doc_id, fp in sorted(
        (row[0], fp)
        for row, fp in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ):
        min_doc_ids.setdefault(groups[fp], doc_id)
    expected = [
        (row[0], fp, min_doc_ids.get(groups[fp]))
        for row, fp in zip(rows, fingerprints, strict=True)
    ]
    assert sorted(
        collect_sorted_rows(find_near_duplicate_groups(make_docs_df(either, rows))),
        key=repr,
    ) == sorted(expected, key=repr)

    deduplicated = collect_sorted_rows(drop_near_duplicates(make_docs_df(either, rows)))
    assert len(deduplicated) == len(set(groups.values()))
    assert {groups[fingerprint(text)]: doc_id for doc_id, text in deduplicated} == {
        g: min_doc_ids.get(g) for g in groups.values()
    }


def test_handles_extra_columns_and_empty_input(spark):
    assert_handles_extra_columns(spark, drop_near_duplicates)
