"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from terrace.llm import jobs
from terrace.llm.components import EDGE_SCHEMA, connected_components
from terrace.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    read_document_texts,
    split_words,
)
from tests.support import to_multiset, make_df


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force_clusters(fingerprints, radius=4):
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= radius
        ],
    )


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = brute_force_clusters({fingerprint for _, fingerprint in doc_fingerprints})
    sorted_by_id = sorted(row for row in doc_fingerprints if row[0] is not None)
    min_id_by_root = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in reversed(sorted_by_id)
    }
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_every_four_bit_difference_is_excluded_by_a_mask():
    masks = covering_masks(~0, 4)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 4)],
        np.uint64,
    )
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert min(mask.bit_count() for mask in masks) >= 32
    assert (
        min(
            (mask | extra_mask).bit_count()
            for mask in masks
            for extra_mask in covering_masks(~mask, 4)
        )
        >= 48
    )


@pytest.mark.parametrize(("radius", "crowded"), [(4, 1000), (4, 3), (2, 3)])
def test_edges_preserve_connectivity_in_dense_fingerprint_clusters(
    spark, radius, crowded
):
    rng = random.Random(radius)
    centre = rng.getrandbits(63)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), radius - 1 + n % 3))
        for n in range(400)
    }
    edges = find_near_duplicate_edges(
        make_df(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        radius,
        crowded,
    ).collect()
    assert reference_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, radius
    )


def test_connected_components_resolves_chains_and_hubs_across_partitions(
    spark, many_blocks
):
    chain = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 300)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    expected = ((node, root) for node, root in roots.items() if node != root)
    assert to_multiset(
        connected_components(make_df(spark, edges, EDGE_SCHEMA))
    ) == to_multiset(expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    original = generate_words(3000, 1)
    rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(original)),
        (10, "\n".join(["changed", *original[1:]]).upper().replace("É", "é")),
    ]
    rows += [(30, " ".join(generate_words(1000, 2) * 200))]
    docs_df = make_documents_df(spark, rows)
    expected = expected_groups(rows)
    actual = group_near_duplicates(docs_df).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == to_multiset(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        (doc_id,) for doc_id in (1, None, 4, 4, -5, 2**62, 10, 30)
    )


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_deduplicates_tied_rows_with_and_without_broadcast(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr("terrace.operators.joins._MOST_BROADCAST_ROWS", most_broadcast)
    text_a, text_b, text_c = (" ".join(generate_words(30, seed)) for seed in range(3))
    rows = [
        *[(5, text_a), (6, text_a), (None, text_a), (None, text_b)] * 20,
        (5, text_c),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(5, text_a), (None, text_b), (5, text_c)]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_grouping(spark, data_dir):
    expected = (
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected_groups(read_document_texts(data_dir))
    )
    assert to_multiset(jobs.simhash_groups(spark, data_dir)) == to_multiset(expected)
