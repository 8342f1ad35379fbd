"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermark.llm.arrays import lengths_to_offsets
from ledgermark.llm.components import connected_components
from ledgermark.llm.jaccard_join import find_near_copies
from ledgermark.llm.prefix_tree import PrefixTree, to_bitsets
from ledgermark.sources.scratch import stage
from ledgermark.sources.tables import create_local_df
from tests.llm.corpus import (
    to_multiset,
    apply_random_edits,
    create_documents_df,
    generate_prose,
    min_id,
    words_of,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def is_similar(left, right, threshold):
    return bool(left and right) and len(left & right) >= threshold * (
        len(left) + len(right) - len(left & right)
    )


def brute_force_components(rows, width, similarity):
    """Return the expected rows and the minimum ID of each connected component, both as multisets."""
    texts = [words_of(text) for _, text in rows]
    threshold = Fraction(str(similarity))
    shingle_sets = [
        {
            tuple(text[i : i + width])
            for i in range(max(len(text) - width + 1, bool(text)))
        }
        for text in texts
    ]
    adjacency = [
        {
            j
            for j, other in enumerate(shingle_sets)
            if i != j and is_similar(shingles, other, threshold)
        }
        for i, shingles in enumerate(shingle_sets)
    ]
    components = [frozenset([i]) for i in range(len(rows))]
    for i, neighbors in enumerate(adjacency):
        merged = components[i].union(*(components[j] for j in neighbors))
        for member in merged:
            components[member] = merged
    min_ids = {
        component: min_id(rows[member][0] for member in component)
        for component in components
    }
    expected = Counter(
        (row[0], len(shingle_sets[i]), min_ids[components[i]], len(adjacency[i]))
        for i, row in enumerate(rows)
    )
    return expected, Counter(min_ids.values())


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 260), max_size=60), min_size=2, max_size=25),
    st.integers(50, 100),
)
def test_prefix_tree_search_matches_brute_force(differences, threshold_percent):
    sets = [set(range(200)) ^ difference for difference in differences]
    threshold = Fraction(threshold_percent, 100)
    sizes = np.array(list(map(len, sets)))
    half = len(sets) // 2
    bitsets = to_bitsets(
        np.concatenate(list(map(sorted, sets))), lengths_to_offsets(sizes)
    )

    matches = PrefixTree(bitsets[:half], sizes[:half]).search(
        bitsets[half:], sizes[half:], threshold
    )

    expected = [
        (i, j)
        for i, probe in enumerate(sets[half:])
        for j in range(half)
        if is_similar(probe, sets[j], threshold)
    ]
    assert sorted(zip(*matches, strict=True)) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(100, 140)
    ]

    components_df = connected_components(
        stage(create_local_df(spark, edges, "node long, parent long"))
    )

    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in [*range(101, 140), 500]
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


@pytest.mark.parametrize(
    ("width", "similarity", "sizes"),
    [(4, 0.85, {}), (5, 0.8, {"shard_bytes": 9000, "block_nodes": 3})],
)
def test_edge_cases_match_brute_force(docs, rows, width, similarity, sizes):
    expected, min_ids = brute_force_components(rows, width, similarity)

    actual = find_near_copies(docs, width, similarity, **sizes).collect()

    assert Counter(row[:4] for row in actual) == expected
    assert Counter(row.doc_id for row in actual if row.kept) == min_ids


def test_handles_dense_overlaps_threshold_ties_and_template_skew(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(3, 8))) for _ in range(300)
    ]
    texts += [f"q r s t u v own{i}" for i in range(150)] + [
        "w x y z own",
        "w x y z mine",
        "w x y z",
    ]
    rows = list(enumerate(texts))

    result_df = find_near_copies(
        create_documents_df(spark, rows), 1, 0.75, shard_bytes=4000, block_nodes=8
    )

    assert to_multiset(result_df, *COLUMNS) == brute_force_components(rows, 1, 0.75)[0]


def test_components_are_complete_when_skipping_already_connected_pairs(spark, rows):
    near_duplicates = [
        (1000 + i, apply_random_edits(generate_prose(i % 2, 120), 1 + i % 4, i))
        for i in range(300)
    ]
    expected, _ = brute_force_components(rows + near_duplicates, 5, 0.8)

    result_df = find_near_copies(
        create_documents_df(spark, rows + near_duplicates),
        count_links=False,
        block_nodes=12,
    )

    assert to_multiset(result_df, *COLUMNS[:3]) == Counter(
        row[:3] for row in expected.elements()
    )
    assert "n_links" not in result_df.columns


def test_empty_input(no_docs):
    assert find_near_copies(no_docs).collect() == []
