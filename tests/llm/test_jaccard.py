"""Tests that the Jaccard join finds the same pairs and components as a brute-force comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import queries
from lakeferry.llm.components import connected_components
from lakeferry.llm.jaccard import metric
from lakeferry.llm.jaccard.join import JaccardJoin
from lakeferry.llm.jaccard.regions import RegionJoin
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    write_documents_table,
    numbered,
    edge_case_docs,
    generate_text,
    read_documents,
)
from tests.support import bag, make_dataframe, collect_tuples


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def smallest_reachable(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_similar_pairs(sets, min_similarity):
    return {
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(sets, 2)
        if left_set
        and len(left_set & right_set) >= min_similarity * len(left_set | right_set)
    }


def brute_force_components(sets, min_similarity):
    edges = (
        (src, dst) for src, dst, _ in brute_force_similar_pairs(sets, min_similarity)
    )
    return smallest_reachable([node for node, _ in sets], edges)


def expected_components(docs, shingle_size, min_similarity):
    sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in docs]
    roots = brute_force_components(
        [entry for entry in sets if entry[0] is not None], min_similarity
    )
    return [
        (doc_id, len(shingle_set), roots.get(doc_id)) for doc_id, shingle_set in sets
    ]


def generate_near_duplicate_sets(seed, n_sets, n_base_sets):
    """Generate sets by slightly mutating earlier ones, covering the full range of distances."""
    rng = random.Random(seed)
    sets = [set(rng.sample(range(400), 30)) for _ in range(n_base_sets)]
    while len(sets) < n_sets:
        parent = sorted(sets[max(0, len(sets) - n_base_sets * rng.randint(1, 2))])
        subset = rng.sample(parent, max(1, len(parent) - rng.randint(0, 4)))
        sets.append({*subset, *rng.sample(range(400), rng.randint(0, 4))})
    return sets


def test_query_matches_brute_force_on_sample_and_edge_cases(
    spark, sample_folder, tmp_path
):
    docs = read_documents(sample_folder) + edge_case_docs()
    result = queries.jaccard_components(
        spark, write_documents_table(spark, docs, tmp_path)
    )
    assert bag(result) == bag(expected_components(docs, 3, Fraction(9, 10)))


def test_components_are_transitive_and_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(40)]
    chain = [" ".join(words[start : start + 9]) for start in range(20)]
    docs = numbered([*reversed(chain), " ".join(words[21:30]), "a b c d", "d c b a e"])
    result = JaccardJoin(1, 0.8).components(create_documents_df(spark, docs))
    assert [root for *_, root in sorted(collect_tuples(result))] == [0] * 20 + [
        20,
        21,
        21,
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.sampled_from(["1/2", "4/5", "9/10", "1"]),
)
def test_cluster_sets_matches_brute_force(seed, n_base_sets, min_similarity):
    sets = generate_near_duplicate_sets(seed, 120, n_base_sets)
    threshold = metric.Threshold(Fraction(min_similarity))
    roots = metric.cluster_sets(
        [np.array(sorted(shingle_set)) for shingle_set in sets], threshold
    )
    expected = brute_force_components(list(enumerate(sets)), threshold.similarity)
    assert dict(enumerate(roots.tolist())) == expected


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.sampled_from(["1/2", "4/5", "9/10", "1"]),
)
def test_iter_links_matches_brute_force(seed, n_base_sets, min_similarity):
    sets = generate_near_duplicate_sets(seed, 120, n_base_sets)
    threshold = metric.Threshold(Fraction(min_similarity))
    edge_batches = metric.iter_links(
        [np.array(sorted(shingle_set)) for shingle_set in sets], threshold
    )
    actual = {edge for batch in edge_batches for edge in zip(*batch)}
    assert actual == brute_force_similar_pairs(
        list(enumerate(sets)), threshold.similarity
    )


def test_pairs_of_deduplicated_docs_are_emitted_once_across_tiles(spark):
    text = generate_text(3, 150)
    unique_docs = numbered(
        [text, *(replace_words(text, seed, 1 + seed % 4) for seed in range(40))]
    )
    docs_df = create_documents_df(
        spark,
        [*unique_docs, (100, text), (100, text), (101, text + " "), *edge_case_docs()],
    )
    result = JaccardJoin(task_weight=20_000).pairs(docs_df)
    sets = [(doc_id, shingles(text, 5)) for doc_id, text in unique_docs]
    expected = brute_force_similar_pairs(sets, Fraction(4, 5))
    assert len(expected) > len(unique_docs) and bag(result.links) == bag(list(expected))
    # Two of the edge-case texts differ only in letter case.
    assert sorted(collect_tuples(result.copies)) == [(100, 0), (101, 0), (1_004, 1_003)]


def test_distant_sets_are_not_replicated_into_window_regions():
    sets = [np.arange(10) + 100 * n for n in range(20)]
    split = metric.split_by_pivots(sets[:3], sets, metric.Threshold(Fraction(9, 10)))
    assert split.regions.sum(axis=0).tolist() == [1] * 20


def test_oversized_regions_are_split_or_tiled(spark):
    rng = random.Random(5)
    near_duplicates = [
        {
            *rng.sample(range(1_000, 1_040), 40 - n % 8),
            *range(2_000 + n, 2_500, 100)[: n % 5],
        }
        for n in range(90)
    ]
    sets = list(enumerate(generate_near_duplicate_sets(1, 150, 5) + near_duplicates))
    rows = [(int(node >= 150), node, sorted(shingle_set)) for node, shingle_set in sets]
    members_df = make_dataframe(
        spark, rows, "region long, doc_id long, shingles array<long>"
    )
    edges_df = RegionJoin(metric.Threshold(Fraction(4, 5)), task_weight=20_000).links(
        members_df
    )
    actual = smallest_reachable(range(len(sets)), collect_tuples(edges_df))
    assert actual == brute_force_components(sets, Fraction(4, 5))


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 130)), (7, 7)]
    roots = dict(
        collect_tuples(
            connected_components(make_dataframe(spark, edges, "a long, b long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    expected_docs = [
        (1, text),
        (4, generate_text(2, 50)),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs_df = create_documents_df(
        spark, [*expected_docs, (1, text), (2, replace_words(text, 0, 2)), (3, text)]
    )
    deduplicated_df = JaccardJoin().drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df) == bag(create_documents_df(spark, expected_docs))


def test_empty_input_has_no_components_or_pairs(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).isEmpty()
    assert JaccardJoin().pairs(create_documents_df(spark, [])).links.isEmpty()


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        JaccardJoin(similarity=0)
