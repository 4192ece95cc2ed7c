import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtlake.definitions import build_definition_sql
from courtlake.llm import queries
from courtlake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from courtlake.llm.pigeonhole import REDUCED, Partitioning
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    words_of,
)


def shingle_sets(texts, width):
    return [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (words_of(text, lower=True) for text in texts)
    ]


def links_by_brute_force(sets, threshold_pct):
    for a, b in combinations(range(len(sets)), 2):
        intersection = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if intersection and 100 * intersection >= threshold_pct * union:
            yield a, b, intersection / union


def components_by_brute_force(texts):
    sets, labels = shingle_sets(texts, 5), list(range(len(texts)))
    for a, b, _ in links_by_brute_force(sets, 80):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(n, len(sets[n]), labels[n]) for n in range(len(texts))]


def compute_sorted_signatures(partitioning, elements):
    batches = list(partitioning.entries(np.sort(elements), np.array([len(elements)])))
    signature, slot, _ = map(np.concatenate, zip(*batches))
    return signature[np.argsort(slot)], np.sort(slot)


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 300), st.sampled_from([30, 50, 80, 100]), st.integers(0, 2**32))
def test_finds_similar_set_even_when_its_signatures_cost_most(
    n_shared, threshold_pct, seed
):
    rng = np.random.default_rng(seed)
    partitioning = Partitioning(threshold_pct)
    elements = rng.integers(0, 2**64, 100 * n_shared // threshold_pct, np.uint64)
    n_exclusive = rng.integers((len(elements) - n_shared) // 2 + 1)
    signature, slot = compute_sorted_signatures(
        partitioning, elements[: n_exclusive + n_shared]
    )
    other_signature, other_slot = compute_sorted_signatures(
        partitioning, elements[n_exclusive:]
    )
    other_counts = Counter(zip(other_signature, other_slot & REDUCED > 0))
    whole_counts, reduced_counts = (
        np.array([other_counts[s, is_reduced] for s in signature])
        for is_reduced in (False, True)
    )
    probe_whole, probe_reduced = partitioning.allocate(
        0 * slot,
        np.full_like(slot, n_exclusive + n_shared),
        slot,
        whole_counts + (slot & REDUCED == 0),
        reduced_counts,
    )
    assert whole_counts[probe_whole].any() or reduced_counts[probe_reduced].any()


def test_allocation_replaces_frequent_segments_with_deletion_neighbourhoods():
    partitioning = Partitioning(80)
    _, slot = compute_sorted_signatures(
        partitioning, np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
    )
    is_whole = slot & REDUCED == 0
    whole_counts = np.where(is_whole, 2, 1)
    frequent_indices = np.flatnonzero(is_whole)[-18:]
    whole_counts[frequent_indices] = 10**9
    probe_whole, _ = partitioning.allocate(
        0 * slot, np.full_like(slot, 256), slot, whole_counts, 0 * slot
    )
    assert not probe_whole[frequent_indices].any() and probe_whole[~is_whole].any()


@pytest.mark.parametrize("shingles_per_block", [1000, 2**18])
def test_components_match_brute_force_on_clusters_chains_and_edge_cases(
    spark, shingles_per_block
):
    original = random_text("original", 150)
    passage = random_text("passage", 70)
    chain_source = random_text("drift", 600)
    texts = [apply_random_edits(original, n, n % 7) for n in range(120)]
    texts += [f"{passage} {random_text(n, n % 25)}" for n in range(60)]
    texts += [" ".join(chain_source.split()[n : n + 104]) for n in range(0, 400, 11)]
    texts += [
        original.upper(),
        "a b c",
        "A  b\nc",
        "a b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    components = near_duplicate_components(
        documents(spark, texts), 5, 80, shingles_per_block
    )
    assert sorted(components.collect()) == components_by_brute_force(texts)


def test_finds_all_pairs_with_custom_shingle_width_and_threshold(spark):
    texts = [random_text(n, 1 + n % 12, vocabulary=25) for n in range(200)]
    pairs, members = find_similar_pairs(
        documents(spark, texts), 1, 55, shingles_per_block=100
    )
    canonical_ids = [texts.index(text) for text in texts]
    assert sorted(members.select("doc_id", "text_id").collect()) == list(
        enumerate(canonical_ids)
    )
    all_pairs = links_by_brute_force(shingle_sets(texts, 1), 55)
    assert sorted(pairs.collect()) == [
        pair for pair in all_pairs if set(pair[:2]) <= set(canonical_ids)
    ]


def test_threshold_is_inclusive_and_retained_rows_are_unchanged(spark):
    def make_prefix(seed, n_words):
        return " ".join(random_text(seed, 104).split()[:n_words])

    rows = [
        (1, make_prefix(1, 104), "a"),
        (2, make_prefix(1, 84), "b"),
        (3, make_prefix(2, 104), "c"),
    ]
    rows += [(4, make_prefix(2, 83), "d"), (5, None, None), (6, None, None)]
    invalid_id_rows = [rows[0], (None, make_prefix(2, 90), "e")]
    docs = spark.createDataFrame(
        rows + invalid_id_rows, "doc_id int, text string, component_id string"
    )
    assert sorted(drop_near_duplicates(docs).collect()) == [rows[0], *rows[2:]]


def test_handles_empty_input(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_near_duplicates_match_sql_definition(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    result = queries.near_duplicates(spark, str(corpus_dir))
    assert_matches_sql(result, corpus_dir, build_definition_sql("near_duplicates"))
