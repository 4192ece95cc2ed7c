import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtlake.definitions import build_definition_sql
from courtlake.llm import queries
from courtlake.llm.fm_index import FMIndex
from courtlake.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_text,
    words_of,
)


def removed_by_brute_force(texts, window):
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield words, removed


def assert_matches_brute_force(spark, texts, window=20, **options):
    results = collect_by_id(
        remove_repeated_passages(documents(spark, texts), window, **options)
    )
    assert len(results) == len(texts)
    for doc_id, (words, removed) in enumerate(removed_by_brute_force(texts, window)):
        row = results[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        assert words_of(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert removed or row.text == texts[doc_id]


@given(
    st.lists(st.integers(0, 5), max_size=150), st.lists(st.integers(1, 9), max_size=30)
)
def test_matching_statistics_match_brute_force(text, query):
    text, depth = [*text, 0], 6
    ends = np.arange(len(query) + 1)
    index = FMIndex(np.array(text), depth)
    stats = index.matching_statistics(
        np.array(query), ends, ends.clip(0, depth), 0 * ends
    )

    def count_occurrences(end, length):
        return sum(
            text[n : n + length] == query[end - length : end] for n in range(len(text))
        )

    for end, length, count in zip(ends, stats.lengths, stats.counts):
        assert count == count_occurrences(end, length) > 0
        assert length == min(end, depth) or not count_occurrences(end, length + 1)


def test_fm_index_is_smaller_than_input():
    symbols = np.random.default_rng(0).integers(0, 1000, 100_000, np.int32)
    assert FMIndex(symbols, 8).transform.nbytes < symbols.nbytes / 2


@pytest.mark.parametrize("crowd", [1, 3, 1000])
def test_matches_brute_force_on_shared_passages_and_edge_cases(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("courtlake.llm.substring_dedup.BYTES_PER_SHARD", 5000)
    passage = random_text("passage", 60)
    original = random_text("original", 400)
    with_passage = [
        f"{random_text(n, n)}\n{passage} {random_text(-n, 30)}" for n in range(1, 40)
    ]
    boundary_cases = [
        " ".join(original.split()[100 : 100 + size]) for size in (19, 20, 21)
    ]
    near_duplicates = [apply_random_edits(original, n, n) for n in range(12)]
    periodic = [
        " ".join((random_text(n / 2, n).split() * 30)[: 20 + n]) for n in range(1, 15)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *with_passage,
        *near_duplicates,
        *boundary_cases,
        *periodic,
        original.upper(),
    ]
    texts += EDGE_CASE_TEXTS
    assert_matches_brute_force(spark, texts, crowd=crowd)


@pytest.mark.parametrize("window", [1, 7])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [random_text(n, rng.randrange(80), vocabulary=3) for n in range(50)]
    assert_matches_brute_force(spark, texts, window, crowd=100)


def test_preserves_whitespace_and_schema_and_drops_duplicate_rows(spark):
    rows = [
        (1, "a b c", 99, "x"),
        (1, "a b c", 99, "x"),
        (2, " keep\n\na  b\tc this\n", 99, "y"),
        (3, "a b c", 99, "z"),
        (4, None, None, None),
        (None, "keep a b", 99, "w"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, n_chars bigint, n_words string"
    )
    deduplicated = drop_repeated_passages(docs, window=3)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(deduplicated.collect()) == [
        rows[0],
        (2, " keep\n\nthis\n", 12, "y"),
        rows[4],
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_match_sql_definition(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    result = queries.repeated_passages(spark, str(corpus_dir))
    assert_matches_sql(result, corpus_dir, build_definition_sql("repeated_passages"))
