import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtlake.definitions import build_definition_sql
from courtlake.llm import queries
from courtlake.llm.decontamination import drop_contaminated, find_contamination
from courtlake.llm.wu_manber import WuManber
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    ALPHANUMERIC,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_text,
    words_of,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@given(
    st.integers(1, 6), st.integers(1, 30), st.integers(0, 700), st.integers(0, 2**32)
)
def test_wu_manber_finds_every_occurrence(
    pattern_length, num_patterns, text_length, seed
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(1, 4, (num_patterns, pattern_length)), axis=0)
    text = rng.integers(0, 4, text_length)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    ngrams = (
        tuple(text[start : start + pattern_length]) for start in range(text_length)
    )
    expected = [
        (i, pattern_ids[ngram])
        for i, ngram in enumerate(ngrams)
        if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


def test_shift_table_skips_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1, 5000, (1000, 10)))
    assert matcher.shifts.mean() > 8.5
    assert len(matcher.possible_ends(rng.integers(1, 5000, 100_000))) < 200


@pytest.mark.parametrize("bytes_per_block", [400, 2**20])
def test_find_contamination_matches_brute_force(spark, bytes_per_block):
    question = random_text("question", 40)
    prompt = random_text("prompt", 12)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, f"{prompt} w1"),
        (3, f"{prompt} w2"),
    ]
    items += [
        (4, "École, two words!"),
        (5, "again"),
        (6, "?!"),
        (7, None),
        (None, "no id"),
    ]
    texts = [
        f"{random_text(n, 20)} {apply_random_edits(question, n, n).upper()}"
        for n in range(15)
    ]
    texts += [" ".join(question.split()[5 : 5 + size]) for size in (9, 10)]
    texts += [
        *EDGE_CASE_TEXTS,
        prompt.replace(" ", "-"),
        "École TWO_words",
        "école two words",
    ]
    texts += ["No ID", "no"]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark, 10, bytes_per_block)
    )
    for doc_id, text in enumerate(texts):
        words, hits, item_ids = words_of(text, ALPHANUMERIC, lower=True), set(), set()
        for item_id, item in (
            (n, words_of(item_text, ALPHANUMERIC, lower=True)) for n, item_text in items
        ):
            width = min(len(item), 10)
            ngrams = [
                item[n : n + width] for n in range(len(item) - width + 1) if width
            ]
            for start in (
                n for n in range(len(words)) if words[n : n + width] in ngrams
            ):
                hits.update(range(start, start + width))
                item_ids.add(str(item_id or ""))
        row = actual[doc_id]
        assert [pos for span in row.spans for pos in range(*span)] == sorted(hits)
        assert (row.n_words, row.item_ids, row.n_hit) == (
            len(words),
            sorted(item_ids),
            len(hits),
        )
        assert row.contaminated == bool(hits)


def test_drop_contaminated_preserves_clean_documents(spark):
    rows = [(1, "clean", "x"), (1, "clean", "x"), (2, "a leak", "y"), (3, None, None)]
    rows += [(None, "", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, contaminated string")
    benchmark = spark.createDataFrame([(1, "leak")], ITEMS_SCHEMA)
    assert sorted(drop_contaminated(docs, benchmark).collect()) == [rows[0], rows[3]]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_benchmark_overlap_matches_sql_definition(spark, data_dir):
    snapshot_dir = data_dir / "sf0.01"
    result = queries.benchmark_overlap(spark, str(snapshot_dir))
    assert_matches_sql(result, snapshot_dir, build_definition_sql("benchmark_overlap"))
