import random
import zlib
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlake.llm import lm_scoring, queries
from courtlake.llm.batches import BYTES_PER_BATCH, map_batches
from courtlake.llm.lm_scoring import _add_rare_tokens, score_documents
from courtlake.llm.log_bilinear import CONTEXT, SYMBOLS, LogBilinear
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    documents,
    random_text,
    words_of,
)


def assert_base_scores(results, texts):
    tokens_by_id = {
        doc_id: [*words_of(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for n, tokens in tokens_by_id.items()
        if not results[n].held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert results.keys() == texts.keys()
    for doc_id, tokens in tokens_by_id.items():
        row = results[doc_id]
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[t] + 0.5) / smoothed_total) for t in tokens)
        )
        assert isfinite(row.score) and row.score < 0


def test_probabilities_sum_to_one_before_and_after_training():
    rng = np.random.default_rng(0)
    unigram_weights = rng.random(SYMBOLS) * (np.arange(SYMBOLS) < 3000)
    model = LogBilinear(unigram_weights)
    context = np.tile(np.arange(CONTEXT), (SYMBOLS, 1))
    initial_probs = np.exp(model.log_probabilities(context, np.arange(SYMBOLS)))
    assert initial_probs == pytest.approx(
        unigram_weights / unigram_weights.sum(), abs=1e-8
    )
    train_contexts = rng.integers(0, 20, (200_000, CONTEXT))
    model.train(train_contexts, train_contexts[:, 0] * 100 + 7, rng)
    trained_probs = np.exp(model.log_probabilities(context, np.arange(SYMBOLS)))
    assert trained_probs.sum() == pytest.approx(1, abs=1e-4) and trained_probs[7] > 0.5


@pytest.mark.parametrize("frequency", [0, 0.002, 2])
def test_counts_are_exact_whether_broadcast_or_joined(spark, monkeypatch, frequency):
    monkeypatch.setattr("courtlake.llm.lm_scoring.MIN_BROADCAST_FREQUENCY", frequency)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(n, n, vocabulary=300).title() for n in range(50)),
    ]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("x"), "held_out": F.lit(1)}
    )
    results = collect_by_id(score_documents(docs, F.col("doc_id") % 5 == 0))
    assert_base_scores(results, dict(enumerate(texts)))


def test_word_order_is_learned_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("courtlake.llm.lm_scoring._MODELS_PER_TASK", 2)
    cycle = [f"w{n}" for n in range(30)] * 50
    texts = [" ".join(cycle), " ".join(random.Random(0).sample(cycle, len(cycle)))]
    texts += [" ".join(cycle[n:]) for n in range(200)]
    results = collect_by_id(
        score_documents(documents(spark, texts), F.col("doc_id") < 2)
    )
    assert results[0].base_score == pytest.approx(results[1].base_score)
    assert results[0].perplexity < 3 and results[1].perplexity > 30


def test_distinguishes_words_with_same_suffix_in_large_vocabulary(spark):
    # Synthetic data: 4,000 words are more frequent than the two that share a suffix.
    frequent_words = [f"w{n}" for n in range(4000)]
    texts = [
        "w1 walking w2 talking",
        "w1 talking w2 walking",
        *["w1 walking w2 talking"] * 40,
    ]
    texts += [
        " ".join(random.Random(n).sample(frequent_words, len(frequent_words)))
        for n in range(50)
    ]
    results = collect_by_id(
        score_documents(documents(spark, texts), F.col("doc_id") < 2)
    )
    assert results[0].base_score == pytest.approx(results[1].base_score)
    assert results[0].score > results[1].score + 0.1


def test_handles_empty_training_set_duplicate_rows_and_empty_input(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], SCHEMA)
    assert_base_scores(collect_by_id(score_documents(docs, F.lit(True))), {1: "a b"})
    assert score_documents(docs, F.lit(None)).first()[:5] == (1, False, 3, 3, 3)
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    results = collect_by_id(queries.language_model_scores(spark, str(corpus_dir)))
    docs = spark.read.parquet(str(corpus_dir / "documents.parquet")).select(
        "doc_id", "text"
    )
    assert_base_scores(results, dict(docs.collect()))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 5 == 1)
        for n, row in results.items()
    )
    held_out = [row for row in results.values() if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out)


@pytest.mark.parametrize("bias", [-200, 0, 200])
def test_probabilities_stay_normalised_with_extreme_logits(bias):
    model = LogBilinear(np.ones(SYMBOLS))
    context = np.tile(np.arange(CONTEXT), (SYMBOLS, 1))
    model.state[0, :, -1] += bias
    probs = np.exp(model.log_probabilities(context, np.arange(SYMBOLS)))
    assert probs == pytest.approx(1 / SYMBOLS, rel=1e-4)


def test_rare_token_counts_use_shuffled_hash_join(spark, capsys):
    scored = spark.sql(
        "SELECT 1L doc_id, 0L n_known, 0D of_counts, array(X'61', X'62') rare"
    )
    result = _add_rare_tokens(
        scored, spark.sql("VALUES (X'61', 2L), (X'63', 1L) AS t(token, n)")
    )
    result.explain()
    assert "ShuffledHashJoin [token" in capsys.readouterr().out
    assert tuple(result.first()) == pytest.approx((1, 1, log10(5)))


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 * BYTES_PER_BATCH:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_batches_with_size_check(df, *args):
        return map_batches(df.mapInArrow(check_batch_sizes, df.schema), *args)

    monkeypatch.setattr(lm_scoring, "map_batches", map_batches_with_size_check)
    # Synthetic data: 10 MB of text in a single partition.
    text_expr = "repeat(concat(repeat('a', 99), ' '), 500) AS text"
    docs = spark.range(200, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    scored = score_documents(docs, F.col("doc_id") > 0).collect()
    assert [(row.n_tokens, row.n_known) for row in scored] == [(501, 501)] * 200
