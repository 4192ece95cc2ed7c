import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlake.llm import queries
from courtlake.llm.corpus import read_table
from courtlake.llm.language_id import (
    drop_unknown_languages,
    identify_language,
    train_filters,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

LABELLED = [
    (
        "en",
        "the quick brown fox jumps over the lazy dog and then the children went home",
    ),
    (
        "de",
        "der schnelle braune fuchs springt über den faulen hund und die kinder gehen heim",
    ),
    ("ru", "быстрая рыжая лиса прыгает через ленивую собаку и дети идут домой"),
    ("ja", "素早い茶色の狐が怠け者の犬を飛び越えて子供たちは家に帰った"),
    ("xx", "12345"),
    ("en", None),
    (None, "zzzz qqqq"),
]


def trained(spark, rows):
    return train_filters(spark.createDataFrame(rows, "lang string, text string"))


@pytest.fixture(scope="module")
def filters(spark):
    return trained(spark, LABELLED)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    predicted = collect_by_id(queries.language_predictions(spark, corpus_dir))
    expected = collect_by_id(read_table(spark, corpus_dir, "documents"))
    held_out = [
        doc_id for doc_id in expected if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert [doc_id for doc_id in expected if predicted[doc_id].held_out] == held_out
    n_correct = sum(
        predicted[doc_id].lang_pred == expected[doc_id].lang for doc_id in held_out
    )
    assert n_correct >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predicted.values())


def test_handles_multiple_scripts_ignores_case_and_scores_full_text(spark, filters):
    mostly_german = "the dog " * 100 + "der faule hund " * 20_000
    texts = ["THE LAZY FOX!", "die kinder", "ДЕТИ идут", "犬は家に", mostly_german]
    results = collect_by_id(identify_language(documents(spark, texts), filters))
    assert [results[n].lang_pred for n in range(5)] == ["en", "de", "ru", "ja", "de"]
    assert filters.languages == ("de", "en", "ja", "ru")


def test_texts_without_letters_are_undetermined(spark, filters):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 = 46 😀"]
    results = collect_by_id(identify_language(documents(spark, texts), filters))
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (results[doc_id].lang_pred != "und") == has_letter
        assert has_letter or results[doc_id].score == 0


def test_scores_correct_for_false_positives_in_saturated_filters(spark, monkeypatch):
    monkeypatch.setattr("courtlake.llm.language_id.MAX_FILTER_BITS", 2**16)
    rng = random.Random(1)
    latin = "abcdefghijklmnopqrstuvwxyz"
    han = [chr(code_point) for code_point in range(0x4E00, 0x5E00)]
    known, unknown = ("".join(rng.choices(letters, k=4000)) for letters in (latin, han))
    saturated_filters = trained(spark, [("la", known)])
    assert saturated_filters.false_positive_rates[0] > 0.4
    results = collect_by_id(
        identify_language(documents(spark, [known, unknown]), saturated_filters)
    )
    assert results[0].score == pytest.approx(1) and results[1].score < 0.1


def test_supports_more_than_eight_languages(spark):
    texts = [
        "".join(chr(0x4E00 + 50 * n + offset) for offset in range(50))
        for n in range(20)
    ]
    language_filters = trained(
        spark, [(f"l{n:02}", text) for n, text in enumerate(texts)]
    )
    results = collect_by_id(
        identify_language(documents(spark, texts), language_filters)
    )
    assert [results[n].lang_pred for n in range(20)] == [f"l{n:02}" for n in range(20)]


def test_handles_ties_duplicate_rows_and_column_collisions(spark):
    identical_filters = trained(spark, [("b", "same words"), ("a", "same words")])
    rows = [(None, "same words", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string")
    assert (
        identify_language(docs, identical_filters).collect()
        == [(None, "same words", "a", 1.0)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark, filters):
    empty_filters = trained(spark, [])
    docs = documents(spark, ["some words"])
    assert identify_language(docs, empty_filters).first()[2:] == ("und", 0.0)
    assert drop_unknown_languages(docs, empty_filters).count() == 1
    assert identify_language(documents(spark, []), filters).collect() == []


def test_drops_unknown_languages_and_leaves_other_rows_unchanged(spark, filters):
    docs = documents(spark, ["the lazy dog", "zqzq xkxk", None]).withColumn(
        "score", F.lit("mine")
    )
    assert drop_unknown_languages(docs, filters).collect() == [
        (0, "the lazy dog", "mine")
    ]


@pytest.mark.parametrize(("skew", "clean"), [(1, 8000), (0, 2000)])
def test_keeps_high_resource_language_with_large_alphabet(spark, skew, clean):
    # Synthetic data: 500 random Han characters per document, plus one mislabelled noise document.
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(3, 4003) ** skew
    code_points = 0x4E00 + rng.choice(4000, (clean, 500), p=weights / weights.sum())
    rows = [
        ("zh", "".join(map(chr, text))) for text in code_points.tolist()
    ] + LABELLED[:1]
    noise_rows = [
        ("zh", "".join(map(chr, 0xAC00 + rng.choice(4000, 500)))),
        (None, "zqzq xkxk"),
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows + noise_rows)]
    docs = spark.createDataFrame(
        rows_with_ids, "doc_id bigint, lang string, text string"
    )
    language_filters = train_filters(docs)
    retained = collect_by_id(
        identify_language(
            drop_unknown_languages(docs, language_filters), language_filters
        ).drop("text")
    )
    assert sum(n in retained for n in range(len(rows))) == len(rows)
    assert all(
        row.lang_pred == row.lang and row.score > 0.75 for row in retained.values()
    )
    # Mislabelled noise is only detectable when the language has some frequent n-grams.
    assert len(retained) == len(rows) + (skew == 0)
