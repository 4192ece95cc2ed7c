import random

import pytest

from courtlake.llm import queries
from courtlake.llm.license_templates import NOTICES, Template
from courtlake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    ALPHANUMERIC,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_text,
    words_of,
)

BASE_LICENSES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def test_base_license_mentions_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license.",
        "apache",
        "general",
        "public",
        "é",
        "_",
        "\n",
    ]
    texts = [" ".join(rng.choices(fragments, k=n)) for n in range(0, 400, 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit-license mit_license",
        "submit license",
        "MIT License",
    ]
    texts += [
        random_text(0, 50_000) + " GNU General\nPublic License",
        "mit license " * 500,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_id(queries.license_mentions(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words = words_of(text, ALPHANUMERIC, lower=True)
        mentions = {
            start: label
            for label, phrase in BASE_LICENSES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(mentions.values())))
        offset_bounds = min(mentions, default=None), max(mentions, default=None)
        assert results[doc_id][1:] == (
            len(words),
            len(mentions),
            *offset_bounds,
            labels,
            labels,
            bool(mentions),
        )


def test_matches_edited_notices_across_adjacent_diagonals(spark):
    edited_notices = [
        (notice, apply_random_edits(notice.text, seed, 4))
        for notice in NOTICES
        for seed in range(10)
    ]
    texts = [
        f"{random_text(1, 100)} {text} {random_text(2, 100)}"
        for _, text in edited_notices
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts), NOTICES))
    for doc_id, (notice, text) in enumerate(edited_notices):
        (match,) = results[doc_id].licenses
        assert match.label == notice.label and 0.8 <= match.similarity <= 1
        assert 100 <= match.start < match.end <= 100 + len(words_of(text, ALPHANUMERIC))


def test_spans_are_verified_word_by_word(spark):
    words = random_text("template", 40).split()
    texts = [
        " ".join([*words[:20], "x", "y", *words[20:]]),
        " ".join(words * 2),
        " ".join(words[:31]),
        " ".join(
            word
            for n in range(0, 40, 8)
            for word in words[n + 4 : n + 8] + words[n : n + 4]
        ),
    ]
    results = collect_by_id(
        scan_licenses(documents(spark, texts), [Template("own", " ".join(words), 80)])
    )
    assert [[match[2:] for match in results[n].licenses] for n in range(4)] == [
        [(0, 42, 40 / 42)],
        [(0, 40, 1.0), (40, 80, 1.0)],
        [],
        [],
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(1, "CC BY-NC 4.0", "x", "y")] * 2 + [(None, "MIT License", "x", "y")]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, licenses string, spans string"
    )
    (row,) = scan_licenses(docs).collect()
    assert (row.spans, row.n_words) == ("y", 5)
    assert [match.label for match in row.licenses] == ["cc-by-nc"]
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "templates", [[], [Template("a", "...")], [Template("a", "b c", 20)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, ["text"]), templates)
