"""Tests for document sort, shuffle and storage costs during ingestion. All bodies are synthetic."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from courtlake import schemas
from courtlake.feed import documents
from courtlake.plans import ingest, seasons_to_load
from tests.rows import played_game_responses, frame, response, values
from tests.test_scaling import (
    ROWS,
    TABLE_BYTES,
    incompressible_text,
    make_wide_responses,
)
from tests.work import measured


def get_compression_codecs(df):
    footers = (pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_staged_and_bronze_documents_use_zstd_compression(spark, warehouse):
    responses = frame(spark, played_game_responses(1), schemas.RESPONSES_SCHEMA)
    plan = seasons_to_load.plan_landed_seasons(responses, warehouse.headers.read())
    with ingest.prepare(warehouse, responses, plan) as run:
        assert get_compression_codecs(run.games) == {"ZSTD"}
        run.write_bronze()
    assert get_compression_codecs(warehouse.read_bronze()) == {"ZSTD"}
    assert values(warehouse.read_bronze(), "raw_json") == values(responses, "body")


def test_documents_are_sorted_once_in_partitions_of_bounded_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(documents, "BYTES_PER_TASK", TABLE_BYTES // 40)
    monkeypatch.setattr(documents, "_MIN_BYTES_PER_TASK", 1)
    responses = frame(spark, make_wide_responses(), schemas.RESPONSES_SCHEMA)
    games = documents.pivot_documents_by_game(documents.repartition_by_game(responses))
    games.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert games.rdd.getNumPartitions() >= 40
    assert sorted(games.collect()) == sorted(
        documents.pivot_documents_by_game(responses).collect()
    )


def test_skewed_game_does_not_shuffle_all_responses_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(documents, "BYTES_PER_TASK", TABLE_BYTES // 10)
    retries = [
        response(1, "Header", incompressible_text(n), attempt=n) for n in range(ROWS)
    ]
    responses = frame(
        spark, [*retries, response(2, "Header", "{}")], schemas.RESPONSES_SCHEMA
    )
    with measured(spark) as metrics:
        games = documents.pivot_documents_by_game(
            documents.repartition_by_game(responses)
        )
        assert values(games, "game_code", "header_body") == [
            (1, incompressible_text(ROWS - 1)),
            (2, "{}"),
        ]
    assert metrics.shuffled < TABLE_BYTES / 4
