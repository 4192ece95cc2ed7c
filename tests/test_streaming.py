"""Tests for streams with late, duplicate and replayed input. Malformed bodies are synthetic."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from courtlake import schemas
from courtlake.plans import silver
from courtlake.sources.files import stream_files
from courtlake.streaming import monitors
from tests.rows import played_game_responses, line, response, values, write_file
from tests.work import measured


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes one file to the landing directory and runs a job on it.

    With `crash`, the first attempt fails after writing the batch but before committing it.
    """
    file_counter = count()

    def run_job(job_factory, rows, crash=False):
        schema = (
            schemas.RESPONSES_SCHEMA if "api" in rows[0] else schemas.BOX_SCORES_SCHEMA
        )
        write_file(tmp_path / "landed" / f"{next(file_counter)}.parquet", rows, schema)
        job = job_factory(
            warehouse, stream_files(spark, str(tmp_path / "landed"), schema)
        )

        def write_then_fail(batch_df):
            job.write_batch(batch_df)
            raise ConnectionError("stopped before the commit")

        if crash:
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                replace(job, write_batch=write_then_fail).catch_up(
                    str(tmp_path / "progress")
                )
        job.catch_up(str(tmp_path / "progress"))

    return run_job


def test_fetch_health_includes_arbitrarily_late_responses(warehouse, deliver):
    throttled = response(1, "Header", "", status=429)
    deliver(
        monitors.fetch_health,
        [throttled, response(1, "Header", None, status=503, day=30)],
    )
    deliver(monitors.fetch_health, [throttled, response(2, "Header", "")], crash=True)
    assert sorted(monitors.fetch_health_table(warehouse).read().collect()) == [
        ("20260101_12", "Header", 2, 1, 0, 1),
        ("20260130_12", "Header", 1, 0, 1, 0),
    ]


def test_game_ready_time_is_earliest_time_all_documents_were_available(
    warehouse, deliver
):
    def read_readiness():
        games_df = monitors.game_readiness_table(warehouse).read()
        return values(games_df, "header_time", "ready_time", "missing_documents")

    deliver(
        monitors.game_readiness,
        [played_game_responses(1, day=5)[0], response(1, "Boxscore", [])],
    )
    assert read_readiness() == [("20260105_120000", None, 2)]
    late_responses = [
        *played_game_responses(1, day=3),
        played_game_responses(1, day=2)[0],
        response(1, "Header", "", day=9),
    ]
    deliver(monitors.game_readiness, late_responses, crash=True)
    assert read_readiness() == [("20260102_120000", "20260103_120000", 0)]
