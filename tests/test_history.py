"""Tests for box-score version history (SCD Type 2). Malformed bodies are synthetic."""

from courtlake import schemas
from courtlake.plans import history
from tests.rows import played_game_responses, frame, response, values


def test_versions_close_on_corrections_and_outages_but_not_unchanged_data(
    spark, warehouse
):
    responses = [
        played_game_responses(1, points=2, day=1)[1],
        played_game_responses(1, day=2)[0],
        *played_game_responses(1, points="2", day=3) * 2,
        *played_game_responses(1, points=9, day=4, status=429),
        played_game_responses(1, points=4, day=5)[1],
        response(1, "Header", None, day=6),
        *played_game_responses(1, points=9, day=7),
        *played_game_responses(1, points=2, day=7, attempt=2),
    ]
    history.publish_history(
        warehouse, frame(spark, responses, schemas.RESPONSES_SCHEMA)
    )
    day_exprs = [
        f"int(substr({column}, 7, 2))" for column in ("valid_from", "valid_to")
    ]
    assert values(
        history.history_table(warehouse).read(), "player_id", "points", *day_exprs
    ) == [
        ("P1", 2, 2, 5),
        ("P1", 2, 7, None),
        ("P1", 4, 5, 6),
        ("P2", 0, 2, 6),
        ("P2", 0, 7, None),
    ]
    for day, expected_points in {1: [], 2: [0, 2], 5: [0, 4], 6: [], 9: [0, 2]}.items():
        snapshot = history.read_as_of(warehouse, f"2026010{day}_120000")
        assert (snapshot.schema, values(snapshot, "points")) == (
            schemas.BOX_SCORES_SCHEMA,
            expected_points,
        )
