"""Tests for reparsing and reloading the same games. All response bodies are synthetic."""

import json

import pytest

from courtlake import schemas
from courtlake.feed import games
from courtlake.functions import json_values as J
from tests.rows import ABSENT, boxscore_doc, entry, frame, line, values
from tests.test_documents import parse_with_headers
from tests.test_scaling import ROWS, TABLE_BYTES, make_wide_box_scores
from tests.work import measured

EDGE_CASE_VALUES = r"""
    null true 7 -0 1.50 1e2 1e400 -0.0 007 NaN 9223372036854775808 [] [1] {"b":1,"a":2} 'x' ""
    "7" "007" "-0" "1.50" "1,2" "null" "DNP" "true" "\"" "\u00e9" "\ud800" "\q" """.split()


def generate_edge_case_bodies():
    valid_body = json.dumps(boxscore_doc([entry()]))
    keys = "Player_ID", "Dorsal", "Minutes", "IsStarter", "Points", "Other"
    templates = [boxscore_doc([entry(), entry(**{key: "?"})]) for key in keys]
    templates += [boxscore_doc(["?"]), boxscore_doc("?"), boxscore_doc(Stats="?")]
    templates += [boxscore_doc({"Team": "?", "PlayersStats": [entry()]})]
    templates += [boxscore_doc([entry()], ByQuarter=[{"Team": "?"}, {"Team": "Elks"}])]
    for template in templates:
        yield from (
            json.dumps(template).replace('"?"', value) for value in EDGE_CASE_VALUES
        )
    yield from (
        valid_body + suffix
        for suffix in (" ", "x", "]}", ",{}", '],"x":[1', valid_body)
    )
    yield valid_body.replace('"Points": 0', '"Points": 1, "Points": null')
    yield valid_body.replace('"Points"', '"points"')
    yield boxscore_doc([entry(Points=None), entry(Steals=ABSENT)])


@pytest.mark.parametrize("with_values", [True, False])
def test_typed_parsing_preserves_values_and_validation_results(
    spark, monkeypatch, with_values
):
    def parse_edge_cases():
        parsed_df = parse_with_headers(
            spark, "Boxscore", [*generate_edge_case_bodies()], with_values=with_values
        )
        return {game.game_code: game for game in parsed_df.collect()}

    typed_results = parse_edge_cases()
    monkeypatch.setattr(games, "_typed_boxscore", lambda _: "NULL")
    assert typed_results == parse_edge_cases()


def test_well_typed_entries_skip_variant_fallback(spark, monkeypatch):
    monkeypatch.setattr(J, "flag", lambda _: "double(raise_error('read as a VARIANT'))")
    bodies = [boxscore_doc([entry(Points=points)]) for points in (4, None)]
    parsed_df = parse_with_headers(spark, "Boxscore", bodies)
    assert values(parsed_df, "entries[0].figures[0]") == [4, None]


def test_batch_integer_conversion_matches_scalar_conversion(spark):
    raw_df = spark.createDataFrame(
        [(value,) for value in EDGE_CASE_VALUES], "text string"
    )
    parsed_df = raw_df.selectExpr(
        "try_parse_json(text) AS a", """parse_json('"12"') AS b"""
    )
    for batch_json, scalar in values(
        parsed_df, f"to_json({J.whole_numbers('ab')})", J.whole_number("a")
    ):
        assert json.loads(batch_json) == [scalar, 12]


def test_reload_shuffles_only_changed_games(spark, warehouse, monkeypatch):
    # The game hashes fit under the broadcast threshold, but not with their keys included.
    monkeypatch.setattr("courtlake.operators.lookup.MAX_BROADCAST_BYTES", 20 * ROWS)
    table = warehouse.box_scores
    reload_rows = make_wide_box_scores() + make_wide_box_scores([7, ROWS], points=3)
    table.append_distinct(
        frame(spark, make_wide_box_scores(), schemas.BOX_SCORES_SCHEMA),
        free_of_repeats=True,
    )
    with measured(spark) as metrics:
        table.append_distinct(
            frame(spark, reload_rows, schemas.BOX_SCORES_SCHEMA), free_of_repeats=True
        )
    assert values(table.read(), "count(*)", "sum(points)") == [(ROWS + 2, 6)]
    assert metrics.shuffled < TABLE_BYTES / 4


def test_append_distinct_scans_existing_rows_once(spark, warehouse):
    def make_df(start, end, points):
        key_exprs = "'L2025' AS season_code", "concat('L2025_', id % 100) AS game_id"
        return spark.range(start, end, numPartitions=1).selectExpr(
            *key_exprs, "id", f"{points}L AS n"
        )

    row_count = 40_000
    table = warehouse.table("lines", make_df(0, row_count, 0).schema)
    table.append_distinct(make_df(0, row_count, 0), free_of_repeats=True)
    with measured(spark) as metrics:
        table.append_distinct(
            make_df(0, 5, 0).union(make_df(3, 4, 7)), free_of_repeats=True
        )
    assert values(table.read(), "count(*)", "sum(n)") == [(row_count + 1, 7)]
    assert metrics.rows_read // row_count == 1


@pytest.mark.parametrize("is_large", [False, True])
def test_append_distinct_handles_nulls_and_empty_strings(
    spark, warehouse, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr("courtlake.sources.table.MAX_ROWS_TO_JOIN_DIRECTLY", 0)
        monkeypatch.setattr("courtlake.operators.lookup.MAX_BROADCAST_BYTES", 0)
    existing_rows = [
        line(1, "P1", points=None, assists=5),
        line(2, "P1", player=None),
        line(3, "P1"),
        {},
    ]
    new_rows = [
        line(1, "P1", points=5, assists=None),
        line(2, "P1", player=""),
        line(4, "P1"),
    ]
    batch_df = frame(
        spark, existing_rows + new_rows + new_rows, schemas.BOX_SCORES_SCHEMA
    )
    table = warehouse.box_scores
    columns = schemas.BOX_SCORES_SCHEMA.names
    table.append_distinct(frame(spark, existing_rows, schemas.BOX_SCORES_SCHEMA))
    table.append_distinct(
        frame(spark, existing_rows + new_rows[-1:], schemas.BOX_SCORES_SCHEMA)
    )
    assert table.read().count() == len(existing_rows) + 1
    table.append_distinct(batch_df)
    table.append_distinct(batch_df.withColumn("points", batch_df.points.cast("int")))
    table.append_distinct(batch_df.limit(0))
    expected_df = frame(spark, existing_rows + new_rows, schemas.BOX_SCORES_SCHEMA)
    assert values(table.read(), *columns) == values(expected_df, *columns)
