"""Edge-case tests for scalar expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtlake.functions import dates, ids, names, phases
from courtlake.functions import json_values as J
from courtlake.schemas import STRING, schema
from tests.rows import frame


@pytest.fixture
def assert_maps(spark):
    def check(expression, expected):
        df = frame(spark, [{"text": text} for text in expected], schema(text=STRING))
        column = F.expr(expression) if isinstance(expression, str) else expression
        assert dict(df.select("text", column).collect()) == expected

    return check


def test_game_ids_are_zero_padded_without_truncation(assert_maps):
    expected = {
        "1": "L2025_001",
        "12": "L2025_012",
        "999": "L2025_999",
        "14985": "L2025_14985",
    }
    assert_maps(ids.game_id(F.lit("L2025"), F.col("text").cast("bigint")), expected)


def test_extract_game_code_accepts_only_ascii_digits(assert_maps):
    invalid = ["L_007R", "L", "L_", "L_-1", "L_ 7", "L_7\n", "L_٣", "L_" + "9" * 19]
    expected = {"L_007": 7, "L_1000_P1": 1000, "L_" + "9" * 18: 10**18 - 1}
    assert_maps(ids.extract_game_code("text"), expected | dict.fromkeys(invalid))


def test_season_starts_in_september(assert_maps):
    expected = {
        "2025-08-31": 2024,
        "2025-09-01": 2025,
        "2025-12-31": 2025,
        "2026-01-01": 2025,
    }
    assert_maps(dates.season_year_at(F.col("text").cast("date")), expected)


def test_feed_dates_are_reordered_without_validation(assert_maps):
    expected = {"5/1/2025": "2025-1-5", "31/02/2025": "2025-02-31", "//": "--"}
    assert_maps(dates.reorder_date_year_first("text"), expected)


def test_try_parse_date_returns_null_for_invalid_dates(assert_maps):
    invalid = [
        "2025-2-29",
        "25-1-5",
        "1899-1-5",
        " 2025-1-5",
        "2025-1-5\n",
        "2025-1",
        "",
    ]
    expected = {"2024-2-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_maps(dates.try_parse_date(F.col("text")), expected)


def test_seconds_played_requires_minutes_and_seconds_format(assert_maps):
    invalid = ["dnp", "17", "", "5:7", "5:60", "1000:00", " 5:07", None]
    expected = {"5:07": 307, "00:00": 0} | dict.fromkeys(invalid)
    assert_maps(dates.seconds_played(F.col("text")), expected)


def test_run_stamps_ignore_daylight_saving(assert_maps):
    expected = {"2026-03-29 02:30:05.999": "20260329_023005"}
    assert_maps(dates.run_stamp(F.col("text").cast("timestamp_ntz")), expected)


def test_phases_map_to_code_label_and_bucket(assert_maps):
    label = phases.phase_label("text")
    expected = {
        "REGULAR SEASON": ("REGULARSEASON", "RegularSeason", "regular_season"),
        "Regular season group b": ("REGULARSEASON", "RegularSeason", "regular_season"),
        "last 32": ("LAST32", "Last32", "top32"),
        "Last 16": ("LAST16", "Last16", "top16"),
        "TOP 16": ("TOP16", "Top16", "top16"),
        "Eight Finals": ("EIGHTFINALS", "EightFinals", "top16"),
        "PLAY-IN SHOWDOWN": ("PLAY-INSHOWDOWN", "Play-inShowdown", "playoff"),
        "playoffs ": ("PLAYOFFS", "Playoffs", "playoff"),
        "FINAL FOUR": ("FINALFOUR", "FinalFour", "final_four"),
        "FINALFOUR": ("FINALFOUR", "Finalfour", "unknown"),
        "FINAL  FOUR": ("FINAL", "Final", "unknown"),
        "Quarter Finals": ("QUARTERFINALS", "QuarterFinals", "quarter_finals"),
        "semifinals": ("SEMIFINALS", "Semifinals", "semi_finals"),
        " Finals": ("FINALS", "Finals", "finals"),
        "épreuve ÉLITE": ("ÉPREUVEÉLITE", "ÉpreuveÉlite", "unknown"),
        "": ("", "", "unknown"),
    }
    assert_maps(
        F.struct(phases.phase_code("text"), label, phases.phase_bucket(label)), expected
    )


def test_name_variants_normalize_to_same_key(assert_maps):
    spellings = ["Müłer, Jan", "MULER,  JAN ", "Jan Müler"]
    assert_maps(
        names.name_key("text"), dict.fromkeys(spellings, "JAN MULER") | {" ": None}
    )


def test_is_json_accepts_only_complete_standard_json(spark, assert_maps):
    J.allow_duplicate_keys(spark)
    valid = ["{}", " []\n", "null", "0", '"\\u00e9"', '{"a": 1, "a": 2}']
    # These inputs are intentionally malformed.
    invalid = [None, "", " ", '{"a": 1', "{} {}", "{}x", "1,2", "1]"]
    invalid += ["{'a': 1}", "[1,]", "NaN", "01"]
    assert_maps(
        J.is_json("text"), dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


@pytest.mark.parametrize("neighbour", ["1", '"x"'])
def test_whole_numbers_parses_each_value_independently(assert_maps, neighbour):
    expected = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        '"12"': 12,
        '"-3"': -3,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "12.5",
        '"12.5"',
        '""',
        '"n/a"',
        "true",
        "null",
        "[1]",
        "{}",
        str(2**63),
        "1e30",
    ]
    array_expr = J.whole_numbers(["parse_json(text)", f"parse_json('{neighbour}')"])
    assert_maps(f"{array_expr}[0]", expected | dict.fromkeys(invalid))


def test_round_numbers_may_be_padded(assert_maps):
    invalid = ['"x"', '""', "5.5", "null", "true", str(2**31)]
    expected = {"5": 5, "5.0": 5, '"05"': 5, '" 7 "': 7} | dict.fromkeys(invalid)
    assert_maps(J.padded_int("parse_json(text)"), expected)


def test_flag_accepts_numbers_numeric_strings_and_booleans(assert_maps):
    invalid = ['"x"', '""', '"true"', '"NaN"', '"1d"', "null", "[1]"]
    expected = {
        "1": 1.0,
        '"1"': 1.0,
        "0.0": 0.0,
        "true": 1.0,
        "false": 0.0,
        '" 0.5"': 0.5,
    }
    assert_maps(J.flag("parse_json(text)"), expected | dict.fromkeys(invalid))
