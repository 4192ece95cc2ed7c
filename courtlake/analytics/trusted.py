"""Deduplicated, conflict-free silver rows for use in reports.

Silver stores both the original and the corrected version of a row, with no way to tell which is
newer. Reports deduplicate identical rows and exclude keys with conflicting rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.lookup import Lookup, find_hot_keys
from courtlake.operators.versions import distinct_rows, get_consistent_records

TEAM_SEASON_KEY = ("season_code", "team_id")


def get_valid_player_rows(box_scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ids and `columns` from the conflict-free rows of players who have an id and played."""
    played_expr = "is_playing = 1 AND player_id != '' AS played"
    select_exprs = ["player_id", "season_code", *columns, played_expr]
    return (
        get_consistent_records(box_scores, "game_player_id", select_exprs)
        .filter("played")
        .drop("played")
    )


def get_decided_games(headers: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return teams, scores and `columns` for conflict-free games with two teams and a winner."""
    select_exprs = [
        "season_code",
        "team_id_a",
        "team_id_b",
        "score_a",
        "score_b",
        *columns,
    ]
    games = get_consistent_records(headers, "game_id", select_exprs)
    return games.filter("team_id_a != team_id_b AND score_a != score_b")


def aggregate_team_points(box_scores: DataFrame) -> DataFrame:
    """Count distinct player rows and sum their points per game and team, across all versions."""
    return (
        distinct_rows(box_scores, ["game_id", "team_id", "points"])
        .groupBy("game_id", "team_id")
        .agg(F.expr("count(*) AS player_rows"), F.expr("sum(points) AS player_points"))
    )


def explode_by_team(games: DataFrame, **columns: str) -> DataFrame:
    """Explode each game into two rows, one per team. Side `a` is the home team.

    Adds `side`, `team_id` and `columns`. Each value in `columns` is a SQL template in which
    `{own}` and `{other}` are replaced with the team's side and its opponent's side.
    """
    columns = {"side": "'{own}'", "team_id": "team_id_{own}", **columns}

    def build_team_struct(own: str, other: str) -> str:
        fields = (
            f"{sql.format(own=own, other=other)} AS {name}"
            for name, sql in columns.items()
        )
        return f"struct({', '.join(fields)})"

    return games.selectExpr(
        "*",
        f"inline(array({build_team_struct('a', 'b')}, {build_team_struct('b', 'a')}))",
    )


def get_team_results(games: DataFrame, **columns: str) -> DataFrame:
    """Apply `explode_by_team` to decided games, adding the opponent, scores, `margin` and `won`."""
    return explode_by_team(
        games,
        opponent_id="team_id_{other}",
        points_for="score_{own}",
        points_against="score_{other}",
        margin="score_{own} - score_{other}",
        won="score_{own} > score_{other}",
        **columns,
    )


def find_oversized_team_seasons(headers: DataFrame) -> Lookup:
    """Find skewed team-season keys with too many games for one task, such as placeholder ids."""
    return find_hot_keys(explode_by_team(headers), TEAM_SEASON_KEY)
