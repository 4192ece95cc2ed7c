"""Teammate reports: pair co-occurrence and connected components of the teammate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.analytics.trusted import (
    TEAM_SEASON_KEY,
    get_decided_games,
    find_oversized_team_seasons,
    get_team_results,
)
from courtlake.operators.components import connected_components
from courtlake.operators.lookup import Lookup
from courtlake.operators.overlap import find_co_occurrences
from courtlake.operators.sequences import ScanSpec
from courtlake.runtime import checkpoint


def pair_records(
    box_scores: DataFrame, headers: DataFrame, min_games: int = 5
) -> DataFrame:
    """Compute each player pair's record in decided games both played, per team and season."""
    team_game_key = ["game_id", "team_id"]
    appearances = box_scores.filter("is_playing = 1 AND player_id != ''").selectExpr(
        *team_game_key, "player_id AS member"
    )
    results = (
        get_team_results(get_decided_games(headers))
        .selectExpr(*team_game_key, "season_code", "margin AS value")
        .join(
            appearances.groupBy(*team_game_key).agg(
                F.expr("-count(*) AS crowded_first")
            ),
            team_game_key,
        )
    )
    row_number_spec = ScanSpec(
        TEAM_SEASON_KEY, ["crowded_first", "game_id"], {"number": F.lit(1)}
    )
    game_lookup = Lookup(
        row_number_spec.apply(results, find_oversized_team_seasons(headers))
    )
    pairs = find_co_occurrences(
        game_lookup.rows,
        game_lookup.join(appearances, team_game_key),
        TEAM_SEASON_KEY,
        min_games,
    )
    return pairs.selectExpr(
        *TEAM_SEASON_KEY,
        "member_a AS player_a",
        "member_b AS player_b",
        "events AS games",
        "positive AS wins",
        "total / events AS average_margin",
    )


def network_groups(box_scores: DataFrame) -> DataFrame:
    """Assign each player to a connected component, linking players who shared a team season.

    Each player is linked only to the minimum player id on each of their rosters. This gives the
    same components as linking every pair of teammates, with just one edge per roster entry.
    """
    rosters = checkpoint(
        box_scores.filter("player_id != '' AND team_id IS NOT NULL")
        .select(*TEAM_SEASON_KEY, "player_id")
        .distinct()
    )
    min_player_ids = Lookup(
        rosters.groupBy(*TEAM_SEASON_KEY).agg(F.expr("min(player_id) AS first"))
    )
    edges = min_player_ids.join(rosters, TEAM_SEASON_KEY)
    components = connected_components(edges.select("player_id", "first")).toDF(
        "player_id", "group_id"
    )
    component_sizes = Lookup(
        components.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    )
    return component_sizes.join(components, ["group_id"]).select(
        "player_id", "group_id", "group_size"
    )
