"""Player, team and referee reports that read from a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.analytics import players, sketches, teammates, teams
from courtlake.sources.snapshot import Snapshot


def player_shooting_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return shooting totals and attempt-weighted percentages by player, season and stage."""
    return players.shooting_totals(Snapshot(spark, folder).box_scores)


def player_career_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's career totals, double-doubles and best game."""
    return players.career_stats(Snapshot(spark, folder).box_scores)


def player_per_40_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's season stats per 40 minutes played."""
    return players.per_40_minutes(Snapshot(spark, folder).box_scores)


def season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each regular season's top ten in points, rebounds, assists, steals and valuation."""
    return players.leaders(Snapshot(spark, folder).box_scores)


def player_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-game rolling averages and season-to-date scoring for each player and game."""
    return players.rolling_form(Snapshot(spark, folder).box_scores)


def player_season_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-over-year change in each player's regular-season scoring."""
    return players.season_change(Snapshot(spark, folder).box_scores)


def player_team_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return roster history, with one row for each continuous stint of a player with a team."""
    return players.team_stints(Snapshot(spark, folder).box_scores)


def teammate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return team results for the games each pair of frequent teammates played together."""
    snapshot = Snapshot(spark, folder)
    return teammates.pair_records(snapshot.box_scores, snapshot.headers)


def player_network_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the teammate graph."""
    return teammates.network_groups(Snapshot(spark, folder).box_scores)


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return regular-season standings with home and away records."""
    return teams.standings(Snapshot(spark, folder).headers)


def team_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's pace and its points scored and allowed per 100 possessions."""
    return teams.efficiency(Snapshot(spark, folder).box_scores)


def team_bench_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bench's share of each team's points, assists, steals and turnovers."""
    snapshot = Snapshot(spark, folder)
    return teams.bench_share(snapshot.headers, snapshot.comparisons)


def team_quarter_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's scoring and comeback wins by quarter."""
    return teams.quarter_scoring(Snapshot(spark, folder).headers)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.head_to_head_records(Snapshot(spark, folder).headers)


def team_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest winning and losing streaks and current streak per season."""
    return teams.streaks(Snapshot(spark, folder).headers)


def referee_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each referee's game count, average fouls and home-win share per season."""
    return teams.referee_stats(Snapshot(spark, folder).headers)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct player and game counts per season, per year and overall."""
    return sketches.distinct_counts(Snapshot(spark, folder).box_scores)


def approx_stat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-season quantiles of single-game points, rebounds, assists and valuation."""
    return sketches.stat_quantiles(Snapshot(spark, folder).box_scores)
