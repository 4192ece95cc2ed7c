"""Rating, scouting and forecast queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.models import elo, forecasts, margins, scouting
from courtlake.sources.snapshot import Snapshot

# Default season year to forecast. All other seasons are used as training data.
FORECAST_YEAR = 2025


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's Elo rating at the end of each season."""
    return elo.elo_ratings(Snapshot(spark, folder).headers)


def team_adjusted_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's scoring margin, adjusted for opponent strength."""
    return margins.adjusted_margins(Snapshot(spark, folder).headers)


def approx_similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar seasons by other players for each player season."""
    return scouting.similar_players(Snapshot(spark, folder).box_scores)


def cluster_player_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster player seasons into five playing roles."""
    return scouting.player_roles(Snapshot(spark, folder).box_scores)


def predict_home_win(
    spark: SparkSession, folder: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Predict the home win probability for each game in `year` from earlier rounds."""
    return forecasts.home_win_probabilities(Snapshot(spark, folder).headers, year)


def forecast_player_points(
    spark: SparkSession, folder: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Predict each player's points for each game in `year` from earlier rounds."""
    return forecasts.points_forecasts(Snapshot(spark, folder).box_scores, year)
