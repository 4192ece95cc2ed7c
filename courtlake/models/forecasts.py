"""Forecast game outcomes and player points for the current season from past seasons.

To avoid data leakage, features use only strictly earlier rounds of the same season, and the
models are trained only on the other seasons.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.analytics.trusted import (
    TEAM_SEASON_KEY,
    get_decided_games,
    get_valid_player_rows,
    get_team_results,
)
from courtlake.functions.dates import seconds_played
from courtlake.runtime import checkpoint, checkpoint_with_metrics
from courtlake.schemas import PLAYER_SEASON_KEY

# Smooth each team's record with this many tied games to limit the effect of an early blowout.
PRIOR_GAMES = 4
RECENT_ROUNDS = 5
# The ridge penalty has the weight of this many rows, so it only matters for small training sets.
RIDGE_ROWS = 2


def home_win_probabilities(headers: DataFrame, season_year: int) -> DataFrame:
    """Return `home_won` and the home win probability for each decided game in `season_year`.

    Uses logistic regression on the differences between the teams' margins and records to date.
    """
    games = checkpoint(get_decided_games(headers, ["round"]))
    prior_window = _prior_rounds_window(TEAM_SEASON_KEY)
    smoothed_count = F.zeroifnull(F.sum("games").over(prior_window)) + PRIOR_GAMES
    team_form = (
        get_team_results(games)
        .groupBy(*TEAM_SEASON_KEY, "round")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(double(margin)) AS margin"),
            F.expr("sum(signum(margin)) AS record"),
        )
        .select(
            *TEAM_SEASON_KEY,
            "round",
            *(
                F.zeroifnull(F.sum(name).over(prior_window)) / smoothed_count
                for name in ("margin", "record")
            ),
        )
    )
    for side in "ab":
        join_keys = ["season_code", f"team_id_{side}", "round"]
        games = games.join(
            team_form.toDF(*join_keys, f"margin_{side}", f"record_{side}"), join_keys
        )
    dataset = games.selectExpr(
        "game_id",
        "season_code",
        "score_a > score_b AS home_won",
        "margin_a - margin_b AS margin_edge",
        "record_a - record_b AS record_edge",
    )
    forecasts = _fit_and_forecast(
        dataset,
        season_year,
        "home_won",
        ["margin_edge", "record_edge"],
        "binomial",
        F.lit(0.5),
    )
    return forecasts.selectExpr(
        "game_id", "season_code", "home_won", "forecast AS home_win_probability"
    )


def points_forecasts(box_scores: DataFrame, season_year: int) -> DataFrame:
    """Predict points for each box score row in `season_year` whose player has an earlier round.

    Uses linear regression on the player's average points, shots and playing time to date. Each
    average also has an interaction term that decreases with the number of games played, so the
    model can learn how much to shrink small samples towards the league mean.
    """
    shots_expr = (
        "zeroifnull(two_points_attempted) + zeroifnull(three_points_attempted) AS shots"
    )
    player_games = checkpoint(
        get_valid_player_rows(
            box_scores, ["round", "points", "minutes", shots_expr]
        ).dropna(subset=["points"])
    )
    prior_window = _prior_rounds_window(PLAYER_SEASON_KEY)
    recent_window = prior_window.rowsBetween(-RECENT_ROUNDS, -1)
    game_count = F.sum("games").over(prior_window)
    seconds = seconds_played(F.col("minutes"))
    averages = {
        "scoring": F.sum("scored").over(prior_window) / game_count,
        "shooting": F.sum("shots").over(prior_window) / game_count,
        "playing": F.zeroifnull(F.avg("seconds").over(prior_window)),
    }
    features = {
        **averages,
        **{
            f"unsure_{name}": average / (game_count + 1)
            for name, average in averages.items()
        },
        "unsure": 1 / (game_count + 1),
        "recent_scoring": F.sum("scored").over(recent_window)
        / F.sum("games").over(recent_window),
    }
    history = (
        player_games.groupBy(*PLAYER_SEASON_KEY, "round")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(double(points)) AS scored"),
            F.expr("sum(double(shots)) AS shots"),
            F.avg(seconds).alias("seconds"),
        )
        .withColumns(features)
        .filter("scoring IS NOT NULL")
        .select(*PLAYER_SEASON_KEY, "round", *features)
    )
    output_cols = ["game_player_id", *PLAYER_SEASON_KEY, "points"]
    dataset = player_games.join(history, [*PLAYER_SEASON_KEY, "round"]).select(
        *output_cols, *features
    )
    forecasts = _fit_and_forecast(
        dataset, season_year, "points", list(features), "gaussian", F.col("scoring")
    )
    return forecasts.selectExpr(
        *output_cols, "greatest(forecast, 0) AS predicted_points"
    )


def _prior_rounds_window(partition_cols: Sequence[str]):
    """Return a window over all earlier rounds. Assumes one row per round in each partition."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("round")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _fit_and_forecast(
    dataset: DataFrame,
    season_year: int,
    label_col: str,
    feature_cols: Sequence[str],
    family: str,
    fallback: Column,
) -> DataFrame:
    """Train on the other seasons and return the `season_year` rows with a `forecast` column.

    Uses `fallback` as the forecast if the training labels are missing or constant.
    """
    is_current = F.col("season_code").endswith(str(season_year))
    label = F.col(label_col).cast("double")
    train_label = F.when(~is_current, label)
    dataset, train_stats = checkpoint_with_metrics(
        dataset,
        rows=F.count(train_label),
        varies=F.min(train_label) < F.max(train_label),
    )
    if not train_stats["varies"]:
        return dataset.filter(is_current).withColumn("forecast", fallback)
    dataset = dataset.withColumns(
        {"features": array_to_vector(F.array(*feature_cols)), "label": label}
    )
    reg_param = RIDGE_ROWS / train_stats["rows"]
    estimator = GeneralizedLinearRegression(
        family=family, regParam=reg_param, predictionCol="forecast"
    )
    return estimator.fit(dataset.filter(~is_current)).transform(
        dataset.filter(is_current)
    )
