"""Elo ratings, season by season. All games of a round use the ratings from before it."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.analytics.trusted import (
    TEAM_SEASON_KEY,
    get_decided_games,
    get_team_results,
)
from courtlake.models.pools import MAX_GAMES_PER_TASK, factorize_teams, rate_teams
from courtlake.operators.lookup import Lookup
from courtlake.runtime import checkpoint, loop_state, staged

INITIAL_RATING = 1500.0
K_FACTOR = 20
ELO_SCALE = 400


def elo_ratings(
    headers: DataFrame, max_games_per_task: int = MAX_GAMES_PER_TASK
) -> DataFrame:
    """Each team's decided `games` and final `rating` in each season."""
    games = checkpoint(get_decided_games(headers, ["round"]))
    ratings = rate_teams(
        games, _compute_ratings_local, _compute_ratings_distributed, max_games_per_task
    )
    played = (
        get_team_results(games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.expr("count(*) AS games"))
    )
    return played.join(ratings, list(TEAM_SEASON_KEY))


def _rating_delta(own, opponent, won):
    """A game's effect on a rating. It works on arrays and on columns alike."""
    return K_FACTOR * (won - 1 / (1 + 10 ** ((opponent - own) / ELO_SCALE)))


def _compute_ratings_local(pool: pd.DataFrame) -> pd.Series:
    pool = pool.sort_values("round")
    teams, home, away = factorize_teams(pool)
    home_won = (pool["score_a"] > pool["score_b"]).to_numpy()
    ratings = np.full(len(teams), INITIAL_RATING)
    _, round_starts = np.unique(pool["round"], return_index=True)
    for games in np.split(np.arange(len(pool)), round_starts[1:]):
        change = _rating_delta(
            ratings[home[games]], ratings[away[games]], home_won[games]
        )
        np.add.at(ratings, home[games], change)
        np.add.at(ratings, away[games], -change)
    return pd.Series(ratings, teams)


def _compute_ratings_distributed(games: DataFrame) -> DataFrame:
    """Advance all seasons together, each by one of its own rounds per step."""
    step = F.row_number().over(Window.partitionBy("season_code").orderBy("round"))
    rounds = games.select("season_code", "round").distinct().withColumn("step", step)
    steps = Lookup(rounds, last=F.max("step"))
    sides = get_team_results(steps.join(games, ["season_code", "round"])).selectExpr(
        *TEAM_SEASON_KEY, "opponent_id", "int(won) AS won", "step"
    )
    # In sorted files, each step's scan skips the games of the others.
    with staged(sides.sortWithinPartitions("step")) as sides, loop_state() as advance:
        ratings = sides.select(
            *TEAM_SEASON_KEY, F.lit(INITIAL_RATING).alias("rating")
        ).distinct()
        for number in range(1, steps.measured["last"] + 1):
            played = sides.where(F.col("step") == number)
            ratings = advance(_update_ratings(ratings, played))
        return checkpoint(ratings)


def _update_ratings(ratings: DataFrame, sides: DataFrame) -> DataFrame:
    opponents = ratings.toDF("season_code", "opponent_id", "opponent")
    changes = (
        sides.join(opponents, ["season_code", "opponent_id"])
        .join(ratings, list(TEAM_SEASON_KEY))
        .select(
            *TEAM_SEASON_KEY,
            _rating_delta(F.col("rating"), F.col("opponent"), F.col("won"))
        )
    )
    return (
        ratings.union(changes)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.expr("sum(rating) AS rating"))
    )
