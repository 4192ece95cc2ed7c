"""Scoring margins adjusted for opponent strength using ridge regression.

A season's ratings r minimise the squared errors of `margin = r[home] - r[away]` plus the L2
penalty sum(r ** 2). At the minimum, every team satisfies

    (games + 1) * r = sum of its margins + sum of its opponents' r

and the error of each rating is bounded by the largest absolute residual of these equations.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.analytics.trusted import (
    TEAM_SEASON_KEY,
    get_decided_games,
    get_team_results,
)
from courtlake.models.pools import MAX_GAMES_PER_TASK, factorize_teams, rate_teams
from courtlake.runtime import checkpoint, loop_state, attach_observation

AVERAGE_STRENGTH = 100
TOLERANCE = 1e-9
MAX_ITERATIONS = 10_000


def adjusted_margins(
    headers: DataFrame, max_games_per_task: int = MAX_GAMES_PER_TASK
) -> DataFrame:
    """Return decided `games`, `average_margin` and `strength` (100 + r) per team and season."""
    games = checkpoint(get_decided_games(headers))
    ratings = rate_teams(games, _solve_local, _solve_distributed, max_games_per_task)
    return (
        get_team_results(games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.expr("count(*) AS games"), F.expr("avg(margin) AS average_margin"))
        .join(ratings, list(TEAM_SEASON_KEY))
        .withColumn("strength", AVERAGE_STRENGTH + F.col("rating"))
        .drop("rating")
    )


def _solve_local(pool: pd.DataFrame) -> pd.Series:
    """Solve for the ratings by conjugate gradients, preconditioned by each team's game count."""
    teams, home, away = factorize_teams(pool)

    def net_sum_by_team(values: np.ndarray) -> np.ndarray:
        return np.bincount(home, values, len(teams)) - np.bincount(
            away, values, len(teams)
        )

    diagonal = 1 + np.bincount(np.concatenate([home, away]))
    ratings = np.zeros(len(teams))
    residual = net_sum_by_team((pool["score_a"] - pool["score_b"]).to_numpy(float))
    direction = residual / diagonal
    sq_norm = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if np.abs(residual).max() <= TOLERANCE:
            return pd.Series(ratings, teams)
        matvec = direction + net_sum_by_team(direction[home] - direction[away])
        step_size = sq_norm / (direction @ matvec)
        ratings += step_size * direction
        residual -= step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    raise ArithmeticError(f"the ratings didn't converge in {MAX_ITERATIONS} iterations")


def _solve_distributed(games: DataFrame) -> DataFrame:
    """Solve for the ratings with the conjugate gradient variant of Chronopoulos and Gear (1989).

    This variant computes both inner products at the same point, so they can be collected as
    observed metrics while the state is written and each iteration takes a single pass.
    """
    matchups = checkpoint(
        get_team_results(games)
        .groupBy(*TEAM_SEASON_KEY, "opponent_id")
        .agg(F.expr("count(*) AS games"), F.expr("sum(double(margin)) AS margin"))
    )
    state = (
        matchups.groupBy(*TEAM_SEASON_KEY)
        .agg(F.expr("sum(games) + 1 AS weight"), F.expr("sum(margin) AS residual"))
        .selectExpr("*", "0D AS rating", "0D AS direction", "0D AS effect")
    )
    sq_norm = step_size = None
    with loop_state() as save_state:
        for _ in range(MAX_ITERATIONS):
            state, observation = attach_observation(
                _with_opponent_residuals(state, matchups),
                energy=F.expr("sum(residual * residual / weight)"),
                curvature=F.expr("sum((residual - pull) * residual / weight)"),
                violation=F.expr("max(abs(residual))"),
            )
            state, metrics = save_state(state), observation.get
            if metrics["violation"] <= TOLERANCE:
                return checkpoint(state)
            beta = metrics["energy"] / sq_norm if sq_norm else 0.0
            sq_norm = metrics["energy"]
            step_size = sq_norm / (
                metrics["curvature"]
                - (beta * sq_norm / step_size if step_size else 0.0)
            )
            state = _update_solver_state(state, step_size, beta)
    raise ArithmeticError(f"the ratings didn't converge in {MAX_ITERATIONS} iterations")


def _with_opponent_residuals(state: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add `pull`, the sum of the opponents' preconditioned residuals over each team's games."""
    opponents = state.selectExpr(
        "season_code", "team_id AS opponent_id", "residual / weight AS scaled"
    )
    residual_sums = (
        matchups.join(opponents, ["season_code", "opponent_id"])
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.expr("sum(games * scaled) AS pull"))
    )
    return state.join(residual_sums, list(TEAM_SEASON_KEY))


def _update_solver_state(state: DataFrame, step_size: float, beta: float) -> DataFrame:
    direction = F.expr("residual / weight") + beta * F.col("direction")
    matvec = F.expr("residual - pull") + beta * F.col("effect")
    return state.withColumns(
        {
            "direction": direction,
            "effect": matvec,
            "rating": F.col("rating") + step_size * direction,
            "residual": F.col("residual") - step_size * matvec,
        }
    ).drop("pull")
