"""Partition games into independent pools for iterative team rating algorithms.

Ratings propagate only through games, so seasons are independent, as are the connected components
of teams within a season. A pool within the size limit is rated in a single task, which avoids a
shuffle per iteration. Only pools that remain oversized use the distributed, join-based solver.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.analytics.trusted import TEAM_SEASON_KEY
from courtlake.operators.components import connected_components
from courtlake.operators.lookup import Lookup
from courtlake.runtime import checkpoint

MAX_GAMES_PER_TASK = 200_000

_POOL_KEY = ("season_code", "pool")


def rate_teams(
    games: DataFrame,
    local_solver: Callable[[pd.DataFrame], pd.Series],
    distributed_solver: Callable[[DataFrame], DataFrame],
    max_games_per_task: int = MAX_GAMES_PER_TASK,
) -> DataFrame:
    """Compute a `rating` per season and team. `games` must be decided and checkpointed.

    `local_solver` takes one pool's games and returns ratings indexed by team ID.
    `distributed_solver` computes the same ratings for any number of games and seasons.
    """

    def find_oversized_pools(df: DataFrame) -> Lookup:
        return Lookup(
            df.groupBy(*_POOL_KEY).count().where(F.col("count") > max_games_per_task)
        )

    def rate_pool(key: tuple, pool: pd.DataFrame) -> pd.DataFrame:
        ratings = local_solver(pool)
        return pd.DataFrame(
            {"season_code": key[0], "team_id": ratings.index, "rating": ratings}
        )

    pooled_games = games.withColumn("pool", F.lit(0).cast("bigint"))
    oversized = find_oversized_pools(pooled_games)
    if not oversized.is_empty:
        reassigned = _assign_pools_by_component(
            oversized.join(pooled_games, _POOL_KEY), max_games_per_task
        )
        pooled_games = checkpoint(
            oversized.join(pooled_games, _POOL_KEY, "left_anti").unionByName(reassigned)
        )
        oversized = find_oversized_pools(pooled_games)
    local_games = (
        pooled_games
        if oversized.is_empty
        else oversized.join(pooled_games, _POOL_KEY, "left_anti")
    )
    local_ratings = local_games.groupBy(*_POOL_KEY).applyInPandas(
        rate_pool, "season_code string, team_id string, rating double"
    )
    if oversized.is_empty:
        return local_ratings
    distributed_ratings = distributed_solver(
        oversized.join(pooled_games, _POOL_KEY, "left_semi")
    )
    return local_ratings.unionByName(
        distributed_ratings.select(*TEAM_SEASON_KEY, "rating")
    )


def factorize_teams(pool: pd.DataFrame) -> tuple:
    """Return a pool's unique team IDs and each game's home and away indices into them."""
    codes, teams = pd.factorize(pd.concat([pool["team_id_a"], pool["team_id_b"]]))
    return teams, codes[: len(pool)], codes[len(pool) :]


def _assign_pools_by_component(games: DataFrame, max_games: int) -> DataFrame:
    """Hash each season's connected components into pools of about `max_games / 4` games.

    The `count` column must hold the number of games in the season.
    """
    home_node, away_node = (
        F.to_json(F.array("season_code", f"team_id_{side}")) for side in "ab"
    )
    components = connected_components(games.select(home_node, away_node))
    return (
        Lookup(components)
        .join(games.withColumn("node", home_node), ["node"])
        .withColumn(
            "pool", F.expr(f"pmod(xxhash64(component), 4 * count DIV {max_games})")
        )
        .drop("node", "component", "count")
    )
