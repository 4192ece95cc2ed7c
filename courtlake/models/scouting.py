"""Player similarity search and role clustering based on season profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.analytics.trusted import get_valid_player_rows
from courtlake.operators.neighbours import nearest_neighbours
from courtlake.runtime import checkpoint_with_metrics
from courtlake.schemas import PLAYER_SEASON_KEY

PROFILE_STATS = (
    "points",
    "total_rebounds",
    "assists",
    "steals",
    "blocks_favour",
    "three_points_attempted",
)
MIN_PROFILE_GAMES = 5


def build_season_profiles(box_scores: DataFrame) -> tuple[DataFrame, int]:
    """Return a profile for each player season with enough `games`, and the profile count.

    The `vector` column holds the per-game means of `PROFILE_STATS`, standardised across all
    profiles so that high-volume stats such as points don't dominate ones such as steals.
    """
    means = (
        get_valid_player_rows(box_scores, PROFILE_STATS)
        .dropna(subset=list(PROFILE_STATS))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.expr("count(*) AS games"),
            *(F.avg(stat).alias(stat) for stat in PROFILE_STATS),
        )
        .filter(F.col("games") >= MIN_PROFILE_GAMES)
    )
    means, metrics = checkpoint_with_metrics(
        means,
        count=F.count("*"),
        **{f"{stat}_centre": F.avg(stat) for stat in PROFILE_STATS},
        **{f"{stat}_spread": F.stddev_pop(stat) for stat in PROFILE_STATS},
        **{f"{stat}_varies": F.min(stat) < F.max(stat) for stat in PROFILE_STATS},
    )
    z_scores = [
        (
            (F.col(stat) - metrics[f"{stat}_centre"]) / metrics[f"{stat}_spread"]
            if metrics[f"{stat}_varies"]
            else F.lit(0.0)
        )
        for stat in PROFILE_STATS
    ]
    profiles = means.select(
        *PLAYER_SEASON_KEY, "games", F.array(*z_scores).alias("vector")
    )
    return profiles, metrics["count"]


def similar_players(box_scores: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` nearest seasons by other players for each player season."""
    profiles, num_profiles = build_season_profiles(box_scores)
    points = profiles.selectExpr(
        "(player_id, season_code) AS id", "player_id AS owner", "vector"
    )
    return nearest_neighbours(points, num_profiles, k).selectExpr(
        "id.*",
        "place",
        "neighbour.player_id AS similar_player_id",
        "neighbour.season_code AS similar_season_code",
        "distance",
    )


def player_roles(box_scores: DataFrame, roles: int = 5, seed: int = 0) -> DataFrame:
    """Return each player season's k-means cluster (`role`) and its `distance` to the centroid.

    No cluster is empty. There are fewer than `roles` only if there are fewer distinct profiles.
    """
    profiles, _ = build_season_profiles(box_scores)
    roles = profiles.select("vector").distinct().limit(roles).count()
    if roles < 2:
        assignments = profiles.withColumn("role", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("vector"))
        # Spark fails with fewer than k initial centroids. Each initialisation step finds another.
        kmeans = KMeans(
            k=roles, initSteps=roles - 1, seed=seed, tol=0.02, predictionCol="role"
        )
        assignments = kmeans.fit(features).transform(features).drop("features")

    assignments, num_clusters = _rank_roles_and_add_distances(assignments)
    while num_clusters < roles:
        # K-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
        farthest = assignments.orderBy(F.desc("distance"), "vector").first()
        if farthest is None or farthest["distance"] < 1e-9:
            break
        is_farthest = F.col("vector") == F.lit(farthest["vector"])
        assignments, num_clusters = _rank_roles_and_add_distances(
            assignments.withColumn(
                "role", F.when(is_farthest, num_clusters).otherwise(F.col("role"))
            )
        )
    return assignments.select(*PLAYER_SEASON_KEY, "games", "role", "distance")


def _rank_roles_and_add_distances(assignments: DataFrame) -> tuple[DataFrame, int]:
    """Renumber non-empty roles from 0 by ascending mean points and add centroid distances."""
    mean = F.array(*(F.expr(f"avg(vector[{i}])") for i in range(len(PROFILE_STATS))))
    centroids = sorted(
        assignments.groupBy("role").agg(mean.alias("mean")).collect(),
        key=lambda r: r[1],
    )
    old_role_ids = F.lit([centroid["role"] for centroid in centroids]).cast(
        "array<int>"
    )
    means = F.lit([centroid["mean"] for centroid in centroids]).cast(
        "array<array<double>>"
    )
    sq_diffs = "zip_with(vector, mean, (x, centre) -> (x - centre) * (x - centre))"
    with_distances = (
        assignments.withColumn(
            "role", F.array_position(old_role_ids, F.col("role")).cast("int") - 1
        )
        .withColumn("mean", F.get(means, "role"))
        .withColumn(
            "distance", F.expr(f"sqrt(aggregate({sq_diffs}, 0D, (sum, x) -> sum + x))")
        )
    )
    return with_distances, len(centroids)
