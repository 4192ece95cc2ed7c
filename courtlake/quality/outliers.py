"""Detect outliers that pass the arithmetic checks but may be data entry errors.

Counts are modelled as Poisson, with a mean proportional to time played. Valuation, plus-minus and
minutes are modelled as normal, with a per-player variance. Parameters are estimated from the
player's other rows (leave-one-out) and smoothed with a league prior, so players with little
history are scored conservatively. The score is the square root of the likelihood ratio statistic
for a shared mean versus a separate mean for the row. It is approximately standard normal for
correctly recorded rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import seconds_played
from courtlake.operators.lookup import Lookup
from courtlake.operators.versions import distinct_rows
from courtlake.quality.box_scores import violates_any_rule
from courtlake.runtime import checkpoint_with_metrics

COUNTED_STATS = (
    "two_points_made",
    "two_points_attempted",
    "three_points_made",
    "three_points_attempted",
    "free_throws_attempted",
    "offensive_rebounds",
    "defensive_rebounds",
    "assists",
    "steals",
    "turnovers",
    "blocks_favour",
    "blocks_against",
    "fouls_committed",
    "fouls_received",
)
SIGNED_STATS = ("valuation", "plus_minus")
# These thresholds have false positive rates of 1 in 4,000 and 1 in 50 million, respectively.
REVIEW_SCORE = 3.5
ERROR_SCORE = 5.5
PRIOR_MINUTES = 40
PRIOR_ROWS = 10
# Added to every row's minutes, because a player can score once or twice in just a few seconds.
GRACE_MINUTES = 2
# A game with six overtimes. Longer times are errors and can't be used as the row's exposure.
MAX_MINUTES = 70
# Fallback for unparseable or impossible minutes: the player may have played up to a full game.
DEFAULT_MINUTES = 40

_ROW_KEY = ("game_player_id", "player_id", "season_code")
# Exposure expression for each stat; null where the row can't be used for estimation.
_EXPOSURES = {
    **dict.fromkeys((*COUNTED_STATS, *SIGNED_STATS), "exposure"),
    "minutes": "if(exposure IS NULL, NULL, 1D)",
}


def unusual_figures(
    box_scores: DataFrame, threshold: float = REVIEW_SCORE
) -> DataFrame:
    """Return stats with an outlier score above `threshold`, with their `value` and `expected`.

    `likely_error` flags values too extreme even for an exceptional game. Counts and minutes are
    tested on the upper tail only. Impossible minutes are always reported as errors. `by_chance`
    estimates how many values would score at least as high in an error-free table of this size.
    """
    valid_rows = box_scores.filter("is_playing = 1 AND player_id != ''").filter(
        ~violates_any_rule()
    )
    minutes = F.col("minutes")
    df = (
        distinct_rows(valid_rows, [*_ROW_KEY, *_EXPOSURES])
        .withColumn("minutes", seconds_played(minutes) / 60)
        .withColumn("exposure", F.when(minutes <= MAX_MINUTES, minutes + GRACE_MINUTES))
    )
    terms = {
        name: term
        for stat in _EXPOSURES
        for name, term in _sufficient_statistics(stat).items()
    }
    totals = {name: F.expr(f"zeroifnull(sum({term}))") for name, term in terms.items()}
    df, league_totals = checkpoint_with_metrics(df, lines=F.count("*"), **totals)
    player_totals = df.groupBy("player_id").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    # Subtract each row's contribution from the player's totals to get leave-one-out totals.
    df = Lookup(player_totals).join(df, ["player_id"])
    df = df.withColumns(
        {name: F.expr(f"{name} - {term}") for name, term in terms.items()}
    )
    exceeds_max_minutes = F.expr(f"stat = 'minutes' AND value > {MAX_MINUTES}")
    normal_tail = F.expr(
        "least(try_divide(exp(-score * score / 2), score * sqrt(2 * pi())), 1)"
    )
    return (
        _poisson_scores(df, league_totals)
        .union(_normal_scores(df, league_totals))
        .filter((F.col("score") > threshold) | exceeds_max_minutes)
        .withColumn(
            "likely_error", (F.col("score") > ERROR_SCORE) | exceeds_max_minutes
        )
        .withColumn("by_chance", normal_tail * league_totals["lines"] * len(_EXPOSURES))
    )


def _sufficient_statistics(stat: str) -> dict[str, str]:
    """Build SQL for a row's contribution to each sufficient statistic of `stat`."""
    exposure = _EXPOSURES[stat]
    terms = {"sum": f"double({stat})", "exposure": exposure}
    if stat not in COUNTED_STATS:
        terms |= {"lines": "1D", "squares": f"pow({stat}, 2) / {exposure}"}
    is_observed = f"{stat} IS NOT NULL AND exposure IS NOT NULL"
    return {
        f"{stat}_{name}": f"if({is_observed}, {term}, 0)"
        for name, term in terms.items()
    }


def _poisson_scores(df: DataFrame, league_totals: dict[str, float]) -> DataFrame:
    def build_stack_row(stat: str) -> str:
        prior = (
            PRIOR_MINUTES
            * (league_totals[f"{stat}_sum"] + 1)
            / (league_totals[f"{stat}_exposure"] + 1)
        )
        smoothed_totals = f"{stat}_sum + {prior!r}D, {stat}_exposure + {PRIOR_MINUTES}"
        return f"'{stat}', double({stat}), {smoothed_totals}"

    pooled_rate = "((value + other_count) / (exposure + other_minutes))"
    deviance = f"""2 * (
        value * ln(value / (exposure * {pooled_rate}))
        + other_count * ln(other_count / (other_minutes * {pooled_rate})))"""
    rows_sql = ", ".join(map(build_stack_row, COUNTED_STATS))
    return (
        df.selectExpr(
            *_ROW_KEY,
            f"coalesce(exposure, {DEFAULT_MINUTES}) AS exposure",
            f"stack({len(COUNTED_STATS)}, {rows_sql}) AS (stat, value, other_count, other_minutes)",
        )
        .withColumn("expected", F.expr("exposure * other_count / other_minutes"))
        .withColumn(
            "score", F.expr(f"if(value > expected, sqrt(greatest({deviance}, 0)), 0)")
        )
        .select(*_ROW_KEY, "stat", "value", "expected", "score")
    )


def _normal_scores(df: DataFrame, league_totals: dict[str, float]) -> DataFrame:
    """Compute outlier scores under a normal model whose mean and variance scale with exposure.

    Players with little history get a wider predictive variance.
    """

    def build_stack_row(stat: str) -> str:
        total, exposure, count, sum_squares = (
            league_totals[name] for name in _sufficient_statistics(stat)
        )
        rate = total / max(exposure, 1)
        variance = (max(sum_squares - total * rate, 0) + 1) / max(count, 1)
        row_exposure = f"coalesce(exposure, {DEFAULT_MINUTES})"
        prior_exposure = PRIOR_MINUTES
        if stat == "minutes":
            row_exposure, prior_exposure = "1D", 1
        residual_ss = f"greatest({stat}_squares - try_divide(pow({stat}_sum, 2), {stat}_exposure), 0)"
        return f"""'{stat}', double({stat}), {row_exposure},
            {stat}_sum + {prior_exposure * rate!r}D, {stat}_exposure + {prior_exposure},
            {stat}_lines + {PRIOR_ROWS}, {residual_ss} + {PRIOR_ROWS * variance!r}D"""

    stats = (*SIGNED_STATS, "minutes")
    rows_sql = ", ".join(map(build_stack_row, stats))
    columns = "stat, value, own, other_sum, other_exposure, other_lines, scatter"
    scaled_sq_error = (
        "pow(value - expected, 2) / (scatter * own * (1 + own / other_exposure))"
    )
    score = f"if(stat != 'minutes' OR value > expected, sqrt(other_lines * log1p({scaled_sq_error})), 0)"
    return (
        df.selectExpr(*_ROW_KEY, f"stack({len(stats)}, {rows_sql}) AS ({columns})")
        .withColumn("expected", F.expr("own * other_sum / other_exposure"))
        .selectExpr(*_ROW_KEY, "stat", "value", "expected", f"{score} AS score")
    )
