"""Registry of quality checks, reports and models that can be run by name on a live warehouse."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from courtlake.analytics import players, sketches, teammates, teams
from courtlake.feed import watermarks
from courtlake.models import elo, forecasts, margins, scouting
from courtlake.plans import gold
from courtlake.quality import box_scores, coverage, feed, headers, identities, outliers
from courtlake.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "season_watermarks": watermarks.watermarks,
    "gold_merge_changes": gold.preview_merge,
    "fetch_retry_report": feed.retry_report,
    "refetch_worklist": feed.documents_to_refetch,
    "document_schema_drift": feed.schema_drift,
    "box_score_revisions": feed.revisions,
    "missing_game_ranges": coverage.missing_ranges,
    "silver_completeness": coverage.incomplete_games,
    "game_date_check": headers.date_problems,
    "settle_disputed_scores": headers.disputed_scores,
    "derive_overtime_scoring": headers.overtime_scoring,
    "conflicting_box_score_rows": box_scores.conflicts,
    "score_reconciliation": box_scores.score_mismatches,
    "comparison_reconciliation": box_scores.comparison_mismatches,
    "player_name_variants": identities.name_variants,
    "resolve_player_identities": identities.resolve,
    "person_season_averages": identities.averages_per_person,
    "flag_unusual_stat_lines": outliers.unusual_figures,
    "player_shooting_totals": players.shooting_totals,
    "player_career_stats": players.career_stats,
    "player_per_40_minutes": players.per_40_minutes,
    "season_leaders": players.leaders,
    "player_rolling_form": players.rolling_form,
    "player_season_change": players.season_change,
    "player_team_stints": players.team_stints,
    "teammate_pairs": teammates.pair_records,
    "player_network_groups": teammates.network_groups,
    "team_standings": teams.standings,
    "team_efficiency": teams.efficiency,
    "team_bench_share": teams.bench_share,
    "team_quarter_scoring": teams.quarter_scoring,
    "head_to_head": teams.head_to_head_records,
    "team_streaks": teams.streaks,
    "referee_season_stats": teams.referee_stats,
    "approx_distinct_players": sketches.distinct_counts,
    "approx_stat_quantiles": sketches.stat_quantiles,
    "team_elo_ratings": elo.elo_ratings,
    "team_adjusted_margins": margins.adjusted_margins,
    "approx_similar_players": scouting.similar_players,
    "cluster_player_roles": scouting.player_roles,
    "predict_home_win": forecasts.home_win_probabilities,
    "forecast_player_points": forecasts.points_forecasts,
}


def run_report(name: str, warehouse: Warehouse, **kwargs: object) -> DataFrame:
    """Run a report, binding its parameters by name to warehouse tables or `kwargs`.

    Feed checks require `responses`, and forecasts require `season_year`.
    """
    tables = {
        "headers": warehouse.headers,
        "box_scores": warehouse.box_scores,
        "comparisons": warehouse.comparisons,
        "player_stats": warehouse.player_stats,
    }
    inputs = {}
    for parameter in inspect.signature(REPORTS[name]).parameters.values():
        if parameter.name in tables:
            inputs[parameter.name] = tables[parameter.name].read()
        elif kwargs.get(parameter.name) is not None:
            inputs[parameter.name] = kwargs[parameter.name]
        elif parameter.default is parameter.empty:
            raise ValueError(f"{name} needs {parameter.name}")
    return REPORTS[name](**inputs)
