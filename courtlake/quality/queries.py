"""Entry points for running data quality checks on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.quality import box_scores, coverage, feed, headers, identities, outliers
from courtlake.sources.snapshot import Snapshot
from courtlake.sources.warehouse import Warehouse


def fetch_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count throttled responses, failed responses and unanswered games."""
    return feed.retry_report(Snapshot(spark, folder).responses)


def refetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents to refetch for played games, with the reason for each."""
    return feed.documents_to_refetch(Snapshot(spark, folder).responses)


def document_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and value types of raw documents by season year."""
    return feed.schema_drift(Snapshot(spark, folder).responses)


def box_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return player stats that the feed has revised since they were stored."""
    snapshot = Snapshot(spark, folder)
    return feed.revisions(snapshot.box_scores, snapshot.responses)


def missing_game_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return game code gaps below each season's watermark, which incremental runs skip."""
    snapshot = Snapshot(spark, folder)
    return coverage.missing_ranges(snapshot.headers, snapshot.responses)


def silver_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return games that are missing from a silver table or only partially loaded."""
    snapshot = Snapshot(spark, folder)
    return coverage.incomplete_games(
        snapshot.headers, snapshot.box_scores, snapshot.comparisons
    )


def game_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return games whose stored date is invalid or outside their season."""
    return headers.date_problems(Snapshot(spark, folder).headers)


def settle_disputed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the final score of each game with conflicting versions, where possible."""
    snapshot = Snapshot(spark, folder)
    return headers.disputed_scores(snapshot.headers, snapshot.box_scores)


def derive_overtime_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the overtime periods and points that the feed omits, and check their consistency."""
    return headers.overtime_scoring(Snapshot(spark, folder).headers)


def conflicting_box_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return box score keys with conflicting versions. Gold averages include every version."""
    return box_scores.conflicts(Snapshot(spark, folder).box_scores)


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return final scores that differ from the team's summed player points."""
    snapshot = Snapshot(spark, folder)
    return box_scores.score_mismatches(snapshot.headers, snapshot.box_scores)


def comparison_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's starter and bench totals that differ from the box score."""
    snapshot = Snapshot(spark, folder)
    return box_scores.comparison_mismatches(
        snapshot.headers, snapshot.comparisons, snapshot.box_scores
    )


def box_score_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid box score rows and count them per `game_player_id` and rule."""
    box_scores_df = Snapshot(spark, folder).box_scores
    quarantine = box_scores.quarantine_invalid_rows(
        Warehouse.scratch(spark), box_scores_df
    )
    return box_scores.count_violations(quarantine.read())


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stable display name for each player with multiple name spellings."""
    return identities.name_variants(Snapshot(spark, folder).box_scores)


def resolve_player_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Map each player ID, and each row missing one, to a canonical `person_id`."""
    return identities.resolve(Snapshot(spark, folder).box_scores)


def person_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute regular-season averages per person after resolving duplicate and missing IDs."""
    return identities.averages_per_person(Snapshot(spark, folder).box_scores)


def flag_unusual_stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return stats that pass the arithmetic checks but are outliers for the player."""
    return outliers.unusual_figures(Snapshot(spark, folder).box_scores)
