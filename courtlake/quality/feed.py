"""Feed quality checks: response statuses, schema drift and upstream revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.feed.documents import get_latest_documents
from courtlake.feed.flatten import box_score_rows
from courtlake.feed.games import NO_HEADER, parse_games
from courtlake.functions import json_values as J
from courtlake.functions.dates import season_suffix
from courtlake.operators.lookup import Lookup
from courtlake.operators.versions import get_consistent_records
from courtlake.runtime import checkpoint
from courtlake.schemas import (
    APIS,
    BOXSCORE,
    COUNT_COLUMNS,
    GAME_KEY,
    HEADER,
    RESPONSE_KEY,
    STATUS_OK,
    STATUS_THROTTLED,
)

STATUS_COUNTS = {
    "responses": "count(*)",
    "throttled": f"count_if(status_code = {STATUS_THROTTLED})",
    "other_errors": f"count_if(status_code NOT IN ({STATUS_OK}, {STATUS_THROTTLED}))",
}

_OBJECT_TYPE = "map<string, variant>"


def retry_report(responses: DataFrame) -> DataFrame:
    """Count throttled or failed responses and unanswered or refetched games per season and API."""
    answered_at = f"if(status_code = {STATUS_THROTTLED}, NULL, ingestion_time)"
    return (
        responses.select(*RESPONSE_KEY, "status_code")
        .distinct()
        .groupBy(*GAME_KEY, "api")
        .agg(
            *(
                F.expr(f"{count_sql} AS {name}")
                for name, count_sql in STATUS_COUNTS.items()
            ),
            F.expr(f"min({answered_at}) < max({answered_at}) AS refetched"),
            F.expr("max(attempt) AS attempt"),
        )
        .groupBy("season_code", "api")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in STATUS_COUNTS),
            F.expr("count(*) AS games"),
            F.expr("count_if(throttled = responses) AS games_unanswered"),
            F.expr("count_if(refetched) AS games_refetched"),
            F.expr("max(attempt) AS max_attempt"),
        )
    )


def documents_to_refetch(responses: DataFrame) -> DataFrame:
    """Return documents to refetch, with the reason (`need`) and last request time (`last_asked`).

    A known game's document is listed if it was never requested (`never_asked`), was always
    `throttled`, or is malformed (`not_json`, `bad_shape`). Documents blocked only by a missing
    Header are excluded. So are codes after a season's last valid Header, because the feed
    responds to those even though no game was played.
    """
    prefixes = {api: api.lower() for api in APIS}
    requests = (
        responses.filter(F.col("api").isin(*APIS))
        .groupBy(*GAME_KEY)
        .agg(
            *(
                F.expr(
                    f"max(if(api = '{api}', ingestion_time, NULL)) AS {prefix}_asked"
                )
                for api, prefix in prefixes.items()
            )
        )
    )
    documents = ", ".join(
        f"""struct('{api}' AS api, CASE
            WHEN {prefix}_asked IS NULL THEN 'never_asked'
            WHEN {prefix}_status IS NULL THEN 'throttled'
            ELSE nullif({prefix}_failure, '{NO_HEADER}')
        END AS need, {prefix}_asked AS last_asked)"""
        for api, prefix in prefixes.items()
    )
    games = checkpoint(
        requests.join(
            parse_games(responses, with_values=False), list(GAME_KEY), "left"
        ).selectExpr(
            *GAME_KEY,
            "has_header",
            f"filter(array({documents}), d -> d.need IS NOT NULL) AS needs",
        )
    )
    last_played = F.expr("max(game_code) AS last_played")
    seasons = Lookup(games.filter("has_header").groupBy("season_code").agg(last_played))
    return (
        seasons.join(games.selectExpr(*GAME_KEY, "inline(needs)"), ["season_code"])
        .filter("game_code <= last_played")
        .drop("last_played")
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Profile document keys and their JSON types per season year and API.

    Level `document` covers top-level keys and level `player` covers Boxscore player entries.
    This exposes renamed keys and type changes, which flattening would silently turn into nulls.
    """
    J.allow_duplicate_keys(responses.sparkSession)
    teams = "try_variant_get(doc['Stats'], '$', 'array<struct<PlayersStats: array<variant>>>')"
    players = (
        f"if(api = '{BOXSCORE}', flatten(array_compact({teams}.PlayersStats)), NULL)"
    )
    levels = f"""map(
        'document', array(struct(1 AS copies, {_layout("doc")} AS layout)),
        'player', {J.let("entries", players, _layout_counts_sql("entries"))})"""
    document_key = [*GAME_KEY, "api"]
    return (
        get_latest_documents(responses)
        .selectExpr(
            *document_key, f"{J.read_document('body', _OBJECT_TYPE, levels)} AS levels"
        )
        .selectExpr(*document_key, "explode(levels) AS (level, layouts)")
        .selectExpr(*document_key, "level", "inline(layouts)")
        .selectExpr(
            *document_key, "level", "copies", "explode(layout) AS (field, json_type)"
        )
        .groupBy(*document_key, "level", "field", "json_type")
        .agg(F.expr("sum(copies) AS occurrences"))
        .groupBy(
            season_suffix("season_code").alias("season_year"),
            "api",
            "level",
            "field",
            "json_type",
        )
        .agg(F.expr("sum(occurrences) AS occurrences"), F.expr("count(*) AS documents"))
    )


def _layout(object_sql: str) -> str:
    """Build SQL for an object's layout: a map from each key to its JSON type."""
    return f"transform_values({object_sql}, (key, value) -> {J.json_type('value')})"


def _layout_counts_sql(array_sql: str) -> str:
    """Build SQL for each `layout` in a VARIANT array and its occurrence count (`copies`).

    Most Boxscore entries share a schema, so only one sample per distinct schema is parsed.
    """
    sample = f"element_at({array_sql}, int(array_position(kinds, kind)))"
    layout = _layout(f"try_variant_get({sample}, '$', '{_OBJECT_TYPE}')")
    count = "size(kinds) - size(array_remove(kinds, kind))"
    return J.let(
        "kinds",
        f"transform({array_sql}, object -> schema_of_variant(object))",
        f"transform(array_distinct(kinds), kind -> struct({count} AS copies, {layout} AS layout))",
    )


def revisions(box_scores: DataFrame, responses: DataFrame) -> DataFrame:
    """Return counts that differ between stored box score rows and the latest responses.

    A `game_player_id` is compared only if it has a single version in each source.
    """
    latest = box_score_rows(parse_games(responses, [HEADER, BOXSCORE]))
    stored_counts, latest_counts = (
        get_consistent_records(
            df, "game_player_id", [f"array({', '.join(COUNT_COLUMNS)}) AS {alias}"]
        )
        for alias, df in (("stored_value", box_scores), ("fresh_value", latest))
    )
    return (
        stored_counts.join(latest_counts, "game_player_id")
        .filter("stored_value != fresh_value")
        .withColumn("field", F.lit(list(COUNT_COLUMNS)))
        .selectExpr(
            "game_player_id", "inline(arrays_zip(field, stored_value, fresh_value))"
        )
        .filter("NOT stored_value <=> fresh_value")
    )
