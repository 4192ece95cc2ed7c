"""Player entity resolution: choose display names and resolve duplicate or missing IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.analytics.averages import player_averages
from courtlake.functions.dates import competition, season_year
from courtlake.functions.names import abbreviate_given_name, is_full_name, name_key
from courtlake.operators.components import connected_components
from courtlake.operators.frames import union_all
from courtlake.operators.lookup import Lookup
from courtlake.runtime import checkpoint

_ROSTER_ENTRY_COLUMNS = ("season_code", "team_id", "dorsal", "player")
_MISSING_ID_COLUMNS = ("game_player_id", *_ROSTER_ENTRY_COLUMNS)

# Keys for matching a row with no player ID to a person, from most to least reliable.
_MATCH_KEYS = {
    "roster_name_and_dorsal": ("season_code", "team_id", "short_name", "dorsal"),
    "roster_name": ("season_code", "team_id", "name"),
    "competition_name_and_dorsal": ("full_name", "shirt"),
    "roster_dorsal": ("season_code", "team_id", "nameless_dorsal"),
}


def name_variants(box_scores: DataFrame) -> DataFrame:
    """Return players with multiple name spellings and the spelling used in the most games."""
    # The subtotal row (null `player`) counts the player's games across all spellings.
    game_counts = (
        box_scores.filter("player_id != '' AND player IS NOT NULL")
        .groupingSets([["player_id", "player"], ["player_id"]], "player_id", "player")
        .agg(F.expr("count(DISTINCT game_id) AS games"))
    )
    spelling_filter = "FILTER (WHERE player IS NOT NULL)"
    return (
        game_counts.groupBy("player_id")
        .agg(
            F.expr("count(player) AS spellings"),
            F.expr(
                f"min_by(player, (-games, player)) {spelling_filter} AS preferred_name"
            ),
            F.expr(f"max(games) {spelling_filter} AS preferred_games"),
            F.expr("max(games) AS games"),
        )
        .filter("spellings > 1")
    )


def resolve(box_scores: DataFrame) -> DataFrame:
    """Map each player ID, and each row missing one, to a `person_id` and match `method`.

    A person's canonical ID is their earliest player ID. The result has one row per non-empty
    `player_id`, with method `first_id` or `registered_anew`, and one per box score row with an
    empty ID, whose method is the match key used or `unresolved`. Ambiguous matches are ignored.
    """
    entries = checkpoint(_build_roster_entries(box_scores))
    with_id = entries.filter("player_id != ''")
    without_id = entries.filter("player_id = ''")
    canonical_ids = Lookup(
        _resolve_canonical_ids(_find_career_links(_summarise_careers(with_id)))
    )
    identified = canonical_ids.join(with_id, ["player_id"], "left").withColumn(
        "person_id", F.coalesce("person_id", "player_id")
    )
    id_mapping = identified.selectExpr(
        "player_id",
        "person_id",
        "if(person_id = player_id, 'first_id', 'registered_anew') AS method",
    )
    resolved = union_all(
        [id_mapping.distinct(), _resolve_missing_ids(without_id, identified)]
    )
    return resolved.select("player_id", *_MISSING_ID_COLUMNS, "person_id", "method")


def with_person_ids(box_scores: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace each box score `player_id` with its `person_id`, where `resolve` found one."""

    def add_key(df: DataFrame) -> DataFrame:
        row_key = (
            f"if(player_id = '', array({', '.join(_MISSING_ID_COLUMNS)}), array())"
        )
        return df.withColumn("line", F.expr(row_key))

    keys = ["player_id", "line"]
    changes = Lookup(
        add_key(identities.filter("person_id != player_id")).select(*keys, "person_id")
    )
    return (
        changes.join(add_key(box_scores), keys, "left")
        .withColumn("player_id", F.coalesce("person_id", "player_id"))
        .select(*box_scores.columns)
    )


def averages_per_person(box_scores: DataFrame) -> DataFrame:
    """Compute the gold averages per `person_id` instead of per `player_id`.

    Gold groups all of a season's rows with no ID as one player. Here those rows are attributed
    to their matched person, and re-registered IDs are merged into the earlier ID.
    """
    averages = player_averages(with_person_ids(box_scores, resolve(box_scores)))
    return averages.withColumnRenamed("player_id", "person_id")


def _build_roster_entries(box_scores: DataFrame) -> DataFrame:
    """Return each ID's distinct roster entries and when they were first and last seen.

    Rows with no ID are kept separate by `game_player_id`.
    """
    name = F.col("name")
    # Different players often share a name and jersey number, so scope the number to a competition.
    jersey_key = F.concat(
        competition("season_code"), F.lit(" "), F.expr("nullif(dorsal, '')")
    )
    # Pack season year and round into one non-negative sort key, ordered by year, then round.
    season_offset = season_year("season_code").cast("bigint") * 2**32 + 2**31
    return (
        box_scores.withColumn(
            "game_player_id", F.expr("if(player_id = '', game_player_id, NULL)")
        )
        .groupBy("player_id", *_MISSING_ID_COLUMNS)
        .agg(
            F.expr("count(*) AS lines"),
            (season_offset + F.min("round")).alias("first_seen"),
            (season_offset + F.max("round")).alias("last_seen"),
        )
        .withColumn("name", name_key("player"))
        .withColumn("full_name", F.when(is_full_name(name), name))
        .withColumn("short_name", abbreviate_given_name(name))
        .withColumn("shirt", jersey_key)
    )


def _summarise_careers(entries: DataFrame) -> DataFrame:
    """Return each ID's usual full name and its first and last appearance (time, team, jersey)."""

    def build_value_sql(aggregate: str, column: str, order_by: str) -> str:
        return f"{aggregate}({column}, ({order_by}, {column})) FILTER (WHERE {column} != '')"

    def build_appearance_sql(aggregate: str, time_column: str) -> str:
        return f"""struct(
            {aggregate}({time_column}) AS moment,
            {build_value_sql(f"{aggregate}_by", "team_id", time_column)} AS team_id,
            {build_value_sql(f"{aggregate}_by", "shirt", time_column)} AS shirt)"""

    return (
        entries.filter("first_seen IS NOT NULL")
        .groupBy("player_id")
        .agg(
            F.expr(f"{build_value_sql('max_by', 'full_name', 'lines')} AS name"),
            F.expr(f"{build_appearance_sql('min', 'first_seen')} AS debut"),
            F.expr(f"{build_appearance_sql('max', 'last_seen')} AS farewell"),
        )
        .filter("name IS NOT NULL")
    )


def _find_career_links(careers: DataFrame) -> DataFrame:
    """Return one-to-one career pairs in which `later` continues `earlier`.

    To avoid pairwise comparison of players with the same name, first and last appearances are
    ordered in time per name and team, and per name and jersey. A link is a first appearance
    directly after a last appearance, where neither coincides with another career's event in
    the same partition.
    """
    partition_keys = ["name", "clue", "value"]
    events = (
        careers.selectExpr(
            "name",
            "format_string('%014d:%s', debut.moment, player_id) AS career",
            "stack(2, true, debut, false, farewell) AS (is_debut, event)",
        )
        .selectExpr(
            "*",
            "stack(2, 'team', event.team_id, 'shirt', event.shirt) AS (clue, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy(*partition_keys, "event.moment")
        .agg(
            F.expr(
                "if(min(career) = max(career) AND any(is_debut), min(career), NULL) AS later"
            ),
            F.expr(
                "if(min(career) = max(career) AND any(!is_debut), min(career), NULL) AS left"
            ),
        )
    )
    links = (
        events.withColumn(
            "earlier",
            F.lag("left").over(Window.partitionBy(*partition_keys).orderBy("moment")),
        )
        .select("earlier", "later")
        .dropna()
        .distinct()
    )
    link_counts = [
        F.count("*").over(Window.partitionBy(column)) for column in ("earlier", "later")
    ]
    return (
        links.withColumn("rivals", F.greatest(*link_counts))
        .filter("rivals = 1")
        .drop("rivals")
    )


def _resolve_canonical_ids(career_links: DataFrame) -> DataFrame:
    """Map each linked ID to the earliest ID in its connected component.

    Career labels start with the first appearance time, so the minimum label is the earliest.
    """
    return connected_components(career_links).selectExpr(
        "substring(node, instr(node, ':') + 1) AS player_id",
        "substring(component, instr(component, ':') + 1) AS person_id",
    )


def _resolve_missing_ids(without_id: DataFrame, identified: DataFrame) -> DataFrame:
    """Match each row with no ID to a person using its highest-priority unambiguous match key."""
    match_key_structs = ", ".join(
        f"struct({rank} AS rank, '{method}' AS method, array({', '.join(columns)}) AS clue)"
        for rank, (method, columns) in enumerate(_MATCH_KEYS.items())
    )

    def explode_match_keys(df: DataFrame, fallback_jersey_sql: str) -> DataFrame:
        prepared = df.withColumn("nameless_dorsal", F.expr(fallback_jersey_sql))
        return prepared.selectExpr("*", f"inline(array({match_key_structs}))")

    # Match on jersey number alone only if the row has no name that could contradict it.
    unmatched = explode_match_keys(without_id, "if(name IS NULL, dorsal, NULL)")
    join_keys = ["rank", "clue"]
    lookup_keys = Lookup(
        unmatched.filter("forall(clue, part -> part != '')")
        .select(*join_keys)
        .distinct()
    )
    matches = (
        lookup_keys.join(
            explode_match_keys(identified, "dorsal"), join_keys, "left_semi"
        )
        .groupBy(*join_keys)
        .agg(
            F.expr(
                "if(min(person_id) = max(person_id), min(person_id), NULL) AS person_id"
            )
        )
    )
    matched_filter = "FILTER (WHERE person_id IS NOT NULL)"
    return (
        Lookup(matches)
        .join(unmatched, join_keys, "left")
        .groupBy("player_id", *_MISSING_ID_COLUMNS)
        .agg(
            F.expr(f"min_by(person_id, rank) {matched_filter} AS person_id"),
            F.expr(
                f"coalesce(min_by(method, rank) {matched_filter}, 'unresolved') AS method"
            ),
        )
    )
