-- uses: readable_box_scores
-- Every player entry in document order. A faulty block stands in as one entry without a place.
WITH blocks AS (
    SELECT * EXCLUDE (doc),
        (doc ->> '$.ByQuarter[0].Team') || '-' || (doc ->> '$.ByQuarter[1].Team') AS game,
        unnest(doc -> '$.Stats[*]') AS block,
        generate_subscripts(json_extract(doc, '$.Stats[*]'), 1) AS block_place
    FROM readable_box_scores
), lists AS (
    SELECT * EXCLUDE (block),
        CASE WHEN json_exists(block, '$.Team') THEN block -> '$.PlayersStats[*]' END AS players
    FROM blocks
), entries AS (
    SELECT * EXCLUDE (players),
        unnest(players) AS entry, generate_subscripts(players, 1) AS entry_place
    FROM lists
    UNION ALL
    SELECT * EXCLUDE (players), NULL, NULL FROM lists WHERE coalesce(len(players), 0) = 0
), checked AS (
    SELECT *, coalesce(
        list_has_all(json_keys(entry), [
            'Player_ID', 'IsStarter', 'IsPlaying', 'Team', 'Dorsal', 'Player', 'Minutes', 'Points',
            'FieldGoalsMade2', 'FieldGoalsAttempted2', 'FieldGoalsMade3', 'FieldGoalsAttempted3',
            'FreeThrowsMade', 'FreeThrowsAttempted', 'OffensiveRebounds', 'DefensiveRebounds',
            'TotalRebounds', 'Assistances', 'Steals', 'Turnovers', 'BlocksFavour', 'BlocksAgainst',
            'FoulsCommited', 'FoulsReceived', 'Valuation', 'Plusminus'])
        AND json_type(entry, '$.Player_ID') = 'VARCHAR'
        AND TRY_CAST(entry -> 'IsStarter' AS DOUBLE) IS NOT NULL
        AND TRY_CAST(entry -> 'IsPlaying' AS DOUBLE) IS NOT NULL, false) AS sound
    FROM entries
)
SELECT *, bool_and(sound) OVER (PARTITION BY game_id ORDER BY block_place, entry_place) AS kept
FROM checked
