-- uses: box_score_entries
-- The silver row of each player entry ahead of its document's first fault.
WITH texts AS (
    SELECT game_id, game, round, phase, season_code, entry,
        entry ->> 'Points' AS points,
        entry ->> 'FieldGoalsMade2' AS two_points_made,
        entry ->> 'FieldGoalsAttempted2' AS two_points_attempted,
        entry ->> 'FieldGoalsMade3' AS three_points_made,
        entry ->> 'FieldGoalsAttempted3' AS three_points_attempted,
        entry ->> 'FreeThrowsMade' AS free_throws_made,
        entry ->> 'FreeThrowsAttempted' AS free_throws_attempted,
        entry ->> 'OffensiveRebounds' AS offensive_rebounds,
        entry ->> 'DefensiveRebounds' AS defensive_rebounds,
        entry ->> 'TotalRebounds' AS total_rebounds,
        entry ->> 'Assistances' AS assists,
        entry ->> 'Steals' AS steals,
        entry ->> 'Turnovers' AS turnovers,
        entry ->> 'BlocksFavour' AS blocks_favour,
        entry ->> 'BlocksAgainst' AS blocks_against,
        entry ->> 'FoulsCommited' AS fouls_committed,
        entry ->> 'FoulsReceived' AS fouls_received,
        entry ->> 'Valuation' AS valuation,
        entry ->> 'Plusminus' AS plus_minus,
        regexp_replace(entry ->> 'Player_ID', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id
    FROM box_score_entries
    WHERE kept
)
SELECT game_id || '_' || id AS game_player_id, game_id, game, round, phase, season_code,
    id AS player_id,
    CAST(entry -> 'IsStarter' AS DOUBLE) AS is_starter,
    CAST(entry -> 'IsPlaying' AS DOUBLE) AS is_playing,
    entry ->> 'Team' AS team_id, entry ->> 'Dorsal' AS dorsal, entry ->> 'Player' AS player,
    nullif(entry ->> 'Minutes', 'DNP') AS minutes,
    TRY_CAST(regexp_extract(
        COLUMNS(* EXCLUDE (game_id, game, round, phase, season_code, entry, id)),
        '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
FROM texts
