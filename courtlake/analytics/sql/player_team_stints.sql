-- Each unbroken spell of a player with one team.
WITH appearances AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id, season_code ORDER BY round, game_id, team_id) AS place
    FROM (SELECT DISTINCT player_id, season_code, round, game_id, team_id FROM box_scores)
    WHERE player_id <> '' AND team_id IS NOT NULL
), spells AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY player_id, season_code, team_id ORDER BY place) AS games_elsewhere
    FROM appearances
)
SELECT player_id, season_code, (row_number() OVER season)::INT AS stint, team_id,
    min(round) AS first_round, max(round) AS last_round, count(*) AS games,
    lag(team_id) OVER season AS previous_team_id
FROM spells
GROUP BY player_id, season_code, team_id, games_elsewhere
WINDOW season AS (PARTITION BY player_id, season_code ORDER BY min(place))
