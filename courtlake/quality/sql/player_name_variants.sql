-- The players with several spellings, and the spelling of the most games.
WITH weighted AS (
    SELECT player_id, player, game_id,
        count(DISTINCT game_id) OVER (PARTITION BY player_id, player) AS weight
    FROM box_scores
    WHERE player_id <> '' AND player IS NOT NULL
)
SELECT player_id, count(DISTINCT player) AS spellings,
    first(player ORDER BY weight DESC, player) AS preferred_name, max(weight) AS preferred_games,
    count(DISTINCT game_id) AS games
FROM weighted
GROUP BY ALL
HAVING spellings > 1
