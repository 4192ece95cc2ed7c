-- uses: paired_documents as latest_responses, flatten_box_score
-- Silver after each game's newest faultless pairing with entries has replaced its rows.
WITH fresh AS (
    SELECT DISTINCT lines.* REPLACE (printf('%s_%03d', lines.season_code, game_code) AS game_id)
    FROM flatten_box_score AS lines
    JOIN document_pairings AS pairings ON game_id = printf('%s_%03d', pairings.season_code, pairing)
    WHERE game_id NOT IN (SELECT game_id FROM box_score_entries WHERE NOT sound)
    QUALIFY pairing = min(pairing) OVER (PARTITION BY lines.season_code, game_code)
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM box_scores ANTI JOIN fresh USING (game_id)
