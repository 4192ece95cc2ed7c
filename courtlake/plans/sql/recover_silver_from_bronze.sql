-- uses: stored_documents as latest_responses, sound_headers as loaded_games, silver_after_load
-- The games that gain rows when bronze is replayed.
SELECT table_name, game_id,
    count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (NOT was_stored) AS rows_added
FROM silver_after_load
GROUP BY ALL
HAVING rows_added > 0
