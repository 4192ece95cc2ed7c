-- uses: failed_documents
-- The fate of each Boxscore with a sound Header in an all-or-nothing load.
SELECT game_id, reason IS NULL AS accepted,
    count(*) FILTER (kept AND reason IS NULL) AS rows_loaded,
    count(*) FILTER (kept AND reason IS NOT NULL) AS rows_withheld,
    (min(block_place) FILTER (NOT sound))::INT AS fault_block,
    (first(entry_place ORDER BY block_place, entry_place) FILTER (NOT sound))::INT AS fault_entry
FROM parsed_documents
LEFT JOIN failed_documents USING (season_code, game_code, api)
LEFT JOIN box_score_entries USING (game_id)
WHERE api = 'Boxscore' AND game_id IN (SELECT game_id FROM sound_headers)
GROUP BY game_id, reason
