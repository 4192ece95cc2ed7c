-- uses: box_score_entries
-- Each failed document, with the first reason that applies.
SELECT season_code, game_code, api, status_code,
    CASE
        WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
        WHEN game_id NOT IN (SELECT game_id FROM sound_headers)
            THEN if(api = 'Header', 'bad_shape', 'no_header')
        WHEN api = 'Comparison' AND json_type(doc) <> 'OBJECT' THEN 'bad_shape'
        WHEN api = 'Boxscore' AND (
            game_id NOT IN (SELECT game_id FROM readable_box_scores)
            OR game_id IN (SELECT game_id FROM box_score_entries WHERE NOT sound)) THEN 'bad_shape'
    END AS reason
FROM parsed_documents
WHERE reason IS NOT NULL
