-- uses: sound_headers
-- The Boxscores that have a sound Header and the outer form of a box score.
SELECT game_id, h.round, h.phase, h.season_code, d.doc
FROM parsed_documents AS d JOIN sound_headers AS h USING (game_id)
WHERE api = 'Boxscore' AND json_type(d.doc, '$.Stats') = 'ARRAY'
    AND json_exists(d.doc, '$.ByQuarter[0].Team') AND json_exists(d.doc, '$.ByQuarter[1].Team')
