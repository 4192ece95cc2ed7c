-- uses: parsed_documents
-- The Headers that give a silver row, with the normal forms of their phase.
SELECT season_code, game_code, game_id, doc,
    TRY_CAST(regexp_extract(doc ->> 'Round', '^\s*(-?\d+)(\.0+)?\s*$', 1) AS INT) AS round,
    doc ->> 'Phase' AS raw_phase,
    upper(array_to_string(string_split(raw_phase, ' ')[1:2], '')) AS phase,
    array_to_string(list_transform(
        string_split(lower(raw_phase), ' ')[1:2], lambda word: upper(word[1]) || word[2:]), ''
    ) AS label,
    CASE
        WHEN label LIKE 'Reg%' THEN 'regular_season'
        WHEN label LIKE 'Last32%' THEN 'top32'
        WHEN regexp_matches(label, '^(Top|Last16|Eight)') THEN 'top16'
        WHEN label LIKE 'Play%' THEN 'playoff'
        WHEN label LIKE 'FinalFour%' THEN 'final_four'
        WHEN label LIKE 'Quarter%' THEN 'quarter_finals'
        WHEN label LIKE 'Semi%' THEN 'semi_finals'
        WHEN label LIKE 'Finals%' THEN 'finals'
        ELSE 'unknown'
    END AS bucket
FROM parsed_documents
WHERE api = 'Header' AND round IS NOT NULL AND json_type(doc, '$.Phase') = 'VARCHAR'
    AND json_type(doc, '$.Date') = 'VARCHAR' AND len(string_split(doc ->> 'Date', '/')) >= 3
