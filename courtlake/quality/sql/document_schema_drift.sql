-- uses: parsed_documents
-- The keys and JSON types of documents and player entries, per season year and api.
WITH objects AS (
    SELECT season_code, game_id, api, 'document' AS level, doc AS object FROM parsed_documents
    UNION ALL
    SELECT season_code, game_id, api, 'player', unnest(doc -> '$.Stats[*].PlayersStats[*]')
    FROM parsed_documents
    WHERE api = 'Boxscore'
), members AS (
    SELECT * EXCLUDE (object), unnest(json_keys(object)) AS field,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT right(season_code, 4) AS season_year, api, level, field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT game_id) AS documents
FROM members
GROUP BY ALL
