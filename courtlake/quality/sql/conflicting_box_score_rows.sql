-- The lines with several versions, and the columns in which those differ.
WITH versions AS (
    SELECT game_player_id, list(to_json(line)) AS lines,
        min(points) AS min_points, max(points) AS max_points
    FROM (SELECT DISTINCT * FROM box_scores) AS line
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT game_player_id, len(lines) AS versions,
    array_to_string(list_filter(json_keys(lines[1]), lambda name: list_unique(list_transform(
        lines, lambda line: [json_extract_string(line, name)])) > 1), ',') AS differing_columns,
    min_points, max_points
FROM versions
