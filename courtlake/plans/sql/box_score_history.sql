-- uses: documents_at_moments as latest_responses, flatten_box_score
-- The spans of consecutive moments that hold a row.
WITH held AS (
    SELECT DISTINCT moment, time, next_time, lines.* REPLACE (
        printf('%s_%03d_%s', lines.season_code, game_code, player_id) AS game_player_id,
        printf('%s_%03d', lines.season_code, game_code) AS game_id)
    FROM flatten_box_score AS lines JOIN game_moments ON game_id = moment_id
), spans AS (
    SELECT *, moment - row_number() OVER (PARTITION BY line ORDER BY moment) AS span
    FROM (
        SELECT moment, time, next_time,
            struct_pack(*COLUMNS(* EXCLUDE (moment, time, next_time))) AS line
        FROM held)
)
SELECT unnest(line), min(time) AS valid_from, arg_max_null(next_time, moment) AS valid_to
FROM spans
GROUP BY line, span
