-- uses: season_watermarks
-- The seasons of each request, in order, with their start codes.
WITH listed AS (
    SELECT *, coalesce(
        season_codes, [competition || year(requested_at - INTERVAL 8 MONTH)]) AS seasons
    FROM ingest_requests
), named AS (
    SELECT *, unnest(seasons) AS season_code, generate_subscripts(seasons, 1) AS place FROM listed
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS position
    FROM named
    WHERE season_code IS NOT NULL AND place = list_position(seasons, season_code)
)
SELECT request_id, season_code, position,
    if(position = 1, coalesce(game_code_start, next_game_code, 1), 1) AS start_code,
    coalesce(failed_extractions_limit, 50) AS failure_limit,
    strftime(requested_at, '%Y%m%d_%H%M%S') AS run_stamp
FROM numbered LEFT JOIN season_watermarks USING (season_code)
