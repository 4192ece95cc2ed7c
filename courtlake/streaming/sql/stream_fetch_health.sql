-- The feed's answers per hour and api.
SELECT left(ingestion_time, 11) AS run_hour, api, count(*) AS responses,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code NOT IN (200, 429)) AS other_errors,
    count(*) FILTER (status_code = 200 AND coalesce(body, '') = '') AS empty_bodies
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
