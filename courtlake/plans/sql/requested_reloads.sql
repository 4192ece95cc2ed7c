-- uses: plan_ingest_requests
-- A load plan: each season of the latest request that has a start code.
SELECT season_code, request_id, start_code, failure_limit
FROM plan_ingest_requests JOIN ingest_requests USING (request_id)
WHERE game_code_start IS NOT NULL
QUALIFY request_id = max(request_id) OVER (PARTITION BY season_code)
