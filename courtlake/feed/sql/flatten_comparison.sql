-- uses: sound_headers
-- The silver row of each Comparison that is an object and has a sound Header.
WITH texts AS (
    SELECT game_id,
        doc ->> 'DefensiveReboundsA' AS defensive_rebounds_a,
        doc ->> 'OffensiveReboundsA' AS offensive_rebounds_a,
        doc ->> 'DefensiveReboundsB' AS defensive_rebounds_b,
        doc ->> 'OffensiveReboundsB' AS offensive_rebounds_b,
        doc ->> 'TurnoversStartersA' AS turnovers_starters_a,
        doc ->> 'TurnoversBenchA' AS turnovers_bench_a,
        doc ->> 'TurnoversStartersB' AS turnovers_starters_b,
        doc ->> 'TurnoversBenchB' AS turnovers_bench_b,
        doc ->> 'StealsStartersA' AS steals_starters_a,
        doc ->> 'StealsBenchA' AS steals_bench_a,
        doc ->> 'StealsStartersB' AS steals_starters_b,
        doc ->> 'StealsBenchB' AS steals_bench_b,
        doc ->> 'AssistsStartersA' AS assists_starters_a,
        doc ->> 'AssistsBenchA' AS assists_bench_a,
        doc ->> 'AssistsStartersB' AS assists_starters_b,
        doc ->> 'AssistsBenchB' AS assists_bench_b,
        doc ->> 'PointsStartersA' AS points_starters_a,
        doc ->> 'PointsBenchA' AS points_bench_a,
        doc ->> 'PointsStartersB' AS points_starters_b,
        doc ->> 'PointsBenchB' AS points_bench_b,
        doc ->> 'maxA' AS max_a, doc ->> 'maxB' AS max_b,
        doc ->> 'maxLeadA' AS max_lead_a, doc ->> 'maxLeadB' AS max_lead_b
    FROM parsed_documents
    WHERE api = 'Comparison' AND json_type(doc) = 'OBJECT'
)
SELECT game_id, round, phase, season_code,
    TRY_CAST(regexp_extract(COLUMNS('_[ab]$'), '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
FROM texts JOIN sound_headers USING (game_id)
