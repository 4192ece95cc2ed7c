-- uses: undisputed_headers
-- The decided games whose clock or score goes beyond the four quarters.
WITH games AS (
    SELECT game_id, season_code, score_a, score_b,
        CASE WHEN regexp_full_match(game_time, '\d{1,3}:[0-5]\d') THEN
            split_part(game_time, ':', 1)::INT * 60 + split_part(game_time, ':', 2)::INT - 2400
        END AS extra_seconds,
        score_quarter_1_a + score_quarter_2_a + score_quarter_3_a + score_quarter_4_a
            AS regulation_a,
        score_quarter_1_b + score_quarter_2_b + score_quarter_3_b + score_quarter_4_b
            AS regulation_b
    FROM undisputed_headers
    WHERE team_id_a <> team_id_b AND score_a <> score_b
        AND regulation_a IS NOT NULL AND regulation_b IS NOT NULL
)
SELECT game_id, season_code,
    if(extra_seconds >= 0 AND extra_seconds % 300 = 0, extra_seconds // 300, NULL) AS periods,
    regulation_a, regulation_b,
    score_a - regulation_a AS overtime_a, score_b - regulation_b AS overtime_b,
    coalesce(periods > 0, false) AND regulation_a = regulation_b
        AND least(overtime_a, overtime_b) >= 0 AS consistent
FROM games
WHERE extra_seconds > 0 OR overtime_a <> 0 OR overtime_b <> 0
