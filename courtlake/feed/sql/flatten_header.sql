-- uses: sound_headers
-- The silver row of each sound Header.
WITH texts AS (
    SELECT game_id,
        (doc ->> 'CodeTeamA') || '-' || (doc ->> 'CodeTeamB') AS game,
        array_to_string(list_reverse(string_split(doc ->> 'Date', '/')), '-') AS date,
        round, phase, season_code,
        doc ->> 'ScoreA' AS score_a, doc ->> 'ScoreB' AS score_b,
        doc ->> 'TeamA' AS team_a, doc ->> 'TeamB' AS team_b,
        doc ->> 'CodeTeamA' AS team_id_a, doc ->> 'CodeTeamB' AS team_id_b,
        doc ->> 'CoachA' AS coach_a, doc ->> 'CoachB' AS coach_b,
        doc ->> 'GameTime' AS game_time, doc ->> 'RemainingPartialTime' AS remaining_partial_time,
        doc ->> 'Referee1' AS referee_1, doc ->> 'Referee2' AS referee_2,
        doc ->> 'Referee3' AS referee_3,
        doc ->> 'Stadium' AS stadium, doc ->> 'Capacity' AS capacity, doc ->> 'wid' AS w_id,
        doc ->> 'FoultsA' AS fouls_a, doc ->> 'FoultsB' AS fouls_b,
        doc ->> 'TimeoutsA' AS timeouts_a, doc ->> 'TimeoutsB' AS timeouts_b,
        doc ->> 'ScoreQuarter1A' AS score_quarter_1_a,
        doc ->> 'ScoreQuarter1B' AS score_quarter_1_b,
        doc ->> 'ScoreQuarter2A' AS score_quarter_2_a,
        doc ->> 'ScoreQuarter2B' AS score_quarter_2_b,
        doc ->> 'ScoreQuarter3A' AS score_quarter_3_a,
        doc ->> 'ScoreQuarter3B' AS score_quarter_3_b,
        doc ->> 'ScoreQuarter4A' AS score_quarter_4_a,
        doc ->> 'ScoreQuarter4B' AS score_quarter_4_b
    FROM sound_headers
)
SELECT game_id, game, date, round, phase, season_code,
    TRY_CAST(regexp_extract(COLUMNS('^score_.$'), '^(-?\d+)(\.0+)?$', 1) AS BIGINT),
    COLUMNS('^(team_|coach_|game_time|remaining_|referee_|stadium|capacity|w_id)'),
    TRY_CAST(regexp_extract(COLUMNS('fouls|timeouts|quarter'), '^(-?\d+)(\.0+)?$', 1) AS BIGINT),
    NULL::BIGINT AS score_extra_time_1_a, NULL::BIGINT AS score_extra_time_1_b,
    NULL::BIGINT AS score_extra_time_2_a, NULL::BIGINT AS score_extra_time_2_b,
    NULL::BIGINT AS score_extra_time_3_a, NULL::BIGINT AS score_extra_time_3_b,
    NULL::BIGINT AS score_extra_time_4_a, NULL::BIGINT AS score_extra_time_4_b
FROM texts
