-- The score of each game with several versions, by the first evidence that leaves only one.
WITH summed AS (
    SELECT game_id, team_id, sum(points) AS points FROM (SELECT DISTINCT * FROM box_scores)
    GROUP BY ALL
), versions AS (
    SELECT h.game_id,
        CASE WHEN score_a + score_b IS NOT NULL THEN [score_a, score_b] END AS score,
        score_a = a.points AND score_b = b.points AS adds_up,
        CASE WHEN score IS NOT NULL AND regexp_full_match(game_time, '\d{1,3}:[0-5]\d')
            THEN replace(game_time, ':', '')::INT
        END AS clock
    FROM (SELECT DISTINCT * FROM game_headers) AS h
    LEFT JOIN summed AS a ON a.game_id = h.game_id AND a.team_id = team_id_a
    LEFT JOIN summed AS b ON b.game_id = h.game_id AND b.team_id = team_id_b
), games AS (
    SELECT game_id, count(*) AS versions,
        list(DISTINCT score) FILTER (score IS NOT NULL) AS known,
        list(DISTINCT score) FILTER (adds_up) AS summed_up,
        list(DISTINCT score) FILTER (clock = latest) AS final
    FROM (SELECT *, max(clock) OVER (PARTITION BY game_id) AS latest FROM versions)
    GROUP BY game_id
    HAVING count(*) > 1
), settled AS (
    SELECT game_id, versions, CASE
        WHEN len(known) = 1 THEN {'score': known[1], 'evidence': 'agreed'}
        WHEN len(summed_up) = 1 THEN {'score': summed_up[1], 'evidence': 'box_score'}
        WHEN len(final) = 1 THEN {'score': final[1], 'evidence': 'game_clock'}
    END AS verdict
    FROM games
)
SELECT game_id, versions, verdict.score[1] AS score_a, verdict.score[2] AS score_b,
    coalesce(verdict.evidence, 'unsettled') AS evidence
FROM settled
