-- uses: undisputed_headers
-- Each decided game twice, once as each team sees it.
SELECT *, if(home, team_id_a, team_id_b) AS team_id, if(home, team_id_b, team_id_a) AS opponent_id,
    if(home, score_a, score_b) AS points_for, if(home, score_b, score_a) AS points_against,
    points_for - points_against AS margin, margin > 0 AS won
FROM (SELECT *, unnest([true, false]) AS home FROM undisputed_headers)
WHERE team_id_a <> team_id_b AND score_a <> score_b
