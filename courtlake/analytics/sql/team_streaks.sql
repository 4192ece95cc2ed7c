-- uses: team_results
-- Runs of wins and losses, read from each team's season spelt as W and L.
WITH seasons AS (
    SELECT season_code, team_id, string_agg(if(won, 'W', 'L'), '' ORDER BY round, game_id) AS form
    FROM team_results
    GROUP BY ALL
)
SELECT season_code, team_id, length(form) AS games,
    length(list_max(string_split(form, 'L'))) AS longest_win_streak,
    length(list_max(string_split(form, 'W'))) AS longest_loss_streak,
    length(rtrim(form, 'L')) - length(rtrim(form, 'W')) AS current_streak
FROM seasons
