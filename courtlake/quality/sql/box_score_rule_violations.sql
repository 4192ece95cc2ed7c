-- The distinct rows that break each arithmetic rule, per line.
WITH broken AS (
    SELECT game_player_id, unnest([
        if(least(*COLUMNS('points|throws|rebounds|assists|steals|turnovers|blocks|fouls')) < 0,
            'negative_count', NULL),
        if(two_points_made > two_points_attempted OR three_points_made > three_points_attempted
            OR free_throws_made > free_throws_attempted, 'made_over_attempted', NULL),
        if(points <> 2 * two_points_made + 3 * three_points_made + free_throws_made,
            'points_sum', NULL),
        if(total_rebounds <> offensive_rebounds + defensive_rebounds, 'rebounds_sum', NULL)
    ]) AS rule
    FROM (SELECT DISTINCT * FROM box_scores)
)
SELECT game_player_id, rule, count(*) AS bad_rows FROM broken WHERE rule IS NOT NULL GROUP BY ALL
