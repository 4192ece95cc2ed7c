-- uses: undisputed_comparisons
-- The feed's non-null totals, a row per game, side, unit and stat.
SELECT game_id, split_part(name, '_', 3) AS side, split_part(name, '_', 2) AS unit,
    split_part(name, '_', 1) AS stat, value AS reported
FROM (UNPIVOT undisputed_comparisons ON COLUMNS('_(starters|bench)_'))
