-- Each player's group, found by passing the least id along rosters until nothing changes.
WITH RECURSIVE rosters AS (
    SELECT DISTINCT player_id, min(player_id) OVER (PARTITION BY season_code, team_id) AS captain
    FROM box_scores
    WHERE player_id <> '' AND team_id IS NOT NULL
), links (player_id, mate) AS (
    SELECT *
    FROM (SELECT player_id, captain FROM rosters UNION SELECT captain, player_id FROM rosters)
), labels (player_id, group_id) USING KEY (player_id) AS (
    SELECT DISTINCT player_id, player_id FROM rosters
    UNION ALL
    SELECT links.mate, min(changed.group_id)
    FROM labels AS changed
    JOIN links USING (player_id)
    JOIN recurring.labels AS known ON known.player_id = links.mate
    WHERE changed.group_id < known.group_id
    GROUP BY links.mate
)
SELECT player_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
