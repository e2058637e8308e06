-- Per-season totals over the latest version of each event key.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
)
SELECT season_uid, count(*) AS attempts, count(*) FILTER (WHERE class = 'goal') AS goals,
  coalesce(sum(goal_probability), 0.0) AS expected, count(goal_probability) AS scored
FROM cur GROUP BY season_uid
