-- Shot attempts by outcome per season and situation.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
)
SELECT season_uid,
  CASE WHEN strength = '1551' THEN 'fs' WHEN substr(strength, 4, 1) = '1' THEN 'st'
       WHEN substr(strength, 4, 1) = '0' THEN 'en' ELSE 'unknown' END AS situation,
  count(*) AS attempts,
  count(*) FILTER (WHERE class = 'goal') AS goals,
  count(*) FILTER (WHERE class = 'shot-on-goal') AS on_goal,
  count(*) FILTER (WHERE class = 'missed-shot') AS missed,
  count(*) FILTER (WHERE class = 'blocked-shot') AS blocked
FROM cur GROUP BY ALL
