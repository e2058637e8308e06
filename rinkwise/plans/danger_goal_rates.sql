-- Goal rate, mean stored score and scored count per feed danger label over the judged shots.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
)
SELECT danger, count(*) AS rows,
  count(*) FILTER (WHERE class = 'goal') AS goals,
  (count(*) FILTER (WHERE class = 'goal') / count(*))::DOUBLE AS goal_rate,
  avg(goal_probability) AS mean_probability,
  count(goal_probability) AS scored
FROM cur WHERE class IS NOT NULL AND class <> 'blocked-shot'
GROUP BY danger
