-- Stored scores against observed goal rates in ten score bands per season.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), ev AS (
  SELECT *, CASE WHEN class = 'goal' THEN 1 ELSE 0 END AS target, goal_probability AS p,
    CASE WHEN strength = '1551' THEN 'fs' WHEN substr(strength, 4, 1) = '1' THEN 'st'
         WHEN substr(strength, 4, 1) = '0' THEN 'en' END AS scope
  FROM cur WHERE class IS NOT NULL AND class <> 'blocked-shot'
), banded AS (
  SELECT season_uid, least(floor(10 * p), 9)::INTEGER AS band, target, p FROM ev WHERE p IS NOT NULL
)
SELECT season_uid, band, count(*) AS rows, sum(target)::BIGINT AS goals, avg(p) AS mean_score,
  avg(target)::DOUBLE AS goal_rate
FROM banded GROUP BY ALL
