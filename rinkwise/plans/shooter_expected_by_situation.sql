-- Scored shots, goals and expected goals per shooter and game situation, with the name.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), ev AS (
  SELECT *, CASE WHEN class = 'goal' THEN 1 ELSE 0 END AS target, goal_probability AS p,
    CASE WHEN strength = '1551' THEN 'fs' WHEN substr(strength, 4, 1) = '1' THEN 'st'
         WHEN substr(strength, 4, 1) = '0' THEN 'en' END AS scope
  FROM cur WHERE class IS NOT NULL AND class <> 'blocked-shot'
), per AS (
  SELECT athlete_uid, scope, count(*) AS shots, sum(target)::BIGINT AS goals, sum(p) AS expected
  FROM ev WHERE p IS NOT NULL AND athlete_uid IS NOT NULL AND scope IS NOT NULL
  GROUP BY athlete_uid, scope
)
SELECT per.athlete_uid, scope, b.full_name, shots, goals, expected, goals - expected AS goals_above_expected
FROM per LEFT JOIN bios b ON per.athlete_uid = b.athlete_uid
