-- Eligible-class shots per season without a known shooter.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), rows AS (
  SELECT c.season_uid, c.athlete_uid, b.athlete_uid AS known
  FROM cur c LEFT JOIN bios b ON c.athlete_uid = b.athlete_uid
  WHERE c.class IN ('goal', 'shot-on-goal', 'missed-shot')
)
SELECT season_uid, count(*) AS rows,
  count(*) FILTER (WHERE athlete_uid IS NULL) AS null_shooter,
  count(*) FILTER (WHERE athlete_uid IS NOT NULL AND known IS NULL) AS unknown_shooter,
  count(DISTINCT athlete_uid) FILTER (WHERE athlete_uid IS NOT NULL AND known IS NULL) AS unknown_athletes
FROM rows GROUP BY season_uid
