-- Faceoffs and hits whose current participant rows disagree on place or time.
WITH cf AS (
  SELECT * FROM faceoffs
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence, athlete_uid
                             ORDER BY modified_timestamp DESC) = 1
), ch AS (
  SELECT * FROM hits
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence, athlete_uid
                             ORDER BY modified_timestamp DESC) = 1
), rows AS (
  SELECT 'faceoffs' AS table_name, * FROM cf UNION ALL BY NAME SELECT 'hits' AS table_name, * FROM ch
), proj AS (
  SELECT table_name, season_uid, season_type, game_uid, sequence,
    row(period_number, TRY_CAST(split_part(time_elapsed, ':', 1) AS INTEGER) * 60
        + TRY_CAST(split_part(time_elapsed, ':', 2) AS INTEGER), zone, x, y) AS shape
  FROM rows
)
SELECT table_name, season_uid, season_type, game_uid, sequence,
  count(DISTINCT shape) AS variants, count(*) AS participants
FROM proj GROUP BY ALL HAVING count(DISTINCT shape) >= 2
