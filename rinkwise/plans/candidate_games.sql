-- Games holding a model-eligible shot with a known strength.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
)
SELECT DISTINCT game_uid, season_uid FROM cur
WHERE class IN ('goal', 'shot-on-goal', 'missed-shot') AND shot IS NOT NULL
  AND strength IS NOT NULL AND strength <> ''
