-- Once every version has streamed in: the latest version per event key.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
)
SELECT season_uid, season_type, game_uid, sequence, class, shot, strength, x, y, goal_probability,
  modified_source, modified_timestamp
FROM cur
