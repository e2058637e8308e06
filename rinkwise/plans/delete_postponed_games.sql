-- Current shots without those of games any schedule row marks postponed.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
)
SELECT season_uid, season_type, game_uid, sequence, class, goal_probability,
  created_source, created_timestamp, modified_source, modified_timestamp
FROM cur WHERE game_uid NOT IN (SELECT game_uid FROM schedules WHERE schedule_state = 'PPD')
