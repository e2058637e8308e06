-- The ten-column timeline: current faceoffs and hits collapsed to distinct
-- projections, current possessions and all current shots as they are.
WITH cur_shots AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), cur_faceoffs AS (
  SELECT * FROM faceoffs
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence, athlete_uid
                             ORDER BY modified_timestamp DESC) = 1
), cur_hits AS (
  SELECT * FROM hits
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence, athlete_uid
                             ORDER BY modified_timestamp DESC) = 1
), cur_possessions AS (
  SELECT * FROM possessions
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence, athlete_uid
                             ORDER BY modified_timestamp DESC) = 1
), timeline AS (
  SELECT DISTINCT season_uid, season_type, game_uid, period_number,
    TRY_CAST(split_part(time_elapsed, ':', 1) AS INTEGER) * 60
      + TRY_CAST(split_part(time_elapsed, ':', 2) AS INTEGER) AS time_elapsed,
    sequence, 'faceoff' AS event_type, zone, x, y
  FROM cur_faceoffs
  UNION ALL
  SELECT DISTINCT season_uid, season_type, game_uid, period_number,
    TRY_CAST(split_part(time_elapsed, ':', 1) AS INTEGER) * 60
      + TRY_CAST(split_part(time_elapsed, ':', 2) AS INTEGER),
    sequence, 'hit', zone, x, y
  FROM cur_hits
  UNION ALL
  SELECT season_uid, season_type, game_uid, period_number,
    TRY_CAST(split_part(time_elapsed, ':', 1) AS INTEGER) * 60
      + TRY_CAST(split_part(time_elapsed, ':', 2) AS INTEGER),
    sequence, class, zone, x, y
  FROM cur_possessions
  UNION ALL
  SELECT season_uid, season_type, game_uid, period_number,
    TRY_CAST(split_part(time_elapsed, ':', 1) AS INTEGER) * 60
      + TRY_CAST(split_part(time_elapsed, ':', 2) AS INTEGER),
    sequence, class, zone, x, y
  FROM cur_shots
)
SELECT * FROM timeline
