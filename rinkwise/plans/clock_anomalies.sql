-- Timeline rows whose clock runs backwards from the event before them, per season.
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
), context AS (
  SELECT *,
    lag(time_elapsed) OVER w AS prev_time_elapsed,
    lag(event_type) OVER w AS prev_event_type,
    lag(zone) OVER w AS prev_zone,
    lag(x) OVER w AS prev_x,
    lag(y) OVER w AS prev_y
  FROM timeline
  WINDOW w AS (PARTITION BY season_uid, season_type, game_uid, period_number
               ORDER BY sequence, event_type NULLS LAST, zone NULLS LAST, x NULLS LAST,
                        y NULLS LAST, time_elapsed NULLS LAST)
)
SELECT season_uid, count(*) AS events,
  count(*) FILTER (WHERE time_elapsed < prev_time_elapsed) AS backwards,
  count(*) FILTER (WHERE time_elapsed < prev_time_elapsed
                   AND event_type IN ('goal', 'shot-on-goal', 'missed-shot')) AS negative_gap_shots
FROM context GROUP BY season_uid
