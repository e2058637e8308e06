-- Scheduled games against games with shot events, per season.
WITH sg AS (
  SELECT season_uid, game_uid, bool_or(coalesce(schedule_state = 'PPD', FALSE)) AS ppd
  FROM schedules GROUP BY ALL
), hg AS (
  SELECT DISTINCT season_uid, game_uid FROM shots
), s_side AS (
  SELECT season_uid, count(*) AS scheduled,
    count(*) FILTER (WHERE game_uid NOT IN (SELECT game_uid FROM hg)) AS scheduled_without_shots,
    count(*) FILTER (WHERE ppd) AS postponed
  FROM sg GROUP BY season_uid
), h_side AS (
  SELECT season_uid, count(*) AS with_shots,
    count(*) FILTER (WHERE game_uid NOT IN (SELECT game_uid FROM sg)) AS shots_without_schedule
  FROM hg GROUP BY season_uid
)
SELECT coalesce(s.season_uid, h.season_uid) AS season_uid,
  coalesce(scheduled, 0) AS scheduled, coalesce(with_shots, 0) AS with_shots,
  coalesce(scheduled_without_shots, 0) AS scheduled_without_shots,
  coalesce(shots_without_schedule, 0) AS shots_without_schedule,
  coalesce(postponed, 0) AS postponed
FROM s_side s FULL JOIN h_side h ON s.season_uid = h.season_uid
