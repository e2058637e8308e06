-- Goals and expected goals for and against per scheduled game and team.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), ev AS (
  SELECT *, CASE WHEN class = 'goal' THEN 1 ELSE 0 END AS target, goal_probability AS p,
    CASE WHEN strength = '1551' THEN 'fs' WHEN substr(strength, 4, 1) = '1' THEN 'st'
         WHEN substr(strength, 4, 1) = '0' THEN 'en' END AS scope
  FROM cur WHERE class IS NOT NULL AND class <> 'blocked-shot'
), sched AS (
  SELECT * FROM schedules
  QUALIFY row_number() OVER (PARTITION BY game_uid, team_uid ORDER BY modified_timestamp DESC) = 1
), per AS (
  SELECT game_uid, team_uid, sum(target) AS goals, sum(p) AS expected FROM ev GROUP BY ALL
), mine AS (
  SELECT s.game_uid, s.team_uid, s.season_uid, s.season_type,
    coalesce(per.goals, 0) AS gf, coalesce(per.expected, 0.0) AS xf
  FROM sched s LEFT JOIN per ON s.game_uid = per.game_uid AND s.team_uid = per.team_uid
)
SELECT game_uid, team_uid, season_uid, season_type, gf::BIGINT AS goals_for, xf AS expected_for,
  (sum(gf) OVER (PARTITION BY game_uid) - gf)::BIGINT AS goals_against,
  sum(xf) OVER (PARTITION BY game_uid) - xf AS expected_against
FROM mine
