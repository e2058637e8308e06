-- Seconds, goals and expected goals with each player on the ice, second by second and shot by shot.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), sh AS (
  SELECT * FROM shifts
  QUALIFY row_number() OVER (PARTITION BY game_uid, athlete_uid, period, shift
                             ORDER BY modified_timestamp DESC) = 1
), out AS (
  SELECT game_uid, period, team_uid, athlete_uid,
    split_part("start", ':', 1)::INT * 60 + split_part("start", ':', 2)::INT AS a,
    split_part("end", ':', 1)::INT * 60 + split_part("end", ':', 2)::INT AS b
  FROM sh WHERE team_uid IS NOT NULL AND "start" IS NOT NULL AND "end" IS NOT NULL
), seconds AS (
  SELECT DISTINCT game_uid, period, team_uid, athlete_uid, unnest(range(a + 1, b + 1)) AS second
  FROM out WHERE a < b
), ev AS (
  SELECT game_uid, period_number, team_uid, goal_probability AS p, (class = 'goal')::INT AS goal,
    split_part(time_elapsed, ':', 1)::INT * 60 + split_part(time_elapsed, ':', 2)::INT AS second
  FROM cur
  WHERE class IS NOT NULL AND class <> 'blocked-shot' AND goal_probability IS NOT NULL AND team_uid IS NOT NULL
), games AS (
  SELECT game_uid, max(season_uid) AS season_uid FROM schedules GROUP BY game_uid
), met AS (
  SELECT s.game_uid, s.team_uid, s.athlete_uid,
    sum(CASE WHEN e.team_uid = s.team_uid THEN goal ELSE 0 END) AS gf,
    sum(CASE WHEN e.team_uid = s.team_uid THEN p ELSE 0 END) AS xf,
    sum(CASE WHEN e.team_uid = s.team_uid THEN 0 ELSE goal END) AS ga,
    sum(CASE WHEN e.team_uid = s.team_uid THEN 0 ELSE p END) AS xa
  FROM seconds s JOIN ev e ON e.game_uid = s.game_uid AND e.period_number = s.period AND e.second = s.second
  GROUP BY ALL
), per AS (
  SELECT game_uid, team_uid, athlete_uid, count(*) AS seconds FROM seconds GROUP BY ALL
), total AS (
  SELECT g.season_uid, per.team_uid, per.athlete_uid, count(*) AS games, sum(seconds)::BIGINT AS seconds,
    coalesce(sum(gf), 0)::BIGINT AS goals_for, coalesce(sum(xf), 0) AS expected_for,
    coalesce(sum(ga), 0)::BIGINT AS goals_against, coalesce(sum(xa), 0) AS expected_against
  FROM per JOIN games g ON g.game_uid = per.game_uid
  LEFT JOIN met ON met.game_uid = per.game_uid AND met.team_uid = per.team_uid
    AND met.athlete_uid IS NOT DISTINCT FROM per.athlete_uid
  GROUP BY ALL
)
SELECT season_uid, team_uid, t.athlete_uid, b.full_name, games, seconds, goals_for, expected_for,
  goals_against, expected_against, expected_for / nullif(expected_for + expected_against, 0) AS expected_share
FROM total t LEFT JOIN bios b ON b.athlete_uid = t.athlete_uid
