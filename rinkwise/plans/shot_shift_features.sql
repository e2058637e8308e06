-- Time on the ice at each shot of the feature rows, by comparing every shot with every shift of its game.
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
  FROM sh
  WHERE team_uid IS NOT NULL AND "start" IS NOT NULL AND "end" IS NOT NULL
    AND athlete_uid NOT IN (SELECT athlete_uid FROM bios WHERE position = 'G')
), f AS (
  SELECT c.*, split_part(time_elapsed, ':', 1)::INT * 60 + split_part(time_elapsed, ':', 2)::INT AS t
  FROM cur c JOIN bios USING (athlete_uid)
  WHERE class IN ('goal', 'shot-on-goal', 'missed-shot') AND shot IS NOT NULL AND strength <> ''
), met AS (
  SELECT f.season_uid, f.season_type, f.game_uid, f.sequence, f.athlete_uid AS shooter, o.athlete_uid,
    o.team_uid = f.team_uid AS ours, f.t - max(a) AS s
  FROM f JOIN out o ON o.game_uid = f.game_uid AND o.period = f.period_number AND a < f.t AND f.t <= b
  WHERE f.team_uid IS NOT NULL
  GROUP BY f.season_uid, f.season_type, f.game_uid, f.sequence, f.athlete_uid, o.athlete_uid, o.team_uid, f.team_uid, f.t
)
SELECT f.season_uid, f.season_type, f.game_uid, f.sequence,
  max(s) FILTER (ours AND met.athlete_uid = shooter)::INT AS shooter_seconds,
  (count(*) FILTER (ours))::INT AS team_skaters, avg(s) FILTER (ours) AS team_seconds,
  (count(*) FILTER (NOT ours))::INT AS opponent_skaters, avg(s) FILTER (NOT ours) AS opponent_seconds
FROM f LEFT JOIN met ON met.season_uid = f.season_uid AND met.season_type = f.season_type
  AND met.game_uid = f.game_uid AND met.sequence = f.sequence
GROUP BY ALL
