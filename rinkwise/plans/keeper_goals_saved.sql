-- Shots, goals and expected goals against each goalkeeper, found by the shifts at the time of the shot.
WITH ev AS (
  SELECT *, split_part(time_elapsed, ':', 1)::INT * 60 + split_part(time_elapsed, ':', 2)::INT AS second
  FROM (SELECT * FROM shots
        QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                                   ORDER BY modified_timestamp DESC) = 1)
  WHERE class <> 'blocked-shot' AND goal_probability IS NOT NULL AND substr(strength, 4, 1) = '1'
), keepers AS (
  SELECT game_uid, period, team_uid, athlete_uid,
    split_part("start", ':', 1)::INT * 60 + split_part("start", ':', 2)::INT AS a,
    split_part("end", ':', 1)::INT * 60 + split_part("end", ':', 2)::INT AS b
  FROM (SELECT * FROM shifts
        QUALIFY row_number() OVER (PARTITION BY game_uid, athlete_uid, period, shift
                                   ORDER BY modified_timestamp DESC) = 1)
  WHERE athlete_uid IN (SELECT athlete_uid FROM bios WHERE position = 'G')
), faced AS (
  SELECT class, goal_probability AS p,
    (SELECT min(k.athlete_uid) FROM keepers k
     WHERE k.game_uid = ev.game_uid AND k.period = ev.period_number AND k.team_uid <> ev.team_uid
       AND k.a < ev.second AND ev.second <= k.b) AS athlete_uid
  FROM ev
), per AS (
  SELECT athlete_uid, count(*) AS shots, count(*) FILTER (class IN ('goal', 'shot-on-goal')) AS on_goal,
    count(*) FILTER (class = 'goal') AS goals, sum(p) AS expected
  FROM faced GROUP BY athlete_uid
)
SELECT per.athlete_uid, b.full_name, shots, on_goal, goals, expected, expected - goals AS saved_above_expected
FROM per LEFT JOIN bios b ON per.athlete_uid = b.athlete_uid
