-- Period, clock, home side and lead of each feature row; the lead counts the goals before it one by one.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
)
SELECT s.season_uid, s.season_type, s.game_uid, s.sequence, s.period_number AS period,
  split_part(s.time_remaining, ':', 1)::INT * 60 + split_part(s.time_remaining, ':', 2)::INT AS seconds_left,
  s.home::INT AS home,
  CASE WHEN s.team_uid IS NOT NULL THEN (
    SELECT coalesce(sum(CASE WHEN g.team_uid = s.team_uid THEN 1 ELSE -1 END), 0) FROM cur g
    WHERE g.class = 'goal' AND g.team_uid IS NOT NULL AND g.season_uid = s.season_uid
      AND g.season_type = s.season_type AND g.game_uid = s.game_uid AND g.sequence < s.sequence
  ) END::INT AS lead
FROM cur s JOIN bios USING (athlete_uid)
WHERE s.class IN ('goal', 'shot-on-goal', 'missed-shot') AND s.shot IS NOT NULL AND s.strength <> ''
