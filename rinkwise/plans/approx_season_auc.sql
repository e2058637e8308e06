-- Exact per-season AUC of stored scores, ties counting half (the approximation's target).
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), ev AS (
  SELECT *, CASE WHEN class = 'goal' THEN 1 ELSE 0 END AS target, goal_probability AS p,
    CASE WHEN strength = '1551' THEN 'fs' WHEN substr(strength, 4, 1) = '1' THEN 'st'
         WHEN substr(strength, 4, 1) = '0' THEN 'en' END AS scope
  FROM cur WHERE class IS NOT NULL AND class <> 'blocked-shot'
), s AS (
  SELECT season_uid, target, p FROM ev WHERE p IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY season_uid ORDER BY p) AS lo,
    count(*) OVER (PARTITION BY season_uid, p) AS tied FROM s
), agg AS (
  SELECT season_uid, count(*) FILTER (WHERE target = 1) AS goals, count(*) FILTER (WHERE target = 0) AS others,
    sum(CASE WHEN target = 1 THEN lo + (tied - 1) / 2.0 ELSE 0 END) AS r
  FROM ranked GROUP BY season_uid
)
SELECT season_uid, ((r - goals * (goals + 1) / 2.0) / (goals * others))::DOUBLE AS auc, goals, others
FROM agg WHERE goals > 0 AND others > 0
