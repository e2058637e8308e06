-- Scored evaluation shots by actual goal and stored score above one half.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), ev AS (
  SELECT *, CASE WHEN class = 'goal' THEN 1 ELSE 0 END AS target, goal_probability AS p,
    CASE WHEN strength = '1551' THEN 'fs' WHEN substr(strength, 4, 1) = '1' THEN 'st'
         WHEN substr(strength, 4, 1) = '0' THEN 'en' END AS scope
  FROM cur WHERE class IS NOT NULL AND class <> 'blocked-shot'
), cells AS (
  SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted)
), scored AS (
  SELECT target AS actual, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS predicted FROM ev WHERE p IS NOT NULL
)
SELECT c.actual, c.predicted, count(s.actual) AS rows
FROM cells c LEFT JOIN scored s ON c.actual = s.actual AND c.predicted = s.predicted
GROUP BY c.actual, c.predicted
