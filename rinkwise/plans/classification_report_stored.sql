-- Precision, recall, F1 and support per class, accuracy and averages at threshold one half.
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
  SELECT target AS a, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS b FROM ev WHERE p IS NOT NULL
), c AS (
  SELECT count(*) FILTER (WHERE a = 0 AND b = 0) AS c00, count(*) FILTER (WHERE a = 0 AND b = 1) AS c01,
         count(*) FILTER (WHERE a = 1 AND b = 0) AS c10, count(*) FILTER (WHERE a = 1 AND b = 1) AS c11
  FROM s
), m AS (
  SELECT *, c00 + c01 AS s0, c10 + c11 AS s1, c00 + c01 + c10 + c11 AS n,
    CASE WHEN c00 + c10 = 0 THEN 0.0 ELSE c00 / (c00 + c10) END AS p0,
    CASE WHEN c00 + c01 = 0 THEN 0.0 ELSE c00 / (c00 + c01) END AS r0,
    CASE WHEN c11 + c01 = 0 THEN 0.0 ELSE c11 / (c11 + c01) END AS p1,
    CASE WHEN c11 + c10 = 0 THEN 0.0 ELSE c11 / (c11 + c10) END AS r1
  FROM c
), m2 AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
    CASE WHEN n = 0 THEN 0.0 ELSE (c00 + c11) / n END AS acc
  FROM m
)
SELECT '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM m2
UNION ALL SELECT '1', p1, r1, f1, s1 FROM m2
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM m2
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m2
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM m2
