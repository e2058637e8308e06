-- Candidate games per season and the recency-decayed quota (grace 5, decay 1).
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), games AS (
  SELECT DISTINCT game_uid, season_uid FROM cur
  WHERE class IN ('goal', 'shot-on-goal', 'missed-shot') AND shot IS NOT NULL
    AND strength IS NOT NULL AND strength <> ''
), seasons AS (
  SELECT season_uid, count(*) AS candidates FROM games GROUP BY season_uid
), ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY season_uid DESC)::INTEGER AS recency FROM seasons
), rated AS (
  SELECT *, CASE WHEN recency <= 5 THEN 1.0 ELSE pow(1.0, recency - 5) END::DOUBLE AS ratio FROM ranked
)
SELECT season_uid, recency, candidates, ratio,
  greatest(ceil(round(candidates * ratio, 9)), 1)::BIGINT AS quota
FROM rated
