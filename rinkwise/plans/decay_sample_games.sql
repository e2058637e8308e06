-- With decay 1 every candidate game is kept; recency is the dense rank of seasons, newest 1.
WITH cur AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY season_uid, season_type, game_uid, sequence
                             ORDER BY modified_timestamp DESC) = 1
), games AS (
  SELECT DISTINCT game_uid, season_uid FROM cur
  WHERE class IN ('goal', 'shot-on-goal', 'missed-shot') AND shot IS NOT NULL
    AND strength IS NOT NULL AND strength <> ''
)
SELECT game_uid, season_uid, dense_rank() OVER (ORDER BY season_uid DESC)::INTEGER AS recency FROM games
