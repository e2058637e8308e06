-- Penalty rows per season with a complete key, and those a keyed write drops.
SELECT season_uid,
  count(*) FILTER (WHERE season_type IS NOT NULL AND game_uid IS NOT NULL AND sequence IS NOT NULL
                   AND athlete_uid IS NOT NULL) AS kept,
  count(*) FILTER (WHERE season_type IS NULL OR game_uid IS NULL OR sequence IS NULL
                   OR athlete_uid IS NULL) AS dropped
FROM penalties GROUP BY season_uid
