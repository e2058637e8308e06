-- Rows read, accepted and rejected per table (the landed types already match the declared ones,
-- so only null keys or audit columns reject a row).
  SELECT 'shots' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM shots
  UNION ALL
  SELECT 'blocks' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM blocks
  UNION ALL
  SELECT 'faceoffs' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM faceoffs
  UNION ALL
  SELECT 'hits' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM hits
  UNION ALL
  SELECT 'possessions' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM possessions
  UNION ALL
  SELECT 'penalties' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "season_uid" IS NULL OR "season_type" IS NULL OR "game_uid" IS NULL OR "sequence" IS NULL OR "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM penalties
  UNION ALL
  SELECT 'schedules' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("game_uid" IS NULL OR "season_uid" IS NULL OR "season_type" IS NULL OR "team_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "game_uid" IS NULL OR "season_uid" IS NULL OR "season_type" IS NULL OR "team_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM schedules
  UNION ALL
  SELECT 'bios' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "athlete_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM bios
  UNION ALL
  SELECT 'teams' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("team_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "team_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM teams
  UNION ALL
  SELECT 'seasons' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("season_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "season_uid" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM seasons
  UNION ALL
  SELECT 'logs' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT ("execution" IS NULL OR "date" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL)) AS accepted, count(*) FILTER (WHERE "execution" IS NULL OR "date" IS NULL OR "created_source" IS NULL OR "created_timestamp" IS NULL OR "modified_source" IS NULL OR "modified_timestamp" IS NULL) AS rejected FROM logs
