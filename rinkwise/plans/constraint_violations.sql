-- Key, not-null and length breaches per table, zero counts included.
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'season_type' AS column_name, count(*) FILTER (WHERE "season_type" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'game_uid' AS column_name, count(*) FILTER (WHERE "game_uid" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'sequence' AS column_name, count(*) FILTER (WHERE "sequence" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM shots
  UNION ALL
  SELECT 'shots', 'length', 'zone', count(*) FILTER (WHERE length("zone") > 2) FROM shots
  UNION ALL
  SELECT 'shots', 'length', 'danger', count(*) FILTER (WHERE length("danger") > 2) FROM shots
  UNION ALL
  SELECT 'shots', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM shots
  UNION ALL
  SELECT 'shots', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM shots
  UNION ALL
  SELECT 'shots', 'primary_key', 'season_uid,season_type,game_uid,sequence', (SELECT count(*) FROM (SELECT "season_uid", "season_type", "game_uid", "sequence" FROM shots GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'season_type' AS column_name, count(*) FILTER (WHERE "season_type" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'game_uid' AS column_name, count(*) FILTER (WHERE "game_uid" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'sequence' AS column_name, count(*) FILTER (WHERE "sequence" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM blocks
  UNION ALL
  SELECT 'blocks', 'length', 'zone', count(*) FILTER (WHERE length("zone") > 2) FROM blocks
  UNION ALL
  SELECT 'blocks', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM blocks
  UNION ALL
  SELECT 'blocks', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM blocks
  UNION ALL
  SELECT 'blocks', 'primary_key', 'season_uid,season_type,game_uid,sequence', (SELECT count(*) FROM (SELECT "season_uid", "season_type", "game_uid", "sequence" FROM blocks GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'season_type' AS column_name, count(*) FILTER (WHERE "season_type" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'game_uid' AS column_name, count(*) FILTER (WHERE "game_uid" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'sequence' AS column_name, count(*) FILTER (WHERE "sequence" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'athlete_uid' AS column_name, count(*) FILTER (WHERE "athlete_uid" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM faceoffs
  UNION ALL
  SELECT 'faceoffs', 'length', 'zone', count(*) FILTER (WHERE length("zone") > 2) FROM faceoffs
  UNION ALL
  SELECT 'faceoffs', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM faceoffs
  UNION ALL
  SELECT 'faceoffs', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM faceoffs
  UNION ALL
  SELECT 'faceoffs', 'primary_key', 'season_uid,season_type,game_uid,sequence,athlete_uid', (SELECT count(*) FROM (SELECT "season_uid", "season_type", "game_uid", "sequence", "athlete_uid" FROM faceoffs GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'season_type' AS column_name, count(*) FILTER (WHERE "season_type" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'game_uid' AS column_name, count(*) FILTER (WHERE "game_uid" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'sequence' AS column_name, count(*) FILTER (WHERE "sequence" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'athlete_uid' AS column_name, count(*) FILTER (WHERE "athlete_uid" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM hits
  UNION ALL
  SELECT 'hits', 'length', 'zone', count(*) FILTER (WHERE length("zone") > 2) FROM hits
  UNION ALL
  SELECT 'hits', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM hits
  UNION ALL
  SELECT 'hits', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM hits
  UNION ALL
  SELECT 'hits', 'primary_key', 'season_uid,season_type,game_uid,sequence,athlete_uid', (SELECT count(*) FROM (SELECT "season_uid", "season_type", "game_uid", "sequence", "athlete_uid" FROM hits GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'season_type' AS column_name, count(*) FILTER (WHERE "season_type" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'game_uid' AS column_name, count(*) FILTER (WHERE "game_uid" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'sequence' AS column_name, count(*) FILTER (WHERE "sequence" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'athlete_uid' AS column_name, count(*) FILTER (WHERE "athlete_uid" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM possessions
  UNION ALL
  SELECT 'possessions', 'length', 'zone', count(*) FILTER (WHERE length("zone") > 2) FROM possessions
  UNION ALL
  SELECT 'possessions', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM possessions
  UNION ALL
  SELECT 'possessions', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM possessions
  UNION ALL
  SELECT 'possessions', 'primary_key', 'season_uid,season_type,game_uid,sequence,athlete_uid', (SELECT count(*) FROM (SELECT "season_uid", "season_type", "game_uid", "sequence", "athlete_uid" FROM possessions GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'season_type' AS column_name, count(*) FILTER (WHERE "season_type" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'game_uid' AS column_name, count(*) FILTER (WHERE "game_uid" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'sequence' AS column_name, count(*) FILTER (WHERE "sequence" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'athlete_uid' AS column_name, count(*) FILTER (WHERE "athlete_uid" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM penalties
  UNION ALL
  SELECT 'penalties', 'length', 'zone', count(*) FILTER (WHERE length("zone") > 2) FROM penalties
  UNION ALL
  SELECT 'penalties', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM penalties
  UNION ALL
  SELECT 'penalties', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM penalties
  UNION ALL
  SELECT 'penalties', 'primary_key', 'season_uid,season_type,game_uid,sequence,athlete_uid', (SELECT count(*) FROM (SELECT "season_uid", "season_type", "game_uid", "sequence", "athlete_uid" FROM penalties GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'game_uid' AS column_name, count(*) FILTER (WHERE "game_uid" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'season_type' AS column_name, count(*) FILTER (WHERE "season_type" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'team_uid' AS column_name, count(*) FILTER (WHERE "team_uid" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM schedules
  UNION ALL
  SELECT 'schedules', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM schedules
  UNION ALL
  SELECT 'schedules', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM schedules
  UNION ALL
  SELECT 'schedules', 'primary_key', 'game_uid,season_uid,season_type,team_uid', (SELECT count(*) FROM (SELECT "game_uid", "season_uid", "season_type", "team_uid" FROM schedules GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'bios' AS table_name, 'not_null' AS rule, 'athlete_uid' AS column_name, count(*) FILTER (WHERE "athlete_uid" IS NULL) AS violations FROM bios
  UNION ALL
  SELECT 'bios' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM bios
  UNION ALL
  SELECT 'bios' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM bios
  UNION ALL
  SELECT 'bios' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM bios
  UNION ALL
  SELECT 'bios' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM bios
  UNION ALL
  SELECT 'bios', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM bios
  UNION ALL
  SELECT 'bios', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM bios
  UNION ALL
  SELECT 'bios', 'primary_key', 'athlete_uid', (SELECT count(*) FROM (SELECT "athlete_uid" FROM bios GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'teams' AS table_name, 'not_null' AS rule, 'team_uid' AS column_name, count(*) FILTER (WHERE "team_uid" IS NULL) AS violations FROM teams
  UNION ALL
  SELECT 'teams' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM teams
  UNION ALL
  SELECT 'teams' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM teams
  UNION ALL
  SELECT 'teams' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM teams
  UNION ALL
  SELECT 'teams' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM teams
  UNION ALL
  SELECT 'teams', 'length', 'code', count(*) FILTER (WHERE length("code") > 3) FROM teams
  UNION ALL
  SELECT 'teams', 'length', 'color', count(*) FILTER (WHERE length("color") > 7) FROM teams
  UNION ALL
  SELECT 'teams', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM teams
  UNION ALL
  SELECT 'teams', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM teams
  UNION ALL
  SELECT 'teams', 'primary_key', 'team_uid', (SELECT count(*) FROM (SELECT "team_uid" FROM teams GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'seasons' AS table_name, 'not_null' AS rule, 'season_uid' AS column_name, count(*) FILTER (WHERE "season_uid" IS NULL) AS violations FROM seasons
  UNION ALL
  SELECT 'seasons' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM seasons
  UNION ALL
  SELECT 'seasons' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM seasons
  UNION ALL
  SELECT 'seasons' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM seasons
  UNION ALL
  SELECT 'seasons' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM seasons
  UNION ALL
  SELECT 'seasons', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM seasons
  UNION ALL
  SELECT 'seasons', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM seasons
  UNION ALL
  SELECT 'seasons', 'primary_key', 'season_uid', (SELECT count(*) FROM (SELECT "season_uid" FROM seasons GROUP BY ALL HAVING count(*) > 1)) 
  UNION ALL
  SELECT 'logs' AS table_name, 'not_null' AS rule, 'execution' AS column_name, count(*) FILTER (WHERE "execution" IS NULL) AS violations FROM logs
  UNION ALL
  SELECT 'logs' AS table_name, 'not_null' AS rule, 'date' AS column_name, count(*) FILTER (WHERE "date" IS NULL) AS violations FROM logs
  UNION ALL
  SELECT 'logs' AS table_name, 'not_null' AS rule, 'created_source' AS column_name, count(*) FILTER (WHERE "created_source" IS NULL) AS violations FROM logs
  UNION ALL
  SELECT 'logs' AS table_name, 'not_null' AS rule, 'created_timestamp' AS column_name, count(*) FILTER (WHERE "created_timestamp" IS NULL) AS violations FROM logs
  UNION ALL
  SELECT 'logs' AS table_name, 'not_null' AS rule, 'modified_source' AS column_name, count(*) FILTER (WHERE "modified_source" IS NULL) AS violations FROM logs
  UNION ALL
  SELECT 'logs' AS table_name, 'not_null' AS rule, 'modified_timestamp' AS column_name, count(*) FILTER (WHERE "modified_timestamp" IS NULL) AS violations FROM logs
  UNION ALL
  SELECT 'logs', 'length', 'created_source', count(*) FILTER (WHERE length("created_source") > 255) FROM logs
  UNION ALL
  SELECT 'logs', 'length', 'modified_source', count(*) FILTER (WHERE length("modified_source") > 255) FROM logs
  UNION ALL
  SELECT 'logs', 'primary_key', 'execution,date', (SELECT count(*) FROM (SELECT "execution", "date" FROM logs GROUP BY ALL HAVING count(*) > 1)) 
