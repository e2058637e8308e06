-- Per table and key: the winning version's modified_timestamp and the number of distinct rows landed.
  SELECT 'faceoffs' AS table_name, season_uid, season_type, game_uid, sequence, athlete_uid,
    max(modified_timestamp) AS modified_timestamp, count(*) AS versions
  FROM (SELECT DISTINCT * FROM faceoffs) GROUP BY season_uid, season_type, game_uid, sequence, athlete_uid
  UNION ALL
  SELECT 'hits' AS table_name, season_uid, season_type, game_uid, sequence, athlete_uid,
    max(modified_timestamp) AS modified_timestamp, count(*) AS versions
  FROM (SELECT DISTINCT * FROM hits) GROUP BY season_uid, season_type, game_uid, sequence, athlete_uid
  UNION ALL
  SELECT 'possessions' AS table_name, season_uid, season_type, game_uid, sequence, athlete_uid,
    max(modified_timestamp) AS modified_timestamp, count(*) AS versions
  FROM (SELECT DISTINCT * FROM possessions) GROUP BY season_uid, season_type, game_uid, sequence, athlete_uid
  UNION ALL
  SELECT 'blocks' AS table_name, season_uid, season_type, game_uid, sequence, NULL::BIGINT AS athlete_uid,
    max(modified_timestamp) AS modified_timestamp, count(*) AS versions
  FROM (SELECT DISTINCT * FROM blocks) GROUP BY season_uid, season_type, game_uid, sequence
  UNION ALL
  SELECT 'penalties' AS table_name, season_uid, season_type, game_uid, sequence, athlete_uid,
    max(modified_timestamp) AS modified_timestamp, count(*) AS versions
  FROM (SELECT DISTINCT * FROM penalties) GROUP BY season_uid, season_type, game_uid, sequence, athlete_uid
