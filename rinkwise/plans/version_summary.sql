-- Rows, keys, corrected keys and exact resends per landed table.
  SELECT 'shots' AS table_name,
    (SELECT count(*) FROM shots) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT season_uid, season_type, game_uid, sequence FROM shots)) AS keys,
    (SELECT count(*) FROM (SELECT season_uid, season_type, game_uid, sequence FROM (SELECT DISTINCT * FROM shots) GROUP BY ALL HAVING count(*) > 1)) AS corrected_keys,
    (SELECT count(*) FROM shots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shots)) AS resent_rows
  UNION ALL
  SELECT 'faceoffs' AS table_name,
    (SELECT count(*) FROM faceoffs) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT season_uid, season_type, game_uid, sequence, athlete_uid FROM faceoffs)) AS keys,
    (SELECT count(*) FROM (SELECT season_uid, season_type, game_uid, sequence, athlete_uid FROM (SELECT DISTINCT * FROM faceoffs) GROUP BY ALL HAVING count(*) > 1)) AS corrected_keys,
    (SELECT count(*) FROM faceoffs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM faceoffs)) AS resent_rows
  UNION ALL
  SELECT 'hits' AS table_name,
    (SELECT count(*) FROM hits) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT season_uid, season_type, game_uid, sequence, athlete_uid FROM hits)) AS keys,
    (SELECT count(*) FROM (SELECT season_uid, season_type, game_uid, sequence, athlete_uid FROM (SELECT DISTINCT * FROM hits) GROUP BY ALL HAVING count(*) > 1)) AS corrected_keys,
    (SELECT count(*) FROM hits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hits)) AS resent_rows
  UNION ALL
  SELECT 'possessions' AS table_name,
    (SELECT count(*) FROM possessions) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT season_uid, season_type, game_uid, sequence, athlete_uid FROM possessions)) AS keys,
    (SELECT count(*) FROM (SELECT season_uid, season_type, game_uid, sequence, athlete_uid FROM (SELECT DISTINCT * FROM possessions) GROUP BY ALL HAVING count(*) > 1)) AS corrected_keys,
    (SELECT count(*) FROM possessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM possessions)) AS resent_rows
  UNION ALL
  SELECT 'blocks' AS table_name,
    (SELECT count(*) FROM blocks) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT season_uid, season_type, game_uid, sequence FROM blocks)) AS keys,
    (SELECT count(*) FROM (SELECT season_uid, season_type, game_uid, sequence FROM (SELECT DISTINCT * FROM blocks) GROUP BY ALL HAVING count(*) > 1)) AS corrected_keys,
    (SELECT count(*) FROM blocks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blocks)) AS resent_rows
  UNION ALL
  SELECT 'penalties' AS table_name,
    (SELECT count(*) FROM penalties) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT season_uid, season_type, game_uid, sequence, athlete_uid FROM penalties)) AS keys,
    (SELECT count(*) FROM (SELECT season_uid, season_type, game_uid, sequence, athlete_uid FROM (SELECT DISTINCT * FROM penalties) GROUP BY ALL HAVING count(*) > 1)) AS corrected_keys,
    (SELECT count(*) FROM penalties) - (SELECT count(*) FROM (SELECT DISTINCT * FROM penalties)) AS resent_rows
  UNION ALL
  SELECT 'schedules' AS table_name,
    (SELECT count(*) FROM schedules) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT game_uid, season_uid, season_type, team_uid FROM schedules)) AS keys,
    (SELECT count(*) FROM (SELECT game_uid, season_uid, season_type, team_uid FROM (SELECT DISTINCT * FROM schedules) GROUP BY ALL HAVING count(*) > 1)) AS corrected_keys,
    (SELECT count(*) FROM schedules) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedules)) AS resent_rows
