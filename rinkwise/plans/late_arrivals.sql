-- Rows first loaded over three days after their game day, and late corrections.
  SELECT 'shots' AS table_name, season_uid, count(*) AS rows,
    count(*) FILTER (WHERE date IS NOT NULL
                     AND epoch_us(created_timestamp) - epoch_us(date::TIMESTAMP) > 259200000000::BIGINT) AS late_rows,
    count(*) FILTER (WHERE modified_source = 'feed_correction'
                     AND modified_timestamp > TIMESTAMPTZ '2024-06-20 09:00:00+00') AS corrected_after_cutoff
  FROM shots GROUP BY season_uid
  UNION ALL
  SELECT 'faceoffs' AS table_name, season_uid, count(*) AS rows,
    count(*) FILTER (WHERE date IS NOT NULL
                     AND epoch_us(created_timestamp) - epoch_us(date::TIMESTAMP) > 259200000000::BIGINT) AS late_rows,
    count(*) FILTER (WHERE modified_source = 'feed_correction'
                     AND modified_timestamp > TIMESTAMPTZ '2024-06-20 09:00:00+00') AS corrected_after_cutoff
  FROM faceoffs GROUP BY season_uid
  UNION ALL
  SELECT 'hits' AS table_name, season_uid, count(*) AS rows,
    count(*) FILTER (WHERE date IS NOT NULL
                     AND epoch_us(created_timestamp) - epoch_us(date::TIMESTAMP) > 259200000000::BIGINT) AS late_rows,
    count(*) FILTER (WHERE modified_source = 'feed_correction'
                     AND modified_timestamp > TIMESTAMPTZ '2024-06-20 09:00:00+00') AS corrected_after_cutoff
  FROM hits GROUP BY season_uid
  UNION ALL
  SELECT 'possessions' AS table_name, season_uid, count(*) AS rows,
    count(*) FILTER (WHERE date IS NOT NULL
                     AND epoch_us(created_timestamp) - epoch_us(date::TIMESTAMP) > 259200000000::BIGINT) AS late_rows,
    count(*) FILTER (WHERE modified_source = 'feed_correction'
                     AND modified_timestamp > TIMESTAMPTZ '2024-06-20 09:00:00+00') AS corrected_after_cutoff
  FROM possessions GROUP BY season_uid
  UNION ALL
  SELECT 'blocks' AS table_name, season_uid, count(*) AS rows,
    count(*) FILTER (WHERE date IS NOT NULL
                     AND epoch_us(created_timestamp) - epoch_us(date::TIMESTAMP) > 259200000000::BIGINT) AS late_rows,
    count(*) FILTER (WHERE modified_source = 'feed_correction'
                     AND modified_timestamp > TIMESTAMPTZ '2024-06-20 09:00:00+00') AS corrected_after_cutoff
  FROM blocks GROUP BY season_uid
  UNION ALL
  SELECT 'penalties' AS table_name, season_uid, count(*) AS rows,
    count(*) FILTER (WHERE date IS NOT NULL
                     AND epoch_us(created_timestamp) - epoch_us(date::TIMESTAMP) > 259200000000::BIGINT) AS late_rows,
    count(*) FILTER (WHERE modified_source = 'feed_correction'
                     AND modified_timestamp > TIMESTAMPTZ '2024-06-20 09:00:00+00') AS corrected_after_cutoff
  FROM penalties GROUP BY season_uid
