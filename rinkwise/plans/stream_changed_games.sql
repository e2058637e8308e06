-- Games with a row modified after the all-situations scoring cursor, with their last change.
SELECT game_uid, max(modified_timestamp) AS last_modified FROM shots
WHERE modified_timestamp > coalesce(
  (SELECT max("end") FROM logs WHERE execution = 'score' AND status = 0), '-infinity'::TIMESTAMPTZ)
GROUP BY game_uid
