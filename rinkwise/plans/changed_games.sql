-- Games with a shot row modified after the all-situations scoring cursor.
SELECT DISTINCT game_uid FROM shots
WHERE modified_timestamp > coalesce(
  (SELECT max("end") FROM logs WHERE execution = 'score' AND status = 0),
  '-infinity'::TIMESTAMPTZ)
