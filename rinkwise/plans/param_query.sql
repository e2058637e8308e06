-- Attempts and goals per season of the regular season, each shot at its latest version.
SELECT season_uid, count(*) AS attempts, count(*) FILTER (WHERE class = 'goal') AS goals
FROM (
    SELECT season_uid, season_type, arg_max(class, modified_timestamp) AS class
    FROM shots GROUP BY season_uid, season_type, game_uid, sequence
) WHERE season_type = 2 GROUP BY season_uid
