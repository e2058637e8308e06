-- Per job, the end of its latest successful run.
SELECT execution, max("end") FILTER (WHERE status = 0) AS cursor FROM logs GROUP BY execution
