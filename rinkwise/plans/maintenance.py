"""Table maintenance jobs and ad hoc queries over the typed tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.operators.versions import drop_null_keys
from rinkwise.operators.writes import store_deletions, stored_table
from rinkwise.sources.schemas import EVENT_KEY, SCHEMAS, VERSION_KEYS
from rinkwise.sources.tables import Tables, run_folder

WRITE_COLUMNS = [*EVENT_KEY, "class", "goal_probability",
                 "created_source", "created_timestamp", "modified_source", "modified_timestamp"]

# Configured queries: named SQL over the typed tables with named parameters.
CONFIGURED_QUERIES = {
    "season_attempts": (
        "SELECT season_uid, count(*) AS attempts, count_if(class = 'goal') AS goals "
        "FROM shots WHERE season_type = :season_type GROUP BY season_uid"
    ),
    "job_runs": (
        "SELECT execution, count(*) AS runs, count_if(status = 0) AS succeeded, max(`end`) AS last_end "
        "FROM logs WHERE execution = :execution GROUP BY execution"
    ),
}


def delete_postponed_games(spark: SparkSession, root: str) -> DataFrame:
    """Current shots without the shots of games any schedule row marks postponed ('PPD').

    The removed rows are stored as deletions, and the table is read back with them.
    """
    t = Tables(spark, root)
    target = t.current("shots").select(*WRITE_COLUMNS)
    ppd = t.raw("schedules").filter(F.col("schedule_state") == "PPD").select("game_uid").distinct()
    removed = drop_null_keys(target.join(ppd, "game_uid", "left_semi"), EVENT_KEY)
    folder = run_folder(spark, f"postponed-{uuid.uuid4().hex}")
    store_deletions(removed, folder, "shots", dt.datetime.now(dt.timezone.utc))
    return stored_table(target, folder, EVENT_KEY)


def param_query(
    spark: SparkSession,
    root: str,
    query: str = "season_attempts",
    params: dict | None = None,
) -> DataFrame:
    """Run a configured query by name, or ad hoc SQL text, with named parameters.

    The text sees every table under its own name with superseded versions folded
    away. Parameters are bound by Spark (``:name`` markers), never pasted into the
    text. The views live in a session of their own, so the caller's stay as they are.
    """
    own = spark.newSession()
    tables = Tables(own, root)
    for name in SCHEMAS:
        table = tables.current(name) if name in VERSION_KEYS else tables.raw(name)
        table.createOrReplaceTempView(name)
    if params is None and query == "season_attempts":
        params = {"season_type": 2}
    return own.sql(CONFIGURED_QUERIES.get(query, query), args=params or {})
