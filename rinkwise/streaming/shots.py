"""Structured Streaming jobs over the shot feed.

The feed is a folder of Parquet files of shot versions; each query reads it
with ``readStream`` under the declared schema. Every job keeps its progress
in a checkpoint folder, so a stopped query restarts from the last committed
micro-batch. Sinks are append-only folders of versions, folded on read
(latest per key), so a micro-batch replayed after a failure adds only rows
that the fold collapses: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rinkwise.sources.lasting import LastingTable
from rinkwise.sources.schemas import EVENT_KEY, SCHEMAS
from rinkwise.sources.tables import files_in, table_path

# Micro-batches between two folds of a table that a running stream maintains.
FOLD_EVERY = 100

CURRENT_COLUMNS = [
    *EVENT_KEY,
    "class",
    "shot",
    "strength",
    "x",
    "y",
    "goal_probability",
    "modified_source",
    "modified_timestamp",
]


def feed_path(spark: SparkSession, root: str, table: str) -> str:
    """Streaming source path of a landed table.

    A table stored as a folder is read as it is. A table stored as a single
    file is matched by a glob that names exactly that file, since a file
    stream needs a folder or a pattern.
    """
    path = table_path(root, table)
    if files_in(spark, path) is not None:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_feed(spark: SparkSession, source: str, table: str = "shots", files_per_batch: int | None = None) -> DataFrame:
    """The landed versions of a table as an unbounded stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def current_table(spark: SparkSession, folder: str, columns: list[str] = CURRENT_COLUMNS) -> LastingTable:
    """The table that a merge stream maintains: the latest version of each event key."""
    return LastingTable(spark, folder, StructType([SCHEMAS["shots"][c] for c in columns]), EVENT_KEY, order="modified_timestamp")


def merge_shot_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    until_done: bool = True,
    files_per_batch: int | None = None,
    columns: list[str] = CURRENT_COLUMNS,
) -> StreamingQuery:
    """Keep the current shots table in ``target`` up to date from the feed.

    Each micro-batch appends the versions it received and keeps no state. Every hundredth
    one, and the end of a stream that stops (``until_done``, which processes what has landed),
    folds them into a table with one row per key, so reads do not grow with the history.
    """
    table = current_table(spark, target, columns)
    feed = read_feed(spark, source, files_per_batch=files_per_batch).select(*columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            table.fold()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer
    query = writer.start()
    if until_done:
        query.awaitTermination()
        table.fold()
    return query


def changed_games_stream(
    spark: SparkSession,
    source: str,
    cursor,
    target: str,
    checkpoint: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Games with a shot row modified after ``cursor`` (fixed at start), with their last change."""
    feed = read_feed(spark, source)
    if cursor is not None:
        feed = feed.filter(F.col("modified_timestamp") > F.lit(cursor).cast("timestamp"))
    games = feed.groupBy("game_uid").agg(F.max("modified_timestamp").alias("last_modified"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(target)

    writer = games.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if until_done else writer
    return _run(writer.start(), until_done)


def read_changed_games(spark: SparkSession, target: str) -> DataFrame:
    rows = spark.read.schema("game_uid long, last_modified timestamp").parquet(target)
    return rows.groupBy("game_uid").agg(F.max("last_modified").alias("last_modified"))


TOTALS_COLUMNS = [*EVENT_KEY, "class", "goal_probability", "modified_timestamp"]


def season_totals_stream(
    spark: SparkSession, source: str, current: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Keep the columns that season totals need up to date in ``current``."""
    return merge_shot_stream(spark, source, current, checkpoint, until_done, columns=TOTALS_COLUMNS)


def read_totals(spark: SparkSession, current: str) -> DataFrame:
    """Per season attempts, goals, expected goals and scored shots over current versions.

    A corrected shot replaces its earlier contribution, and a replayed batch
    changes nothing, since versions are folded before they are counted.
    """
    return current_table(spark, current, TOTALS_COLUMNS).read().groupBy("season_uid").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("class") == "goal").alias("goals"),
        F.coalesce(F.sum("goal_probability"), F.lit(0.0)).alias("expected"),
        F.count_if(F.col("goal_probability").isNotNull()).alias("scored"),
    )
