"""The game timeline: faceoffs, giveaways/takeaways, hits and shots in one ordered relation.

Every event table is first hash-partitioned by game. Version folding, the
collapse of per-participant rows, the union and the previous-event window all
cluster on a superset of the game key, so that one exchange per table feeds the
whole plan. A game is a few hundred events, so no partition is skewed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.functions.columns import clock_seconds
from rinkwise.operators.versions import current_rows

GAME_KEY = ["season_uid", "season_type", "game_uid"]
PERIOD_KEY = GAME_KEY + ["period_number"]

TIMELINE_COLUMNS = [
    "season_uid",
    "season_type",
    "game_uid",
    "period_number",
    "time_elapsed",
    "sequence",
    "event_type",
    "zone",
    "x",
    "y",
]
PREVIOUS_COLUMNS = ["time_elapsed", "event_type", "zone", "x", "y"]
CONTEXT_COLUMNS = TIMELINE_COLUMNS + [f"prev_{c}" for c in PREVIOUS_COLUMNS]

# Event rows that justify a task of their own while cores are free, and the most that one task gets.
LEAST_ROWS, MOST_ROWS = 20_000, 200_000

# Attributes that shot rows carry through the union so features need no join back.
SHOT_CARRY = ["strength", "shot", "class", "athlete_uid", "team_uid", "home", "time_remaining", "goal_probability"]


def restrict_to_games(df: DataFrame, games: DataFrame | None) -> DataFrame:
    """Keep rows of the chosen games (a semi-join; ``None`` keeps all)."""
    if games is None:
        return df
    return df.join(games.select("game_uid").distinct(), "game_uid", "left_semi")


def by_game(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition event rows by game so per-game work shares one exchange."""
    return df.repartition(tasks, *GAME_KEY) if tasks else df.repartition(*GAME_KEY)


def tasks_for(*tables: DataFrame) -> int:
    """Tasks for the timeline of these tables: few for small tables, more as they grow.

    Spark can't merge small partitions of the exchanges below the timeline's union, since the
    window above it relies on their common partitioning.
    """
    rows = sum(table.count() for table in tables)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, rows // LEAST_ROWS), math.ceil(rows / MOST_ROWS))


def _project(df: DataFrame, event_type) -> DataFrame:
    return df.select(
        "season_uid",
        "season_type",
        "game_uid",
        "period_number",
        clock_seconds("time_elapsed").alias("time_elapsed"),
        "sequence",
        event_type.alias("event_type"),
        "zone",
        "x",
        "y",
    )


def _current(
    df: DataFrame, table: str, games: DataFrame | None, collapse_copies: bool, tasks: int
) -> DataFrame:
    """Current rows of one event table, hash-partitioned by game into ``tasks`` parts.

    By default the table is shuffled once, by game, and versions are folded
    inside those partitions. With ``collapse_copies`` versions are folded
    first, under an exchange on the full key that Spark precedes with a
    partial per-key limit, so resends and superseded versions are dropped
    before any row moves; the folded rows are then shuffled by game. That is
    one more shuffle, worth it only when copies make up a large share of the
    feed.
    """
    rows = restrict_to_games(df, games)
    if collapse_copies:
        return by_game(current_rows(rows, table), tasks)
    return current_rows(by_game(rows, tasks), table)


def timeline_rows(
    shots: DataFrame,
    faceoffs: DataFrame,
    hits: DataFrame,
    possessions: DataFrame,
    games: DataFrame | None = None,
    collapse_copies: bool = False,
) -> DataFrame:
    """Bag union of the four event tables from landed rows, with shot attributes.

    Inputs are landed (versioned) tables; each is folded to its current rows.
    Faceoff and hit participants collapse to distinct projections; possessions
    and shots, blocked ones included, stay as they are. Shot rows keep the
    columns of ``SHOT_CARRY`` and are flagged by ``is_shot``; other rows have
    nulls there.
    """
    tasks = tasks_for(shots, faceoffs, hits, possessions)
    fo = _project(_current(faceoffs, "faceoffs", games, collapse_copies, tasks), F.lit("faceoff"))
    fo = fo.distinct()
    ht = _project(_current(hits, "hits", games, collapse_copies, tasks), F.lit("hit")).distinct()
    ps = _project(_current(possessions, "possessions", games, collapse_copies, tasks), F.col("class"))
    cur_shots = _current(shots, "shots", games, collapse_copies, tasks)
    sh = cur_shots.select(
        *[c for c in TIMELINE_COLUMNS if c not in ("time_elapsed", "event_type")],
        clock_seconds("time_elapsed").alias("time_elapsed"),
        F.col("class").alias("event_type"),
        *SHOT_CARRY,
    ).withColumn("is_shot", F.lit(True))
    others = fo.unionByName(ht).unionByName(ps)
    return sh.unionByName(others, allowMissingColumns=True).fillna(
        {"is_shot": False}
    )


def event_timeline(
    shots: DataFrame,
    faceoffs: DataFrame,
    hits: DataFrame,
    possessions: DataFrame,
    games: DataFrame | None = None,
) -> DataFrame:
    """The ten-column timeline of the chosen games."""
    return timeline_rows(shots, faceoffs, hits, possessions, games).select(
        *TIMELINE_COLUMNS
    )


def timeline_order() -> Window:
    """Events of one period in sequence order; equal sequences by type, zone, place, time."""
    return Window.partitionBy(*PERIOD_KEY).orderBy(
        F.col("sequence").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
        F.col("zone").asc_nulls_last(),
        F.col("x").asc_nulls_last(),
        F.col("y").asc_nulls_last(),
        F.col("time_elapsed").asc_nulls_last(),
    )


def with_previous_event(timeline: DataFrame) -> DataFrame:
    """Add the time, type, zone and position of the event just before, within a period.

    Nulls of the previous row are taken as they are; a backwards clock is kept.
    All five lags share one window, so Spark sorts once.
    """
    w = timeline_order()
    return timeline.select(
        "*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in PREVIOUS_COLUMNS]
    )


def previous_event_context(
    shots: DataFrame,
    faceoffs: DataFrame,
    hits: DataFrame,
    possessions: DataFrame,
    games: DataFrame | None = None,
) -> DataFrame:
    """Every timeline row with the previous event's time, type, zone, x and y."""
    return with_previous_event(
        event_timeline(shots, faceoffs, hits, possessions, games)
    ).select(*CONTEXT_COLUMNS)
