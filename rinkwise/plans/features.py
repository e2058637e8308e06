"""Timeline and feature queries over a data folder.

Each function takes a Spark session and the folder that holds the landed
tables (one Parquet file or folder per table) and returns a lazy DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.functions.columns import clock_seconds, evaluation_scope
from rinkwise.operators import features as feat
from rinkwise.operators import shifts
from rinkwise.operators import timeline as tl
from rinkwise.operators.versions import current_rows
from rinkwise.sources.schemas import EVENT_KEY
from rinkwise.sources.tables import Tables

# Landed rows that one task folds and compares when the number of tasks follows the table.
ROWS_PER_TASK = 100_000


def _event_tables(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return t.raw("shots"), t.raw("faceoffs"), t.raw("hits"), t.raw("possessions")


def event_timeline(
    spark: SparkSession, root: str, games: DataFrame | None = None
) -> DataFrame:
    """Faceoffs, possessions, hits and all shots of the chosen games as one timeline."""
    return tl.event_timeline(*_event_tables(Tables(spark, root)), games)


def previous_event_context(spark: SparkSession, root: str) -> DataFrame:
    """Each timeline event with the event just before it in the same period."""
    return tl.previous_event_context(*_event_tables(Tables(spark, root)))


def shot_features(
    spark: SparkSession,
    root: str,
    scope: str | None = None,
    games: DataFrame | None = None,
    collapse_copies: bool = False,
) -> DataFrame:
    """One row per model-eligible shot: event key, twenty features and goal label.

    ``collapse_copies`` folds versions before the shuffle by game, for feeds
    where resent copies make up a large share of the rows.
    """
    t = Tables(spark, root)
    return feat.shot_features(*_event_tables(t), t.raw("bios"), scope, games, collapse_copies)


def _partial_features(
    spark: SparkSession, root: str, columns: list[str], scope: str | None
) -> DataFrame:
    t = Tables(spark, root)
    context = feat.shot_context(*_event_tables(t))
    rows = feat.eligible_context(context, t.raw("bios"), scope)
    return feat.compute_features(rows, columns)


def shot_situation_features(
    spark: SparkSession, root: str, scope: str | None = None
) -> DataFrame:
    """Man advantage, skaters, empty net, off-wing, behind net, shot type code, goal."""
    return _partial_features(spark, root, feat.SITUATION_FEATURES, scope)


def shot_geometry_features(
    spark: SparkSession, root: str, scope: str | None = None
) -> DataFrame:
    """Distance and angle of each feature row to the attacked net."""
    return _partial_features(spark, root, feat.GEOMETRY_FEATURES, scope).drop("goal")


def previous_event_features(
    spark: SparkSession, root: str, scope: str | None = None
) -> DataFrame:
    """The twelve features comparing each shot with the event before it."""
    return _partial_features(spark, root, feat.PREVIOUS_FEATURES, scope).drop("goal")


def sequence_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Event keys the timeline holds for two or more event types (ambiguous order)."""
    return (
        event_timeline(spark, root)
        .groupBy(*EVENT_KEY)
        .agg(
            F.array_sort(F.collect_set("event_type")).alias("event_types"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.size("event_types") >= 2)
    )


def participant_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Faceoffs and hits whose participant rows disagree on place or time.

    The number of tasks grows with the tables, as each one sorts and counts its games in memory.
    """
    t = Tables(spark, root)
    parts = []
    for table, label in (("faceoffs", "faceoff"), ("hits", "hit")):
        rows = t.raw(table)
        tasks = max(1, math.ceil(rows.count() / ROWS_PER_TASK))
        cur = current_rows(rows.repartition(tasks, *tl.GAME_KEY), table)
        proj = tl._project(cur, F.lit(label))
        parts.append(
            proj.groupBy(*EVENT_KEY)
            .agg(
                F.count_distinct(
                    F.struct("period_number", "time_elapsed", "zone", "x", "y")
                ).alias("variants"),
                F.count(F.lit(1)).alias("participants"),
            )
            .filter(F.col("variants") >= 2)
            .select(F.lit(table).alias("table_name"), *EVENT_KEY, "variants", "participants")
        )
    return parts[0].unionByName(parts[1])


def clock_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per season, timeline events whose clock runs backwards from the event before."""
    ctx = previous_event_context(spark, root)
    back = (
        F.col("time_elapsed").isNotNull()
        & F.col("prev_time_elapsed").isNotNull()
        & (F.col("time_elapsed") < F.col("prev_time_elapsed"))
    )
    shot_like = F.col("event_type").isin("goal", "shot-on-goal", "missed-shot")
    return ctx.groupBy("season_uid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(back).alias("backwards"),
        F.count_if(back & shot_like).alias("negative_gap_shots"),
    )


def distance_band_goal_rates(spark: SparkSession, root: str) -> DataFrame:
    """Goal rate per five-foot band of shot distance over all feature rows."""
    rows = shot_features(spark, root).select(
        (F.floor(F.col("shot_distance") / 5) * 5).cast("int").alias("band"), "goal"
    )
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("goal").cast("long").alias("goals"),
        (F.sum("goal") / F.count(F.lit(1))).alias("goal_rate"),
    )


def rebound_rush_goal_rates(
    spark: SparkSession, root: str, scope: str | None = None
) -> DataFrame:
    """Goal rate of feature rows split by rebound and rush."""
    return (
        shot_features(spark, root, scope)
        .groupBy("rebound", "rush")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("goal").cast("long").alias("goals"),
            (F.sum("goal") / F.count(F.lit(1))).alias("goal_rate"),
        )
    )


def feature_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per feature and scope in the model input (80 rows).

    The feature rows of all scopes come from one timeline pass: each row is
    tagged with the scopes it belongs to, then one aggregation counts nulls.
    """
    t = Tables(spark, root)
    context = feat.shot_context(*_event_tables(t))
    rows = feat.eligible_context(context, t.raw("bios"), None).withColumn(
        "_scope", evaluation_scope("strength")
    )
    tagged = feat.compute_features(rows, keep=("_scope",))
    scoped = tagged.withColumn(
        "scope",
        F.explode(
            F.when(F.col("_scope").isNull(), F.array(F.lit("all"))).otherwise(
                F.array(F.lit("all"), F.col("_scope"))
            )
        ),
    )
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in feat.FEATURES
    ]
    counts = scoped.groupBy("scope").agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in feat.FEATURES)
    long = counts.selectExpr(
        "scope", "rows", f"stack({len(feat.FEATURES)}, {stack}) as (feature, nulls)"
    )
    grid = spark.createDataFrame(
        [(s, c) for s in ("all", "fs", "st", "en") for c in feat.FEATURES],
        "scope string, feature string",
    )
    return grid.join(long, ["scope", "feature"], "left").select(
        "scope",
        "feature",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
    )


def _eligible_shots(t: Tables, shots: DataFrame, scope: str | None) -> DataFrame:
    """The feature rows' shots without their previous event, so only shots and bios are read."""
    return feat.eligible_context(shots.withColumn("event_type", F.col("class")), t.raw("bios"), scope)


def shot_context_features(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Period, seconds left, home side and lead of each feature row: what the model leaves out."""
    t = Tables(spark, root)
    shots = feat.with_game_context(current_rows(tl.by_game(t.raw("shots")), "shots"))
    return _eligible_shots(t, shots, scope).select(*EVENT_KEY, *feat.CONTEXT_FEATURES)


def shot_shift_features(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """How long the shooter, team-mates and opponents of each feature row had been on the ice."""
    t = Tables(spark, root)
    shots = t.current("shots").withColumn("time_elapsed", clock_seconds("time_elapsed"))
    return shifts.shot_shift_features(_eligible_shots(t, shots, scope), t.raw("shifts"), t.raw("bios"))
