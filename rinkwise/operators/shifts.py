"""Time on the ice: which athletes were out there at a moment, and for how long.

Shifts are intervals within a period, open at their start and closed at their end.
Moments meet intervals by game, period and minute of the clock, so a moment is only
compared with the shifts that touch its minute. All steps work within a game, and
shifts are shuffled once, by game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.functions.columns import clock_seconds
from rinkwise.operators.joins import join_dimension
from rinkwise.operators.versions import current_rows
from rinkwise.sources.schemas import EVENT_KEY

# Length in seconds of the clock's stretches by which moments and shifts are joined.
STRETCH = 60


def ice_time(shifts: DataFrame) -> DataFrame:
    """Current shifts of a known team that last: game, period, team, athlete, and start and end in seconds."""
    current = current_rows(shifts.repartition("game_uid"), "shifts")
    return current.select(
        "game_uid",
        "period",
        "team_uid",
        "athlete_uid",
        clock_seconds("start").alias("start"),
        clock_seconds("end").alias("end"),
    ).where("team_uid IS NOT NULL AND start < end")


def merged_ice_time(shifts: DataFrame) -> DataFrame:
    """Ice time with an athlete's overlapping shifts for one team made into one."""
    mine = Window.partitionBy("game_uid", "period", "team_uid", "athlete_uid").orderBy("start", "end")
    before = F.max("end").over(mine.rowsBetween(Window.unboundedPreceding, -1))
    stints = ice_time(shifts).withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
    stints = stints.withColumn("stint", F.sum("new").over(mine.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        stints.groupBy("game_uid", "period", "team_uid", "athlete_uid", "stint")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stint")
    )


def on_ice(moments: DataFrame, stints: DataFrame, how: str = "inner") -> DataFrame:
    """Each moment with the stints that hold it: start < time_elapsed <= end, in the same game and period.

    ``moments`` has game_uid, period_number and time_elapsed in seconds. The stints' columns
    come as on_team, on_athlete and on_since. Compressed files make the stints look small
    enough to send whole to every executor, by way of the driver's memory; the hint has both
    sides shuffled and sorted instead.
    """
    stretches = F.sequence(F.floor((F.col("start") + 1) / STRETCH), F.floor(F.col("end") / STRETCH))
    out = stints.select(
        F.col("game_uid").alias("on_game"),
        F.col("period").alias("on_period"),
        F.explode(stretches).alias("on_stretch"),
        F.col("team_uid").alias("on_team"),
        F.col("athlete_uid").alias("on_athlete"),
        F.col("start").alias("on_since"),
        F.col("end").alias("on_until"),
    )
    there = (
        (F.col("game_uid") == F.col("on_game"))
        & (F.col("period_number") == F.col("on_period"))
        & (F.floor(F.col("time_elapsed") / STRETCH) == F.col("on_stretch"))
        & (F.col("time_elapsed") > F.col("on_since"))
        & (F.col("time_elapsed") <= F.col("on_until"))
    )
    return moments.join(out.hint("merge"), there, how).drop("on_game", "on_period", "on_stretch", "on_until")


def on_ice_totals(shots: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per game, team and athlete: seconds on the ice, and goals and expected goals for and against.

    ``shots`` has game_uid, period_number, time_elapsed (seconds), team_uid, goal and prediction.
    Overlapping shifts count each second and each shot once.
    """
    stints = merged_ice_time(shifts)
    key = ["game_uid", "team_uid", "athlete_uid"]
    ours = F.col("team_uid") == F.col("on_team")
    met = on_ice(shots, stints).select(
        "game_uid",
        F.col("on_team").alias("team_uid"),
        F.col("on_athlete").alias("athlete_uid"),
        F.lit(0).alias("seconds"),
        F.when(ours, F.col("goal")).otherwise(0).alias("goals_for"),
        F.when(ours, F.col("prediction")).otherwise(0.0).alias("expected_for"),
        F.when(ours, 0).otherwise(F.col("goal")).alias("goals_against"),
        F.when(ours, 0.0).otherwise(F.col("prediction")).alias("expected_against"),
    )
    out = stints.select(*key, (F.col("end") - F.col("start")).alias("seconds"))
    sums = ["seconds", "goals_for", "expected_for", "goals_against", "expected_against"]
    return (
        out.unionByName(met, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    )


def shot_shift_features(shots: DataFrame, shifts: DataFrame, bios: DataFrame) -> DataFrame:
    """How long the shooter, their team-mates and the opponents had been on the ice at each shot.

    ``shots`` has the event key, period_number, time_elapsed (seconds), team_uid and
    athlete_uid; one row comes back for each event key. Keepers do not count. Shots without
    a team, period or time find nobody on the ice.
    """
    keepers = bios.where(F.col("position") == "G").select("athlete_uid")
    stints = join_dimension(ice_time(shifts), keepers, "athlete_uid", "left_anti")
    moments = shots.select(
        *EVENT_KEY,
        "team_uid",
        "athlete_uid",
        "period_number",
        F.when(F.col("team_uid").isNotNull(), F.col("time_elapsed")).alias("time_elapsed"),
    )
    latest = (
        on_ice(moments, stints, "left")
        .groupBy(*EVENT_KEY, "team_uid", "athlete_uid", "time_elapsed", "on_team", "on_athlete")
        .agg(F.max("on_since").alias("since"))
        .withColumn("seconds", F.col("time_elapsed") - F.col("since"))
    )
    ours = F.col("on_team") == F.col("team_uid")
    theirs = F.col("on_team") != F.col("team_uid")
    return latest.groupBy(*EVENT_KEY).agg(
        F.max(F.when(ours & (F.col("on_athlete") == F.col("athlete_uid")), F.col("seconds"))).cast("int").alias("shooter_seconds"),
        F.count_if(ours).cast("int").alias("team_skaters"),
        F.avg(F.when(ours, F.col("seconds"))).alias("team_seconds"),
        F.count_if(theirs).cast("int").alias("opponent_skaters"),
        F.avg(F.when(theirs, F.col("seconds"))).alias("opponent_seconds"),
    )
