"""Per-shot features: game situation, geometry and the previous event.

The twenty features are those a goal-probability model reads, in its input
order. Feature rows are model-eligible shots (goals, shots on goal and misses
with a known shot type) in a game-situation scope whose shooter is known. The
previous event comes from the full timeline, so blocked shots, unknown
shooters and out-of-scope shots still serve as context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.functions.columns import (
    NET_X,
    PREV_EVENT_CODES,
    REBOUND_CLASSES,
    SHOT_TYPE_CODES,
    clock_seconds,
    code_of,
    eligible_shot,
    goal_label,
    scope_filter,
    strength_digit,
)
from rinkwise.operators.joins import join_dimension
from rinkwise.operators.timeline import GAME_KEY, timeline_rows, with_previous_event
from rinkwise.sources.schemas import EVENT_KEY

SITUATION_FEATURES = ["advantage", "total", "offwing", "empty_net", "behind_net", "shot"]
GEOMETRY_FEATURES = ["shot_distance", "shot_angle"]
PREVIOUS_FEATURES = [
    "event_distance",
    "event_angle",
    "distance_roc",
    "angle_roc",
    "rebound",
    "rush",
    "prev_event",
    "x_flip",
    "y_flip",
    "time_change",
    "x_change",
    "y_change",
]
FEATURES = SITUATION_FEATURES + GEOMETRY_FEATURES + PREVIOUS_FEATURES
# What a game's state adds; the twenty features leave it out on purpose.
CONTEXT_FEATURES = ["period", "seconds_left", "home", "lead"]
FEATURE_COLUMNS = EVENT_KEY + FEATURES + ["goal"]

# Gap in seconds within which a shot counts as a rebound, or a rush after the neutral zone.
QUICK_SECONDS = 3
# Gap in seconds within which a shot counts as a rush after the defensive zone.
RUSH_FROM_DEFENCE_SECONDS = 5
# Stand-in gap when two events share a clock second.
SAME_SECOND_GAP = 0.5


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _acos_degrees(ratio: Column) -> Column:
    return F.degrees(F.acos(F.round(ratio, 5)))


def situation_columns() -> dict[str, Column]:
    s2, s3, s4 = strength_digit(2), strength_digit(3), strength_digit(4)
    y, zone, hand = F.col("y"), F.col("zone"), F.col("handedness")
    offwing = ((zone == "OZ") & (hand == "R") & (y > 0)) | (
        (zone == "OZ") & (hand == "L") & (y < 0)
    )
    return {
        "advantage": s2 - s3,
        "total": s2 + s3,
        "offwing": _flag(offwing),
        "empty_net": F.lit(1) - s4,
        "behind_net": _flag(F.col("x") >= NET_X),
        "shot": code_of("shot", SHOT_TYPE_CODES),
    }


def geometry_columns() -> dict[str, Column]:
    dx, y = F.col("x") - NET_X, F.col("y")
    d = F.sqrt(dx * dx + y * y)
    return {
        "shot_distance": d,
        "shot_angle": _acos_degrees(F.abs(y) / F.nullif(d, F.lit(0.0))),
    }


def previous_columns() -> dict[str, Column]:
    x, y, px, py = F.col("x"), F.col("y"), F.col("prev_x"), F.col("prev_y")
    dt = F.col("time_elapsed") - F.col("prev_time_elapsed")
    ux, vx = x - NET_X, px - NET_X
    norm = F.sqrt(ux * ux + y * y) * F.sqrt(vx * vx + py * py)
    event_distance = F.sqrt((x - px) * (x - px) + (y - py) * (y - py))
    event_angle = _acos_degrees((ux * vx + y * py) / F.nullif(norm, F.lit(0.0)))
    prev_type, prev_zone = F.col("prev_event_type"), F.col("prev_zone")
    return {
        "event_distance": event_distance,
        "event_angle": event_angle,
        "distance_roc": F.when(dt == 0, event_distance / SAME_SECOND_GAP).otherwise(
            event_distance / dt
        ),
        "angle_roc": F.when(dt == 0, event_angle / SAME_SECOND_GAP)
        .when(dt <= QUICK_SECONDS, event_angle / dt)
        .otherwise(F.lit(0.0)),
        "rebound": _flag(prev_type.isin(*REBOUND_CLASSES) & (dt <= QUICK_SECONDS)),
        "rush": _flag(
            ((prev_zone == "NZ") & (dt <= QUICK_SECONDS))
            | ((prev_zone == "DZ") & (dt <= RUSH_FROM_DEFENCE_SECONDS))
        ),
        "prev_event": code_of(prev_type, PREV_EVENT_CODES),
        "x_flip": _flag((px >= NET_X) & (x < NET_X)),
        "y_flip": _flag(F.signum(py) != F.signum(y)),
        "time_change": dt.cast("int"),
        "x_change": F.abs(x - px),
        "y_change": F.abs(y - py),
    }


FEATURE_TYPES = {
    "advantage": "int",
    "total": "int",
    "offwing": "int",
    "empty_net": "int",
    "behind_net": "int",
    "shot": "int",
    "shot_distance": "double",
    "shot_angle": "double",
    "event_distance": "double",
    "event_angle": "double",
    "distance_roc": "double",
    "angle_roc": "double",
    "rebound": "int",
    "rush": "int",
    "prev_event": "int",
    "x_flip": "int",
    "y_flip": "int",
    "time_change": "int",
    "x_change": "double",
    "y_change": "double",
    "goal": "int",
}


def shot_context(
    shots: DataFrame,
    faceoffs: DataFrame,
    hits: DataFrame,
    possessions: DataFrame,
    games: DataFrame | None = None,
    collapse_copies: bool = False,
) -> DataFrame:
    """Current shot rows of the timeline with their previous event attached."""
    tl = with_previous_event(
        timeline_rows(shots, faceoffs, hits, possessions, games, collapse_copies)
    )
    return tl.filter(F.col("is_shot"))


def eligible_context(context: DataFrame, bios: DataFrame, scope: str | None) -> DataFrame:
    """Model-eligible shots in scope whose shooter is in ``bios``, with handedness."""
    rows = context.filter(eligible_shot("event_type", "shot") & scope_filter(scope))
    hands = bios.select("athlete_uid", "handedness")
    return join_dimension(rows, hands, "athlete_uid", "inner")


def compute_features(
    rows: DataFrame, columns: list[str] = FEATURES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Event key, the requested feature columns and the goal label (plus ``keep``)."""
    exprs = {
        **situation_columns(),
        **geometry_columns(),
        **previous_columns(),
        "goal": goal_label("event_type"),
    }
    wanted = list(columns) + (["goal"] if "goal" not in columns else [])
    return rows.select(
        *EVENT_KEY, *[exprs[c].cast(FEATURE_TYPES[c]).alias(c) for c in wanted], *keep
    )


def shot_features(
    shots: DataFrame,
    faceoffs: DataFrame,
    hits: DataFrame,
    possessions: DataFrame,
    bios: DataFrame,
    scope: str | None = None,
    games: DataFrame | None = None,
    collapse_copies: bool = False,
) -> DataFrame:
    """One row per model-eligible shot: event key, twenty features and the goal label.

    Inputs are the landed tables; versions are folded inside. ``games`` (a
    DataFrame with ``game_uid``) limits the work to those games;
    ``collapse_copies`` drops resends before shuffling (see the timeline).
    """
    scope_filter(scope)
    context = shot_context(shots, faceoffs, hits, possessions, games, collapse_copies)
    return compute_features(eligible_context(context, bios, scope))


def with_game_context(shots: DataFrame) -> DataFrame:
    """Add what a shot's game looked like: period, seconds left in it, home side and lead.

    ``shots`` holds all current shots, since every goal counts for the score, with
    ``time_remaining`` as clock text. The lead is the goals of the shot's team so far minus
    those of any other, without the shot itself; goals of an unknown team count for nobody.
    """
    so_far = Window.partitionBy(*GAME_KEY).orderBy("sequence").rowsBetween(Window.unboundedPreceding, -1)
    own_so_far = Window.partitionBy(*GAME_KEY, "team_uid").orderBy("sequence").rowsBetween(Window.unboundedPreceding, -1)
    # A goal without a place in the game has no shots after it.
    scored = (F.col("class") == "goal") & F.col("team_uid").isNotNull() & F.col("sequence").isNotNull()
    rows = shots.withColumn("scored", F.when(scored, 1).otherwise(0))
    goals, own = (F.coalesce(F.sum("scored").over(w), F.lit(0)) for w in (so_far, own_so_far))
    return rows.withColumns(
        {
            "period": F.col("period_number").cast("int"),
            "seconds_left": clock_seconds("time_remaining"),
            "home": F.col("home").cast("int"),
            "lead": F.when(F.col("team_uid").isNotNull(), 2 * own - goals).cast("int"),
        }
    ).drop("scored")
