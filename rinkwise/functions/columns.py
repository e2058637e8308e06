from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

# The attacked net; coordinates are normalised so every team shoots at it.
NET_X = 89.0

# Game-situation scopes a model is trained and judged on.
SCOPES = ("fs", "st", "en")

# Ordinal codes of shot types as the model sees them (other text gives null).
SHOT_TYPE_CODES = {
    "backhand": 1,
    "snap": 2,
    "wrist": 2,
    "slap": 3,
    "tip-in": 4,
    "deflected": 4,
    "wrap-around": 5,
    "poke": 6,
    "cradle": 7,
    "between-legs": 8,
    "bat": 9,
}

# Ordinal codes of the previous event's type (goals and other text give null).
PREV_EVENT_CODES = {
    "faceoff": 1,
    "giveaway": 2,
    "takeaway": 3,
    "hit": 4,
    "blocked-shot": 5,
    "missed-shot": 6,
    "shot-on-goal": 7,
}

# Shot classes a model learns from; blocked shots only serve as context.
ELIGIBLE_CLASSES = ("goal", "shot-on-goal", "missed-shot")
REBOUND_CLASSES = ("shot-on-goal", "missed-shot", "blocked-shot")


def clock_seconds(text: Column | str) -> Column:
    """'MM:SS' period clock as whole seconds; null when null or malformed."""
    c = F.col(text) if isinstance(text, str) else text
    minutes = F.split_part(c, F.lit(":"), F.lit(1)).try_cast("int")
    seconds = F.split_part(c, F.lit(":"), F.lit(2)).try_cast("int")
    return minutes * 60 + seconds


def strength_digit(position: int, strength: Column | str = "strength") -> Column:
    """One digit (1-based position) of the four-digit strength code as an int."""
    c = F.col(strength) if isinstance(strength, str) else strength
    return F.substring(c, position, 1).try_cast("int")


def scope_filter(scope: str | None, strength: Column | str = "strength") -> Column:
    """Predicate of a game-situation scope over the strength code.

    ``None`` keeps any known strength, ``fs`` five-on-five, ``st`` special teams
    with a goalie in net (power plays, 4v4, 3v3, own goalie pulled) and ``en``
    shots at an empty net. Text compares exactly.
    """
    c = F.col(strength) if isinstance(strength, str) else strength
    fourth = F.substring(c, 4, 1)
    if scope is None:
        return c.isNotNull() & (c != F.lit(""))
    if scope == "fs":
        return c == F.lit("1551")
    if scope == "st":
        return (fourth == F.lit("1")) & (c != F.lit("1551"))
    if scope == "en":
        return fourth == F.lit("0")
    raise ValueError(f"unknown scope {scope!r}; expected None, 'fs', 'st' or 'en'")


def evaluation_scope(strength: Column | str = "strength") -> Column:
    """The scope a strength code falls in: 'fs', 'st', 'en' or null."""
    c = F.col(strength) if isinstance(strength, str) else strength
    fourth = F.substring(c, 4, 1)
    return (
        F.when(c == F.lit("1551"), F.lit("fs"))
        .when(fourth == F.lit("1"), F.lit("st"))
        .when(fourth == F.lit("0"), F.lit("en"))
    )


def situation(strength: Column | str = "strength") -> Column:
    """Like :func:`evaluation_scope` but 'unknown' for null, empty or other codes."""
    return F.coalesce(evaluation_scope(strength), F.lit("unknown"))


def code_of(c: Column | str, codes: dict[str, int]) -> Column:
    """Map exact text to its integer code; any other text or null gives null."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for text, code in codes.items():
        pairs += [F.lit(text), F.lit(code)]
    return F.create_map(*pairs)[col].cast("int")


def eligible_shot(cls: Column | str = "class", shot: Column | str = "shot") -> Column:
    """Goals, shots on goal and misses with a known shot type: what a model learns from."""
    c = F.col(cls) if isinstance(cls, str) else cls
    s = F.col(shot) if isinstance(shot, str) else shot
    return c.isin(*ELIGIBLE_CLASSES) & s.isNotNull()


def goal_label(cls: Column | str = "class") -> Column:
    c = F.col(cls) if isinstance(cls, str) else cls
    return F.when(c == F.lit("goal"), F.lit(1)).otherwise(F.lit(0))


def checked_cast(value: Column, source: DataType, target: DataType) -> tuple[Column, Column]:
    """A value cast to ``target``, null where it does not fit, and whether it did not.

    A fraction does not fit a whole-number type, neither as a number nor as text.
    """
    typed = value.try_cast(target)
    bad = value.isNotNull() & typed.isNull()
    if isinstance(target, IntegralType) and (isinstance(source, NumericType) or source.typeName() == "string"):
        bad = bad | F.coalesce(typed.cast("double") != value.try_cast("double"), F.lit(False))
    return typed, bad
