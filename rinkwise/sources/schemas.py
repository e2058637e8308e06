"""Declared schemas and keys of the play-by-play tables.

Every table is read under one of these schemas; nothing is inferred from the
data. Integer ids are 64-bit, timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_KEY = ["season_uid", "season_type", "game_uid", "sequence"]

EVENT_FIELDS = [
    StructField("season_uid", LongType()),
    StructField("season_type", IntegerType()),
    StructField("game_uid", LongType()),
    StructField("sequence", IntegerType()),
    StructField("date", DateType()),
    StructField("period_type", StringType()),
    StructField("period_number", IntegerType()),
    StructField("home", BooleanType()),
    StructField("time_elapsed", StringType()),
    StructField("time_remaining", StringType()),
    StructField("zone", StringType()),
    StructField("strength", StringType()),
    StructField("athlete_uid", LongType()),
    StructField("team_uid", LongType()),
]

AUDIT_FIELDS = [
    StructField("created_source", StringType()),
    StructField("created_timestamp", TimestampType()),
    StructField("modified_source", StringType()),
    StructField("modified_timestamp", TimestampType()),
]
AUDIT_COLUMNS = [f.name for f in AUDIT_FIELDS]


def _table(*fields: StructField) -> StructType:
    return StructType(list(fields))


SCHEMAS: dict[str, StructType] = {
    "shots": _table(
        *EVENT_FIELDS,
        StructField("danger", StringType()),
        StructField("class", StringType()),
        StructField("shot", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("goal_probability", DoubleType()),
        *AUDIT_FIELDS,
    ),
    "faceoffs": _table(
        *EVENT_FIELDS,
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("winner", BooleanType()),
        *AUDIT_FIELDS,
    ),
    "hits": _table(
        *EVENT_FIELDS,
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("hitman", BooleanType()),
        *AUDIT_FIELDS,
    ),
    "possessions": _table(
        *EVENT_FIELDS,
        StructField("class", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        *AUDIT_FIELDS,
    ),
    "blocks": _table(
        *EVENT_FIELDS,
        StructField("teammate", BooleanType()),
        *AUDIT_FIELDS,
    ),
    "penalties": _table(
        *EVENT_FIELDS,
        StructField("class", StringType()),
        StructField("type", StringType()),
        StructField("duration", IntegerType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("culprit", BooleanType()),
        *AUDIT_FIELDS,
    ),
    "shifts": _table(
        StructField("game_uid", LongType()),
        StructField("athlete_uid", LongType()),
        StructField("team_uid", LongType()),
        StructField("period", IntegerType()),
        StructField("start", StringType()),
        StructField("end", StringType()),
        StructField("duration", StringType()),
        StructField("shift", IntegerType()),
        *AUDIT_FIELDS,
    ),
    "schedules": _table(
        StructField("season_uid", LongType()),
        StructField("season_type", IntegerType()),
        StructField("game_uid", LongType()),
        StructField("team_uid", LongType()),
        StructField("home", BooleanType()),
        StructField("schedule_state", StringType()),
        StructField("game_state", StringType()),
        StructField("start_time", TimestampType()),
        *AUDIT_FIELDS,
    ),
    "bios": _table(
        StructField("athlete_uid", LongType()),
        StructField("full_name", StringType()),
        StructField("last_name", StringType()),
        StructField("birth_date", DateType()),
        StructField("birth_city", StringType()),
        StructField("birth_state", StringType()),
        StructField("birth_country", StringType()),
        StructField("nationality", StringType()),
        StructField("draft_year", IntegerType()),
        StructField("draft_round", IntegerType()),
        StructField("draft_pick", IntegerType()),
        StructField("position", StringType()),
        StructField("handedness", StringType()),
        StructField("height", IntegerType()),
        StructField("weight", IntegerType()),
        *AUDIT_FIELDS,
    ),
    "teams": _table(
        StructField("team_uid", LongType()),
        StructField("franchise_uid", LongType()),
        StructField("name", StringType()),
        StructField("code", StringType()),
        StructField("color", StringType()),
        *AUDIT_FIELDS,
    ),
    "seasons": _table(
        StructField("season_uid", LongType()),
        StructField("start", DateType()),
        StructField("end", DateType()),
        StructField("games", IntegerType()),
        StructField("post_start", DateType()),
        *AUDIT_FIELDS,
    ),
    "logs": _table(
        StructField("execution", StringType()),
        StructField("target", StringType()),
        StructField("date", DateType()),
        StructField("status", IntegerType()),
        StructField("start", TimestampType()),
        StructField("end", TimestampType()),
        *AUDIT_FIELDS,
    ),
}

# Primary keys. Event tables that store one row per participant add the athlete.
KEYS: dict[str, list[str]] = {
    "shots": EVENT_KEY,
    "blocks": EVENT_KEY,
    "faceoffs": EVENT_KEY + ["athlete_uid"],
    "hits": EVENT_KEY + ["athlete_uid"],
    "possessions": EVENT_KEY + ["athlete_uid"],
    "penalties": EVENT_KEY + ["athlete_uid"],
    "shifts": ["game_uid", "athlete_uid", "period", "shift"],
    "schedules": ["game_uid", "season_uid", "season_type", "team_uid"],
    "bios": ["athlete_uid"],
    "teams": ["team_uid"],
    "seasons": ["season_uid"],
    "logs": ["execution", "date"],
}

# Key under which landed versions of one row are folded together.
VERSION_KEYS: dict[str, list[str]] = {
    "shots": EVENT_KEY,
    "blocks": EVENT_KEY,
    "faceoffs": EVENT_KEY + ["athlete_uid"],
    "hits": EVENT_KEY + ["athlete_uid"],
    "possessions": EVENT_KEY + ["athlete_uid"],
    "penalties": EVENT_KEY + ["athlete_uid"],
    "shifts": ["game_uid", "athlete_uid", "period", "shift"],
    "schedules": ["game_uid", "team_uid"],
}

EVENT_TABLES = ["shots", "faceoffs", "hits", "possessions", "blocks", "penalties"]
TABLES = list(SCHEMAS)
# Tables of the core feed, whose loads and constraints are reported; shifts are an addition to it.
REPORTED_TABLES = [t for t in TABLES if t != "shifts"]

# Character limits of text columns (created/modified source apply to every table).
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    **{t: {"zone": 2} for t in EVENT_TABLES},
    "teams": {"code": 3, "color": 7},
}
LENGTH_LIMITS["shots"] = {"zone": 2, "danger": 2}
SOURCE_LENGTH_LIMIT = 255
