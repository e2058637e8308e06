"""Landing and data-quality queries: typed loads, rule breaches, versions, coverage.

Queries that must persist results (current tables, quarantines) write below
an output folder. Without one they take a fresh folder below the cluster's
shared folder (``spark.checkpoint.dir``), never an existing path.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.operators.versions import current_rows, drop_null_keys, version_history
from rinkwise.sources import loading
from rinkwise.sources.schemas import EVENT_KEY, EVENT_TABLES, REPORTED_TABLES, SCHEMAS, VERSION_KEYS
from rinkwise.sources.tables import Tables, run_folder, shared_dir

UTC = dt.timezone.utc
# Corrections modified after this instant arrived after the last logged scoring run.
LATE_CORRECTION_CUTOFF = dt.datetime(2024, 6, 20, 9, 0, tzinfo=UTC)
# Rows created more than this long after their game day count as late.
LATE_AFTER = dt.timedelta(hours=72)

VERSIONED_EVENT_TABLES = ["faceoffs", "hits", "possessions", "blocks", "penalties"]
VERSIONED_TABLES = ["shots"] + VERSIONED_EVENT_TABLES + ["schedules"]
SUMMARY_KEYS = {
    **VERSION_KEYS,
    "schedules": ["game_uid", "season_uid", "season_type", "team_uid"],
}


def _fresh(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else run_folder(spark, f"{name}-{uuid.uuid4().hex}")


def merge_shot_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold the landed shot feed into the current shots table, written partitioned by season.

    The landed feed is only read. The current table is written to ``out`` (a
    new folder) and returned as read back from there.
    """
    folder = _fresh(spark, out, "shots_current")
    raw = Tables(spark, root).raw("shots")
    current = current_rows(drop_null_keys(raw, EVENT_KEY), "shots")
    current.write.partitionBy("season_uid").parquet(folder)
    return spark.read.schema(SCHEMAS["shots"]).parquet(folder).select(*SCHEMAS["shots"].names)


def merge_event_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold the faceoff, hit, possession, block and penalty feeds into current tables.

    Each table's history (winning row plus its count of distinct versions) is
    checkpointed once; the current table and the summary rows both come from
    it without re-reading the feed.
    """
    shared_dir(spark)
    folder = _fresh(spark, out, "events_current")
    t = Tables(spark, root)
    parts = []
    for table in VERSIONED_EVENT_TABLES:
        keys = VERSION_KEYS[table]
        hist = version_history(t.raw(table), keys, tie_break=table == "penalties").checkpoint()
        hist.drop("versions").write.partitionBy("season_uid").parquet(f"{folder}/{table}")
        athlete = F.col("athlete_uid") if "athlete_uid" in keys else F.lit(None).cast("long")
        parts.append(
            hist.select(
                F.lit(table).alias("table_name"),
                *EVENT_KEY,
                athlete.alias("athlete_uid"),
                "modified_timestamp",
                F.col("versions").cast("long").alias("versions"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed table: rows, distinct keys, corrected keys and exact resends.

    Each table is shuffled once by its key; distinct rows and per-key counts
    are then found inside those partitions.
    """
    t = Tables(spark, root)
    parts = []
    for table in VERSIONED_TABLES:
        keys = SUMMARY_KEYS[table]
        raw = t.raw(table).repartition(*keys)
        distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = distinct.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_distinct"), F.sum("_copies").alias("_rows")
        )
        parts.append(
            per_key.agg(
                F.sum("_rows").cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("keys"),
                F.count_if(F.col("_distinct") > 1).cast("long").alias("corrected_keys"),
                (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("resent_rows"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(
    spark: SparkSession,
    root: str,
    cutoff: dt.datetime = LATE_CORRECTION_CUTOFF,
) -> DataFrame:
    """Per event table and season: rows, rows first loaded over three days late, late corrections."""
    t = Tables(spark, root)
    late_micros = int(LATE_AFTER.total_seconds() * 1_000_000)
    parts = []
    for table in EVENT_TABLES:
        raw = t.raw(table)
        day_start = F.unix_date("date").cast("long") * 86_400_000_000
        lateness = F.unix_micros("created_timestamp") - day_start
        late = F.col("date").isNotNull() & (lateness > late_micros)
        corrected = (F.col("modified_source") == "feed_correction") & (
            F.col("modified_timestamp") > F.lit(cutoff)
        )
        parts.append(
            raw.groupBy("season_uid").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.count_if(corrected).alias("corrected_after_cutoff"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def load_typed_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every table under its declared schema; quarantine rejects with their reason.

    Accepted rows land in ``<out>/<table>/quality=accepted`` as typed tables for
    the other jobs, rejected ones in ``quality=rejected`` with ``reason``.
    Counts are read back from what was written.
    """
    folder = _fresh(spark, out, "typed")
    parts = []
    for table in REPORTED_TABLES:
        loaded = loading.load_table(spark, root, table).withColumn(
            "quality",
            F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")),
        )
        loaded.write.partitionBy("quality").parquet(f"{folder}/{table}")
        written = spark.read.parquet(f"{folder}/{table}")
        parts.append(
            written.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("quality") == "accepted").alias("accepted"),
                F.count_if(F.col("quality") == "rejected").alias("rejected"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key, not-null and length breaches per table as a data-quality report."""
    t = Tables(spark, root)
    parts = [loading.constraint_violations(t.raw(table), table) for table in REPORTED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def drop_null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per season: penalty rows a keyed write keeps, and those it drops for a null key part."""
    keys = VERSION_KEYS["penalties"]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return Tables(spark, root).raw("penalties").groupBy("season_uid").agg(
        F.count_if(complete).alias("kept"),
        F.count_if(~complete).alias("dropped"),
    )


def schedule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season: scheduled games, games with shots, and each side's unmatched games."""
    t = Tables(spark, root)
    sched = t.raw("schedules").groupBy("season_uid", "game_uid").agg(
        F.max(F.col("schedule_state") == "PPD").alias("ppd")
    )
    shot_games = t.raw("shots").select("season_uid", "game_uid").distinct()
    has_shots = shot_games.select("game_uid").distinct().withColumn("_shots", F.lit(True))
    has_sched = sched.select("game_uid").distinct().withColumn("_sched", F.lit(True))
    s_side = sched.join(has_shots, "game_uid", "left").groupBy("season_uid").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(F.col("_shots").isNull()).alias("scheduled_without_shots"),
        F.count_if(F.coalesce("ppd", F.lit(False))).alias("postponed"),
    )
    h_side = shot_games.join(has_sched, "game_uid", "left").groupBy("season_uid").agg(
        F.count(F.lit(1)).alias("with_shots"),
        F.count_if(F.col("_sched").isNull()).alias("shots_without_schedule"),
    )
    both = s_side.join(h_side, "season_uid", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "season_uid",
        F.coalesce("scheduled", zero).alias("scheduled"),
        F.coalesce("with_shots", zero).alias("with_shots"),
        F.coalesce("scheduled_without_shots", zero).alias("scheduled_without_shots"),
        F.coalesce("shots_without_schedule", zero).alias("shots_without_schedule"),
        F.coalesce("postponed", zero).alias("postponed"),
    )
