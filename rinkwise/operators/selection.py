"""Choosing games: candidates, a recency-decayed training sample, and changed games.

Training draws whole games per season: recent seasons are kept whole and
older ones at a geometrically decaying share. Scoring picks the games with
any shot written after the scoring job's last successful run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.functions.columns import eligible_shot, scope_filter
from rinkwise.operators.joins import join_dimension
from rinkwise.sources.tables import shared_dir

# Games of a season are spread over this many hash buckets (a power of two)
# when drawing a sample.
SAMPLE_BUCKETS = 1024


def job_name(scope: str | None, job: str = "score") -> str:
    """Run-log name of a scoped job: ``score`` for all situations, else ``<scope>_score``."""
    scope_filter(scope)
    return job if scope is None else f"{scope}_{job}"


def candidate_games(current_shots: DataFrame, scope: str | None) -> DataFrame:
    """Distinct (game_uid, season_uid) holding a model-eligible shot in the scope."""
    rows = current_shots.filter(eligible_shot() & scope_filter(scope))
    return rows.select("game_uid", "season_uid").distinct()


def _check_decay(grace: int, decay: float) -> None:
    if not 0.0 <= decay <= 1.0:
        raise ValueError(f"decay must lie in [0, 1], not {decay!r}")
    if grace < 0:
        raise ValueError(f"grace must be non-negative, not {grace!r}")


def sample_quota(games: DataFrame, grace: int = 5, decay: float = 1.0) -> DataFrame:
    """Per season: recency (newest 1), candidate count, kept share and exact quota.

    The per-season table is as small as the number of seasons, so ranking the
    seasons in one window is cheap.
    """
    _check_decay(grace, decay)
    per_season = games.groupBy("season_uid").agg(F.count(F.lit(1)).alias("candidates"))
    recency = F.dense_rank().over(Window.orderBy(F.desc("season_uid")))
    ranked = per_season.withColumn("recency", recency.cast("int"))
    ratio = F.when(F.col("recency") <= grace, F.lit(1.0)).otherwise(
        F.pow(F.lit(float(decay)), (F.col("recency") - grace).cast("double"))
    )
    quota = F.ceil(F.round(F.col("candidates") * F.col("ratio"), 9)).cast("long")
    if decay > 0:
        quota = F.greatest(quota, F.lit(1).cast("long"))
    return ranked.withColumn("ratio", ratio).withColumn("quota", quota).select(
        "season_uid", "recency", "candidates", "ratio", "quota"
    )


def _draw_key(seed: int, *cols: str) -> Column:
    """A non-negative 63-bit pseudo-random key of the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), 1)


def decay_sample(
    games: DataFrame, grace: int = 5, decay: float = 1.0, seed: int = 0
) -> DataFrame:
    """Exactly ``quota`` games per season, drawn uniformly from the seed.

    Games are ordered by a seeded hash of their id; the first ``quota`` per
    season are kept. No task sorts a whole season: games are spread over
    hash buckets, bucket counts give each bucket its offset, whole buckets
    below the quota are kept, and only the one boundary bucket per season is
    ranked.
    """
    # One row per game: drawn once and checkpointed, so the quota, bucket
    # and selection steps below do not each re-derive the candidate games.
    shared_dir(games.sparkSession)
    bits = SAMPLE_BUCKETS.bit_length() - 1
    keyed = (
        games.withColumn("_draw", _draw_key(seed, "game_uid"))
        .withColumn("_bucket", F.shiftright(F.col("_draw"), 63 - bits))
        .checkpoint()
    )
    quotas = sample_quota(keyed.select("game_uid", "season_uid"), grace, decay)
    buckets = keyed.groupBy("season_uid", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("season_uid").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        buckets.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        # One quota row per season: small whatever the data size.
        .join(F.broadcast(quotas.select("season_uid", "recency", "quota")), "season_uid")
        .withColumn("_need", F.col("quota") - F.col("_before"))
        .filter(F.col("_need") > 0)
        .select("season_uid", "_bucket", "recency", "_n", "_need")
    )
    tagged = join_dimension(keyed, offsets, ["season_uid", "_bucket"], "inner")
    whole = tagged.filter(F.col("_n") <= F.col("_need"))
    boundary = tagged.filter(F.col("_n") > F.col("_need"))
    order = Window.partitionBy("season_uid", "_bucket").orderBy("_draw", "game_uid")
    part = boundary.withColumn("_rank", F.row_number().over(order)).filter(
        F.col("_rank") <= F.col("_need")
    )
    cols = ["game_uid", "season_uid", "recency"]
    return whole.select(*cols).unionByName(part.select(*cols))


def run_cursor(logs: DataFrame) -> DataFrame:
    """Per job: the end of its latest successful run (null when none succeeded)."""
    ok_end = F.when(F.col("status") == 0, F.col("end"))
    return logs.groupBy("execution").agg(F.max(ok_end).alias("cursor"))


def job_cursor(logs: DataFrame, job: str):
    """The cursor of one job as a Python value (one aggregated row reaches the driver)."""
    row = (
        logs.filter((F.col("execution") == job) & (F.col("status") == 0))
        .agg(F.max("end").alias("cursor"))
        .first()
    )
    return None if row is None else row["cursor"]


def changed_games(shots: DataFrame, cursor) -> DataFrame:
    """Distinct games with any landed shot row modified strictly after the cursor.

    The cursor is a literal, so the comparison reaches the Parquet scan and
    row groups written before it are skipped. A null cursor selects every game.
    """
    rows = shots if cursor is None else shots.filter(
        F.col("modified_timestamp") > F.lit(cursor).cast("timestamp")
    )
    return rows.select("game_uid").distinct()


def split_of(seed: int, keys: list[str], shares=(70, 15, 15)) -> Column:
    """Train, validation or test for a row from a seeded hash of its key alone."""
    train, validation, _ = shares
    slot = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(100))
    return (
        F.when(slot < train, F.lit("train"))
        .when(slot < train + validation, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def select_games(
    shots: DataFrame,
    logs: DataFrame,
    scope: str | None,
    train: bool,
    grace: int = 5,
    decay: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The games a run works on: a recency-decayed sample to train on, or the changed ones to score.

    ``shots`` are the landed versions; training samples from their current
    rows, scoring compares every landed row with the scope's cursor.
    """
    if train:
        from rinkwise.operators.versions import current_rows

        games = decay_sample(candidate_games(current_rows(shots, "shots"), scope), grace, decay, seed)
        return games.select("game_uid")
    return changed_games(shots, job_cursor(logs, job_name(scope)))
