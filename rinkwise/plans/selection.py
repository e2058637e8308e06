"""Game selection queries: what a training run samples and what a scoring run rescores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.operators import selection as sel
from rinkwise.operators.features import shot_features as feature_rows
from rinkwise.sources.schemas import EVENT_KEY
from rinkwise.sources.tables import Tables

# Recency-decay defaults: seasons kept whole, and the share kept per older season step.
GRACE = 5
DECAY = 1.0
SEED = 42


def candidate_games(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Games holding at least one model-eligible shot in the scope."""
    return sel.candidate_games(Tables(spark, root).current("shots"), scope)


def decay_sample_quota(
    spark: SparkSession,
    root: str,
    scope: str | None = None,
    grace: int = GRACE,
    decay: float = DECAY,
) -> DataFrame:
    """Per season: recency, candidate games, kept share and exact quota."""
    return sel.sample_quota(candidate_games(spark, root, scope), grace, decay)


def decay_sample_games(
    spark: SparkSession,
    root: str,
    scope: str | None = None,
    grace: int = GRACE,
    decay: float = DECAY,
    seed: int = SEED,
) -> DataFrame:
    """Training games per season: recent seasons whole, older ones decaying."""
    return sel.decay_sample(candidate_games(spark, root, scope), grace, decay, seed)


def run_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Per job in the run log: end of its latest successful run."""
    return sel.run_cursor(Tables(spark, root).raw("logs"))


def changed_games(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Games with a shot row modified after the scope's scoring cursor."""
    t = Tables(spark, root)
    cursor = sel.job_cursor(t.raw("logs"), sel.job_name(scope))
    return sel.changed_games(t.raw("shots"), cursor)


def training_feature_rows(
    spark: SparkSession,
    root: str,
    scope: str | None = None,
    grace: int = GRACE,
    decay: float = DECAY,
    seed: int = SEED,
) -> DataFrame:
    """Feature rows of the recency-sampled games: the training input."""
    t = Tables(spark, root)
    games = decay_sample_games(spark, root, scope, grace, decay, seed)
    return feature_rows(
        t.raw("shots"), t.raw("faceoffs"), t.raw("hits"), t.raw("possessions"),
        t.raw("bios"), scope, games,
    )


def changed_game_features(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Feature rows of every game changed since the scope's last successful scoring run."""
    t = Tables(spark, root)
    games = changed_games(spark, root, scope)
    return feature_rows(
        t.raw("shots"), t.raw("faceoffs"), t.raw("hits"), t.raw("possessions"),
        t.raw("bios"), scope, games,
    )


def split_dataset(
    spark: SparkSession, root: str, scope: str | None = None, seed: int = SEED
) -> DataFrame:
    """Each feature row's split (train 70%, validation 15%, test 15%) from its key and seed."""
    t = Tables(spark, root)
    rows = feature_rows(
        t.raw("shots"), t.raw("faceoffs"), t.raw("hits"), t.raw("possessions"),
        t.raw("bios"), scope,
    )
    return rows.select(*EVENT_KEY, sel.split_of(seed, EVENT_KEY).alias("split"))


def games_frame(spark: SparkSession, game_uids: list[int]) -> DataFrame:
    """A small frame of chosen game ids, for the ``games`` parameter of feature queries."""
    return spark.createDataFrame([(int(g),) for g in game_uids], "game_uid long").select(
        F.col("game_uid")
    )
