"""Streaming queries over a data folder's shot feed.

Each call runs its stream over what has landed (``availableNow``) with a
fresh checkpoint and sink below the shared folder, then returns the folded
result the stream maintains.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rinkwise.model import jobs
from rinkwise.model.nightly import NightlyTables
from rinkwise.operators import selection as sel
from rinkwise.plans.modeling import ensure_model, stores_for
from rinkwise.sources.tables import Tables, run_folder
from rinkwise.streaming import scoring
from rinkwise.streaming import shots as st


def _folder(spark: SparkSession, name: str) -> str:
    return run_folder(spark, "streams", f"{name}-{uuid.uuid4().hex}")


def stream_merge_shot_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current shots table kept up to date from the shot feed read as a stream."""
    base = _folder(spark, "merge_shots")
    st.merge_shot_stream(spark, st.feed_path(spark, root, "shots"), f"{base}/current", f"{base}/checkpoint")
    return st.current_table(spark, f"{base}/current").read()


def stream_changed_games(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Games needing a rescore after the scope's scoring cursor, from the shot stream."""
    base = _folder(spark, "changed_games")
    cursor = sel.job_cursor(Tables(spark, root).raw("logs"), sel.job_name(scope))
    st.changed_games_stream(
        spark, st.feed_path(spark, root, "shots"), cursor, f"{base}/games", f"{base}/checkpoint"
    )
    return st.read_changed_games(spark, f"{base}/games")


def stream_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-season attempts, goals, expected goals and scored shots, each key at its latest version."""
    base = _folder(spark, "season_totals")
    st.season_totals_stream(spark, st.feed_path(spark, root, "shots"), f"{base}/current", f"{base}/checkpoint")
    return st.read_totals(spark, f"{base}/current")


def stream_score_changed_shots(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Scores of every feature row in games touched by the shot stream, rescored whole."""
    stores = stores_for(spark, root)
    ensure_model(spark, stores, scope)
    model, _ = jobs.load_model(spark, stores, scope)
    t = Tables(spark, root)
    context = {n: t.raw(n) for n in ("faceoffs", "hits", "possessions", "bios")}
    base = _folder(spark, "score_shots")
    tables = NightlyTables.below(spark, base)
    scoring.score_stream(spark, st.feed_path(spark, root, "shots"), context, model, scope, tables, f"{base}/checkpoint")
    return tables.scores.read()
