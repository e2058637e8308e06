"""Continuous rescoring of the games that arriving shot versions touch."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rinkwise.model import learner
from rinkwise.model.nightly import NightlyTables, nightly_run
from rinkwise.operators.selection import job_name
from rinkwise.streaming.shots import read_feed


def score_stream(
    spark: SparkSession,
    source: str,
    context: dict[str, DataFrame],
    model: PipelineModel,
    scope: str | None,
    tables: NightlyTables,
    checkpoint: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Rescore whole games whenever any of their shots arrives or changes.

    Each micro-batch is a scoring run of its own on ``tables``: it merges the versions it
    received, scores the games they touch from the merged shots and the other tables as they
    stand (``context``: faceoffs, hits, possessions, bios), and logs itself last. A batch that
    comes again after a failure finds its rows already there and gives the same scores.
    """
    job_name(scope)
    events = [context[name] for name in ("faceoffs", "hits", "possessions", "bios")]

    def write(batch: DataFrame, batch_id: int) -> None:
        nightly_run(tables, batch, events, scope, lambda rows: learner.score(model, rows))

    writer = read_feed(spark, source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query
