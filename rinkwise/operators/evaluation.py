"""The shots a report judges and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkwise.functions.columns import evaluation_scope, goal_label, scope_filter
from rinkwise.operators.metrics import METRIC_COLUMNS, quality_metrics
from rinkwise.sources.schemas import EVENT_KEY


def evaluation_frame(current_shots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current shots of any non-null class but blocked, labelled, with their stored score.

    Wider than the feature rows: shot type, shooter and strength are not
    tested, so unscored and unknown-shooter shots stay. Extra columns
    (strength, team, shooter, shot type, season type, and those in ``keep``) serve the
    breakdowns.
    """
    cls = F.col("class")
    return current_shots.filter(cls.isNotNull() & (cls != F.lit("blocked-shot"))).select(
        *EVENT_KEY,
        goal_label("class").alias("goal"),
        F.col("goal_probability").alias("prediction"),
        evaluation_scope("strength").alias("scope"),
        "strength",
        "team_uid",
        "athlete_uid",
        "shot",
        "danger",
        *keep,
    )


def in_scope(evaluation: DataFrame, scope: str | None) -> DataFrame:
    """Rows of a report scope; ``None`` applies no strength test at all."""
    if scope is None:
        return evaluation
    return evaluation.filter(scope_filter(scope))


def report(
    evaluation: DataFrame,
    group: list[str],
    ties: str = "min",
    unscored: str = "keep",
) -> DataFrame:
    """The four report metrics per group of evaluation rows.

    ``unscored="keep"`` follows the season report (unscored shots stay and
    rank last); ``"drop"`` judges scored shots only.
    """
    if unscored not in ("keep", "drop"):
        raise ValueError(f"unscored must be 'keep' or 'drop', not {unscored!r}")
    rows = evaluation
    if unscored == "drop":
        rows = rows.filter(F.col("prediction").isNotNull())
    return quality_metrics(rows, group, ties=ties).select(*group, *METRIC_COLUMNS)
