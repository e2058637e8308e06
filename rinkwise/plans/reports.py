"""Reports on stored scores: quality by season, situation, team, and breakdowns.

The scores judged are those stored in ``shots.goal_probability`` by the last
scoring run. Reports read current shots (latest version per event key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.functions.columns import clock_seconds, evaluation_scope, scope_filter, situation
from rinkwise.operators import evaluation as ev
from rinkwise.operators.features import eligible_context, shot_context
from rinkwise.operators.joins import join_dimension
from rinkwise.operators.metrics import binned_auc
from rinkwise.operators.shifts import ice_time, on_ice, on_ice_totals
from rinkwise.operators.versions import current_rows
from rinkwise.sources.schemas import EVENT_KEY
from rinkwise.sources.tables import Tables

SCOPE_NAMES = ("all", "fs", "st", "en")


def _evaluation(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluation_frame(Tables(spark, root).current("shots"))


def evaluation_rows(spark: SparkSession, root: str) -> DataFrame:
    """The shots the reports judge: event key, goal label, stored score and scope."""
    return _evaluation(spark, root).select(
        *EVENT_KEY, "goal", "prediction", "scope"
    )


def season_report(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Goal difference, calibration, log loss and rank AUC per season, newest first."""
    scope_filter(scope)
    rows = ev.in_scope(_evaluation(spark, root), scope)
    return ev.report(rows, ["season_uid"]).orderBy(F.desc("season_uid"))


def pooled_report(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """The season report's metrics over all seasons as one row."""
    scope_filter(scope)
    rows = ev.in_scope(_evaluation(spark, root), scope)
    return ev.report(rows, [])


def _with_scopes(rows: DataFrame) -> DataFrame:
    """Each evaluation row once under 'all' and once under its own scope, if any."""
    scopes = F.when(F.col("scope").isNull(), F.array(F.lit("all"))).otherwise(
        F.array(F.lit("all"), F.col("scope"))
    )
    return rows.withColumn("scope", F.explode(scopes))


def situation_season_report(spark: SparkSession, root: str) -> DataFrame:
    """The season report for all situations, full strength, special teams and empty net."""
    rows = _with_scopes(_evaluation(spark, root))
    return (
        ev.report(rows, ["scope", "season_uid"])
        .orderBy("scope", F.desc("season_uid"))
    )


def season_report_scored_only(
    spark: SparkSession, root: str, scope: str | None = None
) -> DataFrame:
    """Season report over scored shots with tied scores sharing their mean rank."""
    scope_filter(scope)
    rows = ev.in_scope(_evaluation(spark, root), scope)
    return ev.report(rows, ["season_uid"], ties="mid", unscored="drop").orderBy(
        F.desc("season_uid")
    )


def season_type_report(spark: SparkSession, root: str) -> DataFrame:
    """The season report split by regular season and play-offs."""
    return ev.report(_evaluation(spark, root), ["season_uid", "season_type"]).orderBy(
        F.desc("season_uid"), "season_type"
    )


def team_report(spark: SparkSession, root: str) -> DataFrame:
    """The season report's metrics per shooting team over all seasons."""
    return ev.report(_evaluation(spark, root), ["team_uid"])


def approx_season_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per-season AUC of stored scores from fine score bins, without ranking rows."""
    rows = _evaluation(spark, root).filter(F.col("prediction").isNotNull())
    return binned_auc(rows, ["season_uid"])


def _scored(spark: SparkSession, root: str) -> DataFrame:
    rows = _evaluation(spark, root).filter(F.col("prediction").isNotNull())
    return rows.select(
        "season_uid",
        F.col("goal").alias("actual"),
        F.when(F.col("prediction") > 0.5, 1).otherwise(0).alias("predicted"),
        "prediction",
    )


def confusion_matrix_stored(spark: SparkSession, root: str) -> DataFrame:
    """Scored evaluation shots by actual goal and by stored score above one half."""
    return confusion_cells(_scored(spark, root)).selectExpr(
        "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) as (actual, predicted, rows)"
    ).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long")
    )


def classification_report_frame(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages.

    ``cells`` holds one row with counts ``c00``, ``c01``, ``c10``, ``c11``
    (actual, predicted). A ratio with a zero divisor is 0.
    """

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    tp1, fp1, fn1 = F.col("c11"), F.col("c01"), F.col("c10")
    tp0, fp0, fn0 = F.col("c00"), F.col("c10"), F.col("c01")
    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    s0, s1 = F.col("c00") + F.col("c01"), F.col("c10") + F.col("c11")
    p0, r0 = ratio(tp0, tp0 + fp0), ratio(tp0, tp0 + fn0)
    p1, r1 = ratio(tp1, tp1 + fp1), ratio(tp1, tp1 + fn1)
    f0 = ratio(2 * p0 * r0, p0 + r0)
    f1 = ratio(2 * p1 * r1, p1 + r1)
    acc = ratio(tp0 + tp1, total)
    wide = cells.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        acc.alias("acc"), total.alias("n"),
    )

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(label, precision, recall, f1, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    return wide.select(
        F.explode(
            F.array(
                row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
                row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
                row("accuracy", none, none, F.col("acc"), F.col("n")),
                row(
                    "macro avg",
                    (F.col("p0") + F.col("p1")) / 2,
                    (F.col("r0") + F.col("r1")) / 2,
                    (F.col("f0") + F.col("f1")) / 2,
                    F.col("n"),
                ),
                row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
            )
        ).alias("r")
    ).select(
        F.col("r.label").alias("label"),
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("long").alias("support"),
    )


def confusion_cells(scored: DataFrame) -> DataFrame:
    """One row of (actual, predicted) counts ``c00``..``c11``."""
    return scored.groupBy().agg(
        *[
            F.count_if((F.col("actual") == a) & (F.col("predicted") == p)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )


def classification_report_stored(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of stored scores thresholded at one half."""
    return classification_report_frame(confusion_cells(_scored(spark, root)))


def reliability_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores against observed goal rates in ten score bands per season."""
    rows = _scored(spark, root).withColumn(
        "band", F.least(F.floor(F.col("prediction") * 10), F.lit(9)).cast("int")
    )
    return rows.groupBy("season_uid", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("actual").cast("long").alias("goals"),
        F.avg("prediction").alias("mean_score"),
        (F.sum("actual") / F.count(F.lit(1))).alias("goal_rate"),
    )


def shot_type_goal_rates(spark: SparkSession, root: str) -> DataFrame:
    """Goal rate and mean stored score per shot type over the judged shots."""
    return _evaluation(spark, root).groupBy("shot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("goal").cast("long").alias("goals"),
        (F.sum("goal") / F.count(F.lit(1))).alias("goal_rate"),
        F.avg("prediction").alias("mean_probability"),
    )


def _shooter_totals(spark: SparkSession, root: str, *split: str) -> DataFrame:
    """Scored shots, goals and expected goals per shooter and ``split``, with the shooter's name."""
    t = Tables(spark, root)
    rows = ev.evaluation_frame(t.current("shots")).dropna(subset=["prediction", "athlete_uid", *split])
    per = rows.groupBy("athlete_uid", *split).agg(
        F.count(F.lit(1)).alias("shots"),
        F.sum("goal").cast("long").alias("goals"),
        F.sum("prediction").alias("expected"),
    )
    names = t.raw("bios").select("athlete_uid", "full_name")
    return join_dimension(per, names, "athlete_uid", "left").select(
        "athlete_uid",
        *split,
        "full_name",
        "shots",
        "goals",
        "expected",
        (F.col("goals") - F.col("expected")).alias("goals_above_expected"),
    )


def shooter_goals_above_expected(spark: SparkSession, root: str) -> DataFrame:
    """Per shooter: scored shots, goals, expected goals and goals above expected."""
    return _shooter_totals(spark, root)


def shooter_expected_by_situation(spark: SparkSession, root: str) -> DataFrame:
    """Goals above expected per shooter at full strength, on special teams and at an empty net.

    Shots whose strength is unknown count in none of them.
    """
    return _shooter_totals(spark, root, "scope")


def team_game_expected(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled game and team: goals and expected goals for and against."""
    t = Tables(spark, root)
    sched = t.current("schedules").select("game_uid", "team_uid", "season_uid", "season_type")
    rows = _evaluation(spark, root)
    per_team = rows.groupBy("game_uid", "team_uid").agg(
        F.sum("goal").cast("long").alias("goals"),
        F.sum("prediction").alias("expected"),
    )
    mine = sched.join(per_team, ["game_uid", "team_uid"], "left")
    game = mine.groupBy("game_uid").agg(
        F.sum("goals").alias("game_goals"), F.sum("expected").alias("game_expected")
    )
    both = mine.join(game, "game_uid")
    gf = F.coalesce("goals", F.lit(0)).cast("long")
    xf = F.coalesce("expected", F.lit(0.0))
    return both.select(
        "game_uid",
        "team_uid",
        "season_uid",
        "season_type",
        gf.alias("goals_for"),
        xf.alias("expected_for"),
        (F.coalesce("game_goals", F.lit(0)) - gf).cast("long").alias("goals_against"),
        (F.coalesce("game_expected", F.lit(0.0)) - xf).alias("expected_against"),
    )


def team_season_expected(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: games, goals and expected goals for and against, and share."""
    t = Tables(spark, root)
    games = team_game_expected(spark, root)
    per = games.groupBy("season_uid", "season_type", "team_uid").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("expected_for").alias("expected_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("expected_against").alias("expected_against"),
    )
    names = t.raw("teams").select("team_uid", "name")
    tot = F.col("expected_for") + F.col("expected_against")
    return join_dimension(per, names, "team_uid", "left").select(
        "season_uid",
        "season_type",
        "team_uid",
        "name",
        "games",
        "goals_for",
        "expected_for",
        "goals_against",
        "expected_against",
        F.when(tot == 0, F.lit(None)).otherwise(F.col("expected_for") / tot).alias(
            "expected_share"
        ),
    )


def situation_shot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shot attempts by outcome per season and game situation."""
    shots = Tables(spark, root).current("shots")
    cls = F.col("class")
    return (
        shots.withColumn("situation", situation("strength"))
        .groupBy("season_uid", "situation")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(cls == "goal").alias("goals"),
            F.count_if(cls == "shot-on-goal").alias("on_goal"),
            F.count_if(cls == "missed-shot").alias("missed"),
            F.count_if(cls == "blocked-shot").alias("blocked"),
        )
    )


def orphan_shooters(spark: SparkSession, root: str) -> DataFrame:
    """Per season, eligible-class shots that lose their shooter in the feature join."""
    t = Tables(spark, root)
    shots = t.current("shots").filter(
        F.col("class").isin("goal", "shot-on-goal", "missed-shot")
    )
    known = t.raw("bios").select("athlete_uid", F.lit(True).alias("_known"))
    tagged = join_dimension(shots, known, "athlete_uid", "left")
    unknown = F.col("athlete_uid").isNotNull() & F.col("_known").isNull()
    return tagged.groupBy("season_uid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("athlete_uid").isNull()).alias("null_shooter"),
        F.count_if(unknown).alias("unknown_shooter"),
        F.count_distinct(F.when(unknown, F.col("athlete_uid"))).alias("unknown_athletes"),
    )


def stored_score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season and scope: evaluation shots, scored ones, and model-eligible shots."""
    t = Tables(spark, root)
    evals = _with_scopes(_evaluation(spark, root)).groupBy("season_uid", "scope").agg(
        F.count(F.lit(1)).alias("evaluation"),
        F.count_if(F.col("prediction").isNotNull()).alias("scored"),
    )
    context = shot_context(t.raw("shots"), t.raw("faceoffs"), t.raw("hits"), t.raw("possessions"))
    feats = eligible_context(context, t.raw("bios"), None).select(
        "season_uid", evaluation_scope("strength").alias("scope")
    )
    eligible = _with_scopes(feats).groupBy("season_uid", "scope").agg(
        F.count(F.lit(1)).alias("eligible")
    )
    return evals.join(eligible, ["season_uid", "scope"], "left").select(
        "season_uid",
        "scope",
        "evaluation",
        "scored",
        F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
    )


def export_season_report_csv(
    spark: SparkSession, root: str, folder: str | None = None, scope: str | None = None
) -> DataFrame:
    """Write the season report as CSV text with a header line to a new folder.

    Without ``folder`` a fresh one below the shared folder is used. The rows
    returned are the report as read back from the CSV files.
    """
    import uuid

    from rinkwise.sources.export import export_csv, read_report_csv
    from rinkwise.sources.tables import run_folder

    folder = folder or run_folder(spark, f"season_report_csv-{uuid.uuid4().hex}")
    export_csv(season_report(spark, root, scope), folder)
    return read_report_csv(spark, folder).orderBy(F.desc("season_uid"))


def current_shots(spark: SparkSession, root: str) -> DataFrame:
    """Current shot rows (latest version per event key)."""
    return current_rows(Tables(spark, root).raw("shots"), "shots")


def danger_goal_rates(spark: SparkSession, root: str) -> DataFrame:
    """Goal rate and mean stored score per feed danger label (HD, MD, LD, null).

    The feed labels shots high, medium or low danger by its own rule; this
    compares that label with what happened and with the stored scores, over
    the shots the reports judge.
    """
    return _evaluation(spark, root).groupBy("danger").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("goal").cast("long").alias("goals"),
        (F.sum("goal") / F.count(F.lit(1))).alias("goal_rate"),
        F.avg("prediction").alias("mean_probability"),
        F.count_if(F.col("prediction").isNotNull()).alias("scored"),
    )


def on_ice_expected(spark: SparkSession, root: str) -> DataFrame:
    """Per season, team and player: time on the ice, and goals and expected goals during it.

    A player's shots against are those of any other team. Games that no schedule names are
    left out.
    """
    t = Tables(spark, root)
    shots = ev.evaluation_frame(t.current("shots"), keep=("period_number", "time_elapsed")).where(
        "prediction IS NOT NULL AND team_uid IS NOT NULL"
    )
    games = t.current("schedules").groupBy("game_uid").agg(F.max("season_uid").alias("season_uid"))
    totals = on_ice_totals(shots.withColumn("time_elapsed", clock_seconds("time_elapsed")), t.raw("shifts"))
    sums = ["seconds", "goals_for", "expected_for", "goals_against", "expected_against"]
    per = (
        totals.join(games, "game_uid")
        .groupBy("season_uid", "team_uid", "athlete_uid")
        .agg(F.count("*").alias("games"), *[F.sum(c).alias(c) for c in sums])
    )
    names = t.raw("bios").select("athlete_uid", "full_name")
    both = F.col("expected_for") + F.col("expected_against")
    return join_dimension(per, names, "athlete_uid", "left").select(
        "season_uid",
        "team_uid",
        "athlete_uid",
        "full_name",
        "games",
        *sums,
        (F.col("expected_for") / F.nullif(both, F.lit(0.0))).alias("expected_share"),
    )


def keeper_goals_saved(spark: SparkSession, root: str) -> DataFrame:
    """Per goalkeeper: scored shots faced, goals allowed, expected goals and goals saved above expected.

    Shots at an empty net don't count. Shots whose keeper the shifts don't tell are the
    row without an athlete.
    """
    t = Tables(spark, root)
    shots = ev.evaluation_frame(t.current("shots"), keep=("class", "period_number", "time_elapsed")).where(
        "prediction IS NOT NULL AND substr(strength, 4, 1) = '1'"
    )
    bios = t.raw("bios").select("athlete_uid", "full_name", "position")
    stints = join_dimension(ice_time(t.raw("shifts")), bios, "athlete_uid", "inner").where("position = 'G'")
    met = on_ice(shots.withColumn("time_elapsed", clock_seconds("time_elapsed")), stints, "left")
    opponent = F.when(F.col("on_team") != F.col("team_uid"), F.col("on_athlete"))
    faced = met.groupBy(*EVENT_KEY, "class", "goal", "prediction").agg(F.min(opponent).alias("athlete_uid"))
    per = faced.groupBy("athlete_uid").agg(
        F.count("*").alias("shots"),
        F.count_if(F.col("class").isin("goal", "shot-on-goal")).alias("on_goal"),
        F.sum("goal").cast("long").alias("goals"),
        F.sum("prediction").alias("expected"),
    )
    return join_dimension(per, bios, "athlete_uid", "left").select(
        *("athlete_uid", "full_name", "shots", "on_goal", "goals", "expected"),
        (F.col("expected") - F.col("goals")).alias("saved_above_expected"),
    )
