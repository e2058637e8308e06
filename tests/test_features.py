import math

import pytest
from pyspark.sql import functions as F

from helpers import frames_equal
import golden
from rinkwise.operators import timeline
from rinkwise.operators.shifts import on_ice
from rinkwise.plans import features as plans
from rinkwise.sources.schemas import EVENT_KEY

KEY = ["season_uid", "season_type", "game_uid", "sequence"]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return golden.build(spark, str(tmp_path_factory.mktemp("golden")))


def test_first_event_of_period_has_no_context(spark, golden_dir):
    ctx = plans.previous_event_context(spark, golden_dir)
    firsts = ctx.filter(F.col("prev_event_type").isNull()).collect()
    assert sorted(r["sequence"] for r in firsts) == [1, 9]
    assert all(r["prev_event_type"] is None and r["prev_x"] is None for r in firsts)


def test_timeline_collapses_participants_but_keeps_disagreeing_rows(spark, golden_dir):
    tl = plans.event_timeline(spark, golden_dir)
    counts = {(r["period_number"], r["sequence"]): r["count"]
              for r in tl.groupBy("period_number", "sequence").count().collect()}
    assert counts[(1, 1)] == 1 and counts[(2, 12)] == 1 and counts[(2, 13)] == 2
    assert counts[(2, 9)] == 2 and counts[(2, 10)] == 2
    assert tl.count() == 11 + 2 + 3 + 1 - 1  # shots folded to 10, faceoffs 2, hits 3, possession 1
    dis = plans.participant_disagreements(spark, golden_dir).collect()
    assert [(r["table_name"], r["sequence"], r["variants"]) for r in dis] == [("hits", 13, 2)]


def test_scopes_partition_scope_none(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    keys = {s: {tuple(r) for r in plans.shot_features(spark, root, s).select(*KEY).collect()}
            for s in (None, "fs", "st", "en")}
    assert not (keys["fs"] & keys["st"]) and not (keys["fs"] & keys["en"]) and not (keys["st"] & keys["en"])
    assert keys["fs"] | keys["st"] | keys["en"] <= keys[None]
    assert len(keys[None]) == plans.shot_features(spark, root).count()


def test_unknown_scope_is_rejected(spark, data_dir):
    with pytest.raises(ValueError):
        plans.shot_features(spark, f"{data_dir}/sf0.001", "pp")


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = plans.shot_features(spark, root).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = plans.shot_features(spark, root).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    frames_equal(a, b, KEY, tol=0)


def test_plan_shuffles_each_event_table_once_and_uses_no_python(spark, data_dir):
    df = plans.shot_features(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    text = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = df._jdf.queryExecution().explainString(text)
    assert formatted.count("Exchange hashpartitioning") <= 4 or formatted.count(" Exchange") <= 5


def test_feature_columns_and_types(spark, data_dir):
    df = plans.shot_features(spark, f"{data_dir}/sf0.001")
    assert df.columns[:4] == EVENT_KEY and df.columns[-1] == "goal" and len(df.columns) == 25
    types = dict(df.dtypes)
    assert types["season_uid"] == "bigint" and types["sequence"] == "int"
    assert types["shot_distance"] == "double" and types["rebound"] == "int"


def test_collapsing_copies_first_gives_the_same_rows(spark, data_dir):
    from rinkwise.operators.features import shot_features
    from rinkwise.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/odd")
    args = [t.raw(n) for n in ("shots", "faceoffs", "hits", "possessions", "bios")]
    a = shot_features(*args).toPandas()
    b = shot_features(*args, collapse_copies=True)
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 8  # a partial and a final limit per event table
    frames_equal(a, b.toPandas(), KEY, tol=0)


def test_disagreements_take_more_tasks_for_more_rows(spark, golden_dir, monkeypatch):
    want = plans.participant_disagreements(spark, golden_dir)
    monkeypatch.setattr(plans, "ROWS_PER_TASK", 1)
    got = plans.participant_disagreements(spark, golden_dir)
    tables = [spark.read.parquet(f"{golden_dir}/{name}.parquet") for name in ("faceoffs", "hits")]
    assert got.rdd.getNumPartitions() == sum(table.count() for table in tables) > want.rdd.getNumPartitions()
    assert sorted(got.collect()) == sorted(want.collect())


def test_features_take_tasks_by_the_events_there_are(spark, golden_dir, monkeypatch):
    want = plans.shot_features(spark, golden_dir)
    assert want.rdd.getNumPartitions() == 1
    monkeypatch.setattr(timeline, "MOST_ROWS", 2)
    got = plans.shot_features(spark, golden_dir)
    tables = [spark.read.parquet(f"{golden_dir}/{name}.parquet") for name in ("shots", "faceoffs", "hits", "possessions")]
    assert got.rdd.getNumPartitions() == math.ceil(sum(table.count() for table in tables) / 2) > 1
    frames_equal(got.toPandas(), want.toPandas(), KEY, tol=0)


def test_shifts_are_not_sent_whole_to_every_task(spark):
    moments = spark.createDataFrame([(1, 1, 70), (1, 2, 70)], "game_uid long, period_number int, time_elapsed int")
    stints = spark.createDataFrame(
        [(1, 1, 5, 7, 30, 90), (1, 1, 6, 8, 70, 90)],
        "game_uid long, period int, team_uid long, athlete_uid long, start int, end int",
    )
    met = on_ice(moments, stints, "left")
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert sorted(row["on_athlete"] or 0 for row in met.collect()) == [0, 7]
