import datetime as dt

import pytest
from pyspark.sql import functions as F
from rinkwise.plans import maintenance

UTC = dt.timezone.utc
# Batches, keys and audit values built in these tests are made up for them.
NOW = dt.datetime(2024, 7, 1, tzinfo=UTC)
OLD = dt.datetime(2024, 1, 1, tzinfo=UTC)
SCHEMA = ("k long, v double, created_source string, created_timestamp timestamp, "
          "modified_source string, modified_timestamp timestamp")


@pytest.fixture
def target(spark):
    return spark.createDataFrame(
        [(1, 0.1, "feed", OLD, "feed", OLD), (2, 0.2, "feed", OLD, "feed", OLD)], SCHEMA)


def test_delete_postponed_games(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    left = maintenance.delete_postponed_games(spark, root)
    ppd = spark.read.parquet(f"{root}/schedules.parquet").filter("schedule_state = 'PPD'")
    assert left.join(ppd.select("game_uid"), "game_uid", "left_semi").count() == 0


def test_param_query_binds_parameters_and_counts_each_shot_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    shots = spark.read.parquet(f"{root}/shots.parquet")
    found = maintenance.param_query(spark, root, "season_attempts", {"season_type": 2})
    assert found.columns == ["season_uid", "attempts", "goals"]
    rows = found.collect()
    keys = ["season_uid", "season_type", "game_uid", "sequence"]
    attempts = lambda kind: shots.where(F.col("season_type") == kind).select(*keys).distinct().count()
    assert sum(r["attempts"] for r in rows) == attempts(2) > 0
    text = "SELECT count(*) AS n FROM shots WHERE season_type = :kind"
    assert maintenance.param_query(spark, root, text, {"kind": 2}).first()["n"] == attempts(2)
