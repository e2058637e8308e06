"""Nightly runs over the landed feed, with a simple rule in place of a trained model."""

import pytest
from pyspark.sql import functions as F
from rinkwise.plans.features import shot_features
from rinkwise.sources.tables import Tables, kept


@pytest.fixture
def feed(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001")


def test_few_kept_rows_take_one_partition(spark):
    games = kept(spark.range(100).select((F.col("id") % 10).alias("game_uid")).distinct())
    try:
        assert games.count() == 10
        assert games.rdd.getNumPartitions() == 1
    finally:
        games.unpersist()
