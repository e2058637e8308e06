"""Stopping rule, cut ensembles, one-step rounding, exact typed loads and safe scoring runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rinkwise.operators.metrics import _auc
from rinkwise.sources.loading import typed_with_reason


def test_auc_is_rounded_once(spark):
    # 7,804,997 of 10,000,000 pairs in order: 0.7804997, which two roundings would lift to 0.781.
    row = spark.sql("SELECT 1000L AS goals, 10000L AS others, cast(7804997 + 500500 AS decimal(38,1)) AS ranks")
    assert float(row.select(_auc(F.col("ranks"), F.col("goals"), F.col("others"))).first()[0]) == 0.78
    large = spark.sql("SELECT 1000000000L AS goals, 1000000000000L AS others, cast('750500000000500000000' AS decimal(38,1)) AS ranks")
    assert float(large.select(_auc(F.col("ranks"), F.col("goals"), F.col("others"))).first()[0]) == 0.75


def test_fractions_are_rejected_from_integer_columns(spark, data_dir):
    bios = spark.read.parquet(f"{data_dir}/sf0.001/bios.parquet").limit(1)
    for height, reason in ((81.7, "bad height"), (81.0, None)):
        assert typed_with_reason(bios.withColumn("height", F.lit(height)), "bios").first()["reason"] == reason
