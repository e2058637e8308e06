
import pytest
from pyspark.sql import functions as F

from helpers import duck
from rinkwise.operators import selection as sel
from rinkwise.plans import selection as plans


def _games(spark, per_season):
    rows, gid = [], 0
    for season, n in per_season.items():
        for _ in range(n):
            gid += 1
            rows.append((gid, season))
    return spark.createDataFrame(rows, "game_uid long, season_uid long")


def test_quota_example_and_rounding(spark):
    games = _games(spark, {20232024: 10, 20222023: 10, 20212022: 100, 20202021: 100})
    q = {r["season_uid"]: r for r in sel.sample_quota(games, grace=1, decay=0.1).collect()}
    assert q[20212022]["recency"] == 3 and q[20212022]["quota"] == 1  # 100 * 0.1^2 is 1, not 2
    assert q[20232024]["quota"] == 10 and q[20222023]["quota"] == 1
    assert q[20202021]["quota"] == 1  # at least one game while decay > 0
    zero = {r["season_uid"]: r["quota"] for r in sel.sample_quota(games, 1, 0.0).collect()}
    assert zero[20232024] == 10 and zero[20222023] == 0 and zero[20202021] == 0


@pytest.mark.parametrize("grace,decay", [(1, 0.5), (2, 0.9), (0, 0.3), (5, 1.0), (1, 0.0)])
def test_sample_keeps_exactly_the_quota(spark, grace, decay):
    games = _games(spark, {20232024: 37, 20222023: 2000, 20212022: 5000, 20202021: 1})
    quota = {r["season_uid"]: r["quota"] for r in sel.sample_quota(games, grace, decay).collect()}
    kept = sel.decay_sample(games, grace, decay, seed=7)
    got = {r["season_uid"]: r["count"] for r in kept.groupBy("season_uid").count().collect()}
    assert {s: q for s, q in quota.items() if q} == got
    assert kept.select("game_uid").distinct().count() == kept.count()
    again = {r["game_uid"] for r in sel.decay_sample(games.repartition(3), grace, decay, 7).collect()}
    assert again == {r["game_uid"] for r in kept.collect()}


def test_sample_is_uniform_enough(spark):
    games = _games(spark, {20232024: 10, 20222023: 4000})
    seen = 0
    for seed in range(3):
        kept = sel.decay_sample(games, grace=1, decay=0.5, seed=seed)
        seen += kept.filter(F.col("game_uid") <= 2010).count()
    # Half of season two's 4000 games kept; its first 2000 ids should take about half.
    assert abs(seen / 3 - 1000) < 120


def test_bad_decay_is_rejected(spark):
    with pytest.raises(ValueError):
        sel.sample_quota(_games(spark, {1: 1}), 1, 1.5)


def test_changed_games_follow_the_last_successful_run(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    runs = spark.read.parquet(f"{root}/logs.parquet").collect()
    shots = spark.read.parquet(f"{root}/shots.parquet").select("game_uid", "modified_timestamp").collect()
    for scope, job in ((None, "score"), ("fs", "fs_score"), ("en", "en_score")):
        ends = [run["end"] for run in runs if run["execution"] == job and run["status"] == 0]
        want = {shot["game_uid"] for shot in shots if not ends or shot["modified_timestamp"] > max(ends)}
        assert {r["game_uid"] for r in plans.changed_games(spark, root, scope).collect()} == want
    cur = {r["execution"]: r["cursor"] for r in plans.run_cursor(spark, root).collect()}
    assert "score" in cur and "en_score" not in cur


def test_candidate_games_match_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {tuple(r) for r in plans.candidate_games(spark, root, "st").collect()}
    want = set(duck(root).execute(
        "WITH cur AS (SELECT * FROM shots QUALIFY row_number() OVER (PARTITION BY season_uid, "
        "season_type, game_uid, sequence ORDER BY modified_timestamp DESC) = 1) "
        "SELECT DISTINCT game_uid, season_uid FROM cur WHERE class IN ('goal', 'shot-on-goal', "
        "'missed-shot') AND shot IS NOT NULL AND substr(strength, 4, 1) = '1' AND strength <> '1551'"
    ).fetchall())
    assert got == want


def test_split_shares_and_stability(spark):
    rows = spark.range(20000).select(
        F.lit(20232024).cast("long").alias("season_uid"), F.lit(2).alias("season_type"),
        (F.col("id") % 97).alias("game_uid"), F.col("id").cast("int").alias("sequence"))
    keys = ["season_uid", "season_type", "game_uid", "sequence"]
    split = rows.select(*keys, sel.split_of(42, keys).alias("split"))
    shares = {r["split"]: r["count"] / 20000 for r in split.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.70) < 0.015
    assert abs(shares["validation"] - 0.15) < 0.015 and abs(shares["test"] - 0.15) < 0.015
    again = rows.repartition(5).select(*keys, sel.split_of(42, keys).alias("split"))
    assert split.exceptAll(again).count() == 0


def test_select_games_switches_between_sample_and_changes(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    shots = spark.read.parquet(f"{root}/shots.parquet")
    logs = spark.read.parquet(f"{root}/logs.parquet")
    train = sel.select_games(shots, logs, None, True, grace=1, decay=0.5, seed=1)
    assert train.count() == sum(r["quota"] for r in plans.decay_sample_quota(spark, root, None, 1, 0.5).collect())
    score = {r["game_uid"] for r in sel.select_games(shots, logs, "fs", False).collect()}
    assert score == {r["game_uid"] for r in plans.changed_games(spark, root, "fs").collect()}
