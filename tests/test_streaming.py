import shutil

from pyspark.sql import functions as F

from rinkwise.operators.versions import current_rows
from rinkwise.sources.schemas import SCHEMAS
from rinkwise.streaming import shots as st


def _feed(spark, data_dir, tmp_path):
    staged = tmp_path / "staged"
    raw = spark.read.schema(SCHEMAS["shots"]).parquet(f"{data_dir}/odd/shots.parquet")
    raw.repartition(4).write.parquet(str(staged))
    files = sorted(staged.glob("part-*.parquet"))
    feed = tmp_path / "feed"
    feed.mkdir()
    return raw, files, feed


def test_merge_stream_restarts_without_loss(spark, data_dir, tmp_path):
    raw, files, feed = _feed(spark, data_dir, tmp_path)
    target, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    for f in files[:2]:
        shutil.copy(f, feed)
    st.merge_shot_stream(spark, str(feed), target, ck, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f, feed)
    st.merge_shot_stream(spark, str(feed), target, ck, files_per_batch=1)
    table = st.current_table(spark, target)
    got = table.read()
    want = current_rows(raw, "shots").select(*st.CURRENT_COLUMNS)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert table.changes().count() == want.count()


def test_season_totals_count_each_key_once(spark, data_dir, tmp_path):
    raw, files, feed = _feed(spark, data_dir, tmp_path)
    for f in files:
        shutil.copy(f, feed)
    base = tmp_path / "totals"
    st.season_totals_stream(spark, str(feed), str(base / "cur"), str(base / "ck"))
    got = {r["season_uid"]: r for r in st.read_totals(spark, str(base / "cur")).collect()}
    cur = current_rows(raw, "shots")
    want = {r["season_uid"]: r for r in cur.groupBy("season_uid").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("class") == "goal").alias("goals"),
        F.coalesce(F.sum("goal_probability"), F.lit(0.0)).alias("expected")).collect()}
    assert set(got) == set(want)
    for s, r in want.items():
        assert got[s]["attempts"] == r["attempts"] and got[s]["goals"] == r["goals"]
        assert abs(got[s]["expected"] - r["expected"]) < 1e-9


def test_changed_games_stream_matches_batch(spark, data_dir, tmp_path):
    raw, files, feed = _feed(spark, data_dir, tmp_path)
    for f in files:
        shutil.copy(f, feed)
    cursor = raw.agg(F.expr("percentile_approx(modified_timestamp, 0.9)")).first()[0]
    st.changed_games_stream(spark, str(feed), cursor, str(tmp_path / "g"), str(tmp_path / "ck"))
    got = {r["game_uid"] for r in st.read_changed_games(spark, str(tmp_path / "g")).collect()}
    want = {r["game_uid"] for r in raw.filter(F.col("modified_timestamp") > F.lit(cursor)).select("game_uid").distinct().collect()}
    assert got == want
