import datetime as dt

from pyspark.sql import functions as F

from helpers import duck, frames_equal
from rinkwise.operators.versions import current_rows, latest_per_key, version_history
from rinkwise.plans import quality
from rinkwise.sources.schemas import EVENT_KEY, SCHEMAS

KEY = ["season_uid", "season_type", "game_uid", "sequence"]
# Batches, keys and audit values built in these tests are made up for them.


def test_latest_version_wins_and_fold_is_idempotent(spark, data_dir):
    raw = spark.read.schema(SCHEMAS["shots"]).parquet(f"{data_dir}/odd/shots.parquet")
    cur = current_rows(raw, "shots")
    assert cur.count() == raw.select(*EVENT_KEY).distinct().count()
    assert current_rows(cur, "shots").exceptAll(cur).count() == 0
    latest = raw.groupBy(*EVENT_KEY).agg(F.max("modified_timestamp").alias("modified_timestamp"))
    assert cur.select(*EVENT_KEY, "modified_timestamp").exceptAll(latest).count() == 0


def test_fold_equals_sequential_upserts(spark):
    t = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    rows = [(1, "a", t[1]), (1, "b", t[0]), (2, "c", t[2]), (1, "d", t[2]), (2, "c", t[2])]
    df = spark.createDataFrame(rows, "k long, v string, modified_timestamp timestamp")
    state = {}
    for k, v, ts in sorted(rows, key=lambda r: r[2]):
        state[k] = (v, ts.replace(tzinfo=None))
    got = {r["k"]: (r["v"], r["modified_timestamp"]) for r in latest_per_key(df, ["k"]).collect()}
    assert got == state
    hist = {r["k"]: r["versions"] for r in version_history(df, ["k"]).collect()}
    assert hist == {1: 3, 2: 1}


def test_version_summary_matches_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    got = quality.version_summary(spark, root).toPandas()
    con = duck(root)
    parts = []
    for table, keys in (("shots", KEY), ("faceoffs", KEY + ["athlete_uid"]),
                        ("penalties", KEY + ["athlete_uid"]),
                        ("schedules", ["game_uid", "season_uid", "season_type", "team_uid"])):
        k = ", ".join(keys)
        parts.append(con.execute(f"""
            WITH d AS (SELECT DISTINCT * FROM {table}),
                 per AS (SELECT {k}, count(*) AS n FROM d GROUP BY ALL)
            SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
                   (SELECT count(*) FROM per) AS keys,
                   (SELECT count(*) FROM per WHERE n > 1) AS corrected_keys,
                   (SELECT count(*) FROM {table}) - (SELECT count(*) FROM d) AS resent_rows
        """).df())
    import pandas as pd

    want = pd.concat(parts)
    frames_equal(got[got.table_name.isin(want.table_name)].reset_index(drop=True),
                 want.reset_index(drop=True), ["table_name"])


def test_constraints_report_counts_null_keys_and_duplicates(spark, data_dir):
    rep = quality.constraint_violations(spark, f"{data_dir}/odd").toPandas()
    assert len(rep) == len(rep.drop_duplicates(["table_name", "rule", "column_name"]))
    pen = rep[(rep.table_name == "penalties") & (rep.column_name == "athlete_uid")]
    assert pen.violations.iloc[0] > 0
    pk = rep[rep.rule == "primary_key"]
    assert len(pk) == 11
    assert (pk.column_name.str.contains(",") | pk.table_name.isin(["bios", "teams", "seasons"])).all()


def test_typed_load_accounts_for_every_row(spark, data_dir, tmp_path):
    rep = quality.load_typed_tables(spark, f"{data_dir}/odd", str(tmp_path / "typed")).toPandas()
    assert (rep.accepted + rep.rejected == rep.rows).all()
    assert rep.set_index("table_name").loc["penalties", "rejected"] > 0
    rejected = spark.read.parquet(str(tmp_path / "typed" / "penalties")).filter("quality = 'rejected'")
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_merged_shots_are_written_by_season(spark, data_dir, tmp_path):
    out = tmp_path / "shots"
    got = quality.merge_shot_versions(spark, f"{data_dir}/sf0.001", str(out))
    assert any(p.name.startswith("season_uid=") for p in out.iterdir())
    raw = spark.read.schema(SCHEMAS["shots"]).parquet(f"{data_dir}/sf0.001/shots.parquet")
    assert got.exceptAll(current_rows(raw, "shots")).count() == 0


def test_merge_event_versions_summary(spark, data_dir, tmp_path):
    rows = quality.merge_event_versions(spark, f"{data_dir}/odd", str(tmp_path / "ev"))
    assert rows.filter("versions < 1").count() == 0
    blocks = rows.filter("table_name = 'blocks'")
    assert blocks.filter("athlete_uid is not null").count() == 0
    written = spark.read.parquet(str(tmp_path / "ev" / "hits"))
    assert written.count() == rows.filter("table_name = 'hits'").count()
