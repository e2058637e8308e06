import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from helpers import frames_equal
from rinkwise.operators.metrics import binned_auc, pair_auc, quality_metrics
from rinkwise.plans import reports

SCHEMA = "g string, prediction double, goal int"


def brute(rows, ties):
    """Row-by-row metrics of one group, ranks by ascending score, unscored last."""
    n = len(rows)
    goals = sum(y for _, y in rows)
    others = n - goals
    scored = [p for p, _ in rows if p is not None]
    sp = sum(Decimal(repr(p)) for p in scored) if scored else None
    logloss = sum(-math.log(max((p if y else 1 - p) if p is not None else 1e-15, 1e-15))
                  for p, y in rows) / n
    keyed = [(math.inf if p is None else p) for p, _ in rows]
    rank_sum = 0.0
    for (p, y), k in zip(rows, keyed):
        if y:
            lower = sum(1 for j in keyed if j < k)
            tied = sum(1 for j in keyed if j == k)
            rank_sum += lower + 1 if ties == "min" else lower + (tied + 1) / 2
    auc = None if goals * others == 0 else (rank_sum - goals * (goals + 1) / 2) / (goals * others)
    diff = None if sp is None else sp - goals
    cal = None if (sp is None or goals == 0) else sp * 100 / goals - 100
    return diff, cal, logloss, auc


def rnd(v, places):
    if v is None:
        return None
    return float(Decimal(str(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("ties", ["min", "mid"])
def test_metrics_match_row_by_row_ranking(spark, ties):
    rng = random.Random(7)
    data = []
    for g in ("a", "b", "c"):
        for _ in range(300):
            p = rng.choice([None, 0.0, 1.0, round(rng.random(), 2), round(rng.random(), 4), 0.5])
            data.append((g, p, int(rng.random() < (p if p is not None else 0.1))))
    data += [("only_goals", 0.3, 1), ("only_goals", None, 1), ("no_rows_scored", None, 0)]
    got = {r["g"]: r for r in quality_metrics(spark.createDataFrame(data, SCHEMA), ["g"], ties=ties).collect()}
    for g in {d[0] for d in data}:
        rows = [(p, y) for gg, p, y in data if gg == g]
        diff, cal, ll, auc = brute(rows, ties)
        r = got[g]
        assert r["difference"] == rnd(diff, 2)
        assert r["calibration"] == rnd(cal, 2)
        assert r["logloss"] == pytest.approx(rnd(ll, 3), abs=1e-3 + 1e-12)
        assert r["auc"] == (None if auc is None else pytest.approx(rnd(auc, 3), abs=1e-9))


def test_pair_auc_counts_ties_half_and_binned_auc_is_close(spark):
    rng = random.Random(3)
    data = [("s", round(rng.random(), rng.choice([1, 3, 6])), int(rng.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(data, SCHEMA)
    exact = pair_auc(df, ["g"]).first()["auc"]
    goals = [p for _, p, y in data if y]
    others = [p for _, p, y in data if not y]
    wins = sum((g > o) + 0.5 * (g == o) for g in goals for o in others)
    assert exact == pytest.approx(wins / (len(goals) * len(others)), abs=1e-12)
    assert abs(binned_auc(df, ["g"]).first()["auc"] - exact) <= 0.002


def test_situation_report_rows_equal_scoped_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    both = reports.situation_season_report(spark, root).toPandas()
    for scope, label in ((None, "all"), ("fs", "fs"), ("en", "en")):
        one = reports.season_report(spark, root, scope).toPandas()
        part = both[both.scope == label].drop(columns="scope")
        frames_equal(part, one, ["season_uid"], tol=0)


def test_pooled_report_is_one_row(spark, data_dir):
    rows = reports.pooled_report(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 1 and rows[0]["auc"] is not None


def test_confusion_and_classification_report_agree(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in reports.confusion_matrix_stored(spark, root).collect()}
    assert len(cm) == 4
    rep = {r["label"]: r for r in reports.classification_report_stored(spark, root).collect()}
    assert rep["accuracy"]["support"] == sum(cm.values())
    assert rep["1"]["support"] == cm[(1, 0)] + cm[(1, 1)]
    tp, fp = cm[(1, 1)], cm[(0, 1)]
    assert rep["1"]["precision"] == (pytest.approx(tp / (tp + fp)) if tp + fp else 0.0)
    assert rep["accuracy"]["precision"] is None


def test_reliability_bands_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    bands = reports.reliability_table(spark, root).toPandas()
    assert bands.band.between(0, 9).all()
    scored = reports.evaluation_rows(spark, root).filter("prediction is not null").toPandas()
    assert bands.rows.sum() == len(scored) and bands.goals.sum() == scored.goal.sum()


def test_team_game_expected_splits_for_and_against(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    games = reports.team_game_expected(spark, root).toPandas()
    per_game = games.groupby("game_uid").agg({"goals_for": "sum", "goals_against": "sum"})
    two = games.groupby("game_uid").size() == 2
    assert (per_game[two].goals_for == per_game[two].goals_against).all()


def test_export_writes_csv_that_reads_back(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = tmp_path / "report"
    got = reports.export_season_report_csv(spark, root, str(out)).toPandas()
    files = list(out.glob("*.csv"))
    assert files and all(f.read_text().splitlines()[0] == "season_uid,difference,calibration,logloss,auc"
                         for f in files if f.stat().st_size)
    frames_equal(got, reports.season_report(spark, root).toPandas(), ["season_uid"], tol=0)
