"""Score quality metrics: goal difference, calibration, log loss and rank AUC.

All four are computed from one aggregation per (group, distinct score): the
row count ``n``, the goal count ``g`` and the exact decimal sum of scores.
Ranking whole groups row by row would put a season (or, pooled, the whole
table) into one task. Instead the rank sum is a distributed prefix sum:

1. the distinct-score cells are range-partitioned on (group, score), with
   bounds Spark samples so that partitions stay balanced however the scores
   are distributed, and a running count inside each (partition, group) gives
   each score its number of lower-scored rows in that partition;
2. a running count over the partitions of a group (a table of at most
   groups x partitions rows) gives each partition its offset.

With ``b`` rows scored below a cell, the goals' rank sum is
``sum(g * (b + 1))`` when ties take the lowest rank and
``sum(g * (b + (n + 1) / 2))`` when ties share the mean rank. Unscored rows rank
after every score (nulls sort last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Equal-width score bins of the approximate AUC.
BUCKETS = 1 << 20
# Probability floor inside the logarithm of the log loss.
EPSILON = 1e-15
# Exact decimal type of summed scores.
SCORE_DECIMAL = "decimal(38,17)"
RANK_DECIMAL = "decimal(38,1)"
PAIR_DECIMAL = "decimal(15,0)"

METRIC_COLUMNS = ["difference", "calibration", "logloss", "auc"]


def score_cells(df: DataFrame, group: list[str], score: str, label: str) -> DataFrame:
    """Rows collapsed to one per (group, distinct score) with counts and sums.

    Partial aggregation runs before the shuffle, so ties and repeated scores
    cost nothing on the wire; a hot group is spread over its distinct scores.
    """
    p = F.col(score)
    q = F.when(F.col(label) == 1, p).otherwise(F.lit(1.0) - p)
    return df.groupBy(*group, score).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(label)).cast("long").alias("_g"),
        F.sum(p.cast(SCORE_DECIMAL)).alias("_sp"),
        F.sum(-F.log(F.greatest(q, F.lit(EPSILON)))).alias("_loss"),
    )


def rank_sums(cells: DataFrame, group: list[str], score: str) -> DataFrame:
    """Per group: rows, goals, score sum, loss sum and the two rank sums of goals."""
    order = [F.col(g).asc_nulls_last() for g in group] + [F.col(score).asc_nulls_last()]
    c = cells.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part", *group).orderBy(F.col(score).asc_nulls_last())
    below = F.coalesce(
        F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast(RANK_DECIMAL)
    c = c.withColumn("_below", below)
    g = F.col("_g").cast(RANK_DECIMAL)
    n = F.col("_n").cast(RANK_DECIMAL)
    per_part = c.groupBy(*group, "_part").agg(
        F.sum("_n").alias("_bn"),
        F.sum("_g").alias("_bg"),
        F.sum("_sp").alias("_bsp"),
        F.sum("_loss").alias("_bloss"),
        F.sum(g * (F.col("_below") + 1)).alias("_r_min"),
        F.sum(g * (F.col("_below") + (n + 1) / 2)).alias("_r_mid"),
    )
    across = Window.partitionBy(*group).orderBy("_part")
    offset = F.coalesce(
        F.sum("_bn").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast(RANK_DECIMAL)
    shifted = per_part.withColumn("_offset", offset)
    bg = F.col("_bg").cast(RANK_DECIMAL)
    return shifted.groupBy(*group).agg(
        F.sum("_bn").cast("long").alias("rows"),
        F.sum("_bg").cast("long").alias("goals"),
        F.sum("_bsp").alias("score_sum"),
        F.sum("_bloss").alias("loss_sum"),
        F.sum(F.col("_r_min") + bg * F.col("_offset")).alias("rank_sum_min"),
        F.sum(F.col("_r_mid") + bg * F.col("_offset")).alias("rank_sum_mid"),
    )


def _auc(rank_sum: Column, goals: Column, others: Column, exact: bool = True) -> Column:
    """AUC from the goals' rank sum: rounded half up to 3 places if ``exact``, else a double.

    The exact value comes from one whole-number division, so it is rounded once
    and large counts do not cost places.
    """
    if exact:
        pairs = goals.cast(PAIR_DECIMAL) * others.cast(PAIR_DECIMAL)
        twice = (rank_sum * 2).cast("decimal(34,0)") - goals.cast(PAIR_DECIMAL) * (goals + 1).cast(PAIR_DECIMAL)
        thousandths = F.call_function("div", twice.cast("decimal(34,0)") * 1000 + pairs, F.nullif(pairs * 2, F.lit(0)))
        return thousandths / F.lit(1000).cast("decimal(4,0)")
    pg = goals.cast("double")
    return (rank_sum.cast("double") - pg * (pg + 1) / 2) / F.nullif(pg * others, F.lit(0.0))


def quality_metrics(
    df: DataFrame,
    group: list[str],
    score: str = "prediction",
    label: str = "goal",
    ties: str = "min",
    rounded: bool = True,
) -> DataFrame:
    """Goal difference, calibration, log loss and AUC per group.

    ``ties="min"`` gives tied scores their lowest rank (the season report's
    rule); ``"mid"`` gives them their mean rank, the unbiased AUC. Unscored
    rows add nothing to the score sum, cost ``-ln(1e-15)`` in log loss and rank
    above every score. A zero divisor gives null. With ``rounded`` the four
    values are rounded half away from zero to 2, 2, 3 and 3 places from exact
    decimals.
    """
    if ties not in ("min", "mid"):
        raise ValueError(f"ties must be 'min' or 'mid', not {ties!r}")
    sums = rank_sums(score_cells(df, group, score, label), group, score)
    goals = F.col("goals")
    others = F.col("rows") - goals
    rank_sum = F.col("rank_sum_min" if ties == "min" else "rank_sum_mid")
    difference = F.col("score_sum") - goals.cast(SCORE_DECIMAL)
    calibration = F.when(goals == 0, F.lit(None)).otherwise(
        F.col("score_sum") * 100 / F.nullif(goals, F.lit(0)).cast("decimal(20,0)") - 100
    )
    logloss = F.col("loss_sum") / F.col("rows")
    auc = _auc(rank_sum, goals, others, exact=rounded)
    if not rounded:
        calibration = F.when(goals == 0, F.lit(None)).otherwise(
            F.col("score_sum").cast("double") * 100 / goals - 100
        )
    if rounded:
        out = [
            F.round(difference, 2).cast("double").alias("difference"),
            F.round(calibration, 2).cast("double").alias("calibration"),
            F.round(logloss, 3).cast("double").alias("logloss"),
            F.round(auc, 3).cast("double").alias("auc"),
        ]
    else:
        out = [
            difference.cast("double").alias("difference"),
            calibration.cast("double").alias("calibration"),
            logloss.cast("double").alias("logloss"),
            auc.cast("double").alias("auc"),
        ]
    return sums.select(*group, *out, "rows", "goals")


def pair_auc(
    df: DataFrame, group: list[str], score: str = "prediction", label: str = "goal"
) -> DataFrame:
    """Exact AUC per group with ties counting half, plus goal and other counts."""
    sums = rank_sums(score_cells(df, group, score, label), group, score)
    goals = F.col("goals")
    others = F.col("rows") - goals
    return sums.select(
        *group,
        _auc(F.col("rank_sum_mid"), goals, others, exact=False).alias("auc"),
        goals.alias("goals"),
        others.alias("others"),
    )


def binned_auc(
    df: DataFrame,
    group: list[str],
    score: str = "prediction",
    label: str = "goal",
    bins: int = BUCKETS,
) -> DataFrame:
    """Approximate AUC per group from equal-width score bins, one pass, no ranking.

    Pairs that fall in one bin count half, so the error is at most half the
    share of (goal, other) pairs sharing a bin but not a score. With 2**20
    bins and scores of up to six decimals every bin holds one distinct score
    and the result is exact. Only groups with goals and other rows are kept.
    """
    p = F.col(score)
    b = F.floor(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)) * bins).cast("long")
    cells = (
        df.filter(p.isNotNull())
        .groupBy(*group, b.alias("_bin"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_g"),
            F.count_if(F.col(label) != 1).alias("_o"),
        )
    )
    w = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("_o").over(w), F.lit(0)).cast(RANK_DECIMAL)
    wins = F.col("_g").cast(RANK_DECIMAL) * (lower + F.col("_o").cast(RANK_DECIMAL) / 2)
    agg = cells.withColumn("_wins", wins).groupBy(*group).agg(
        F.sum("_wins").alias("_wins"),
        F.sum("_g").cast("long").alias("goals"),
        F.sum("_o").cast("long").alias("others"),
    )
    return agg.filter((F.col("goals") > 0) & (F.col("others") > 0)).select(
        *group,
        (
            F.col("_wins").cast("double")
            / (F.col("goals").cast("double") * F.col("others").cast("double"))
        ).alias("auc"),
        "goals",
        "others",
    )
