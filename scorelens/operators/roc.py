"""Exact ROC AUC and ROC curves from class counts per distinct score.

Rows are first reduced to (score value, positives, negatives); the running sums then run over distinct
values only, which for credit scores are at most a few hundred per group, so the ordered window is
small however many loans there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

W = "weight"


def value_counts(df: DataFrame, value: str, groups: list[str], label: str = "is_delinquent") -> DataFrame:
    """Positives and negatives per group and distinct value; ``weight`` counts rows when present."""
    w = F.col(W) if W in df.columns else F.lit(1)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).alias("value"))
        .agg(
            F.sum(F.when(F.col(label) == 1, w).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col(label) == 0, w).otherwise(0)).cast("bigint").alias("neg"),
        )
    )


def auc_from_counts(counts: DataFrame, groups: list[str], higher_is_riskier: bool = False) -> DataFrame:
    """Exact AUC per group from ``value_counts``; ties count one half; NULL when a class is empty.

    With ``higher_is_riskier`` false (credit scores), AUC is the probability that a random positive has
    a lower value than a random negative.
    """
    order = F.col("value").desc() if higher_is_riskier else F.col("value").asc()
    w = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Negatives strictly on the safe side of each value, as exact decimals.
    ranked = counts.withColumn("neg_through", F.sum("neg").over(w))
    g = ranked.groupBy(*groups).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(
            F.col("pos").cast("decimal(38,0)")
            * (2 * (F.col("neg_through") - F.col("neg")) + F.col("neg")).cast("decimal(38,0)")
        ).alias("num2"),
    )
    # num2 counts, for each positive, twice the negatives ranked safer plus the ties; AUC = 1 - that / 2PN
    # when lower values are riskier, because the window runs from the riskiest value.
    auc = F.lit(1.0) - F.col("num2").cast("double") / (2.0 * F.col("P").cast("double") * F.col("N").cast("double"))
    return g.select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("auc"),
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
    )


def score_auc(df: DataFrame, scores: list[str], groups: list[str] | None = None) -> DataFrame:
    """AUC of each score as a ranker of ``is_delinquent``, lower scores riskier; one row per score."""
    groups = groups or []
    parts = [value_counts(df, s, groups).withColumn("score", F.lit(s)) for s in scores]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    found = auc_from_counts(stacked, [*groups, "score"])
    if groups:
        return found
    # Without groups every score has its row, even if no row of the cohort does.
    names = df.sparkSession.createDataFrame([(s,) for s in scores], "score string")
    return names.join(found, "score", "left").fillna(0, ["positives", "negatives"])


def roc_points(counts: DataFrame, groups: list[str], ascending: bool, drop_intermediate: bool = True) -> DataFrame:
    """ROC points at each distinct value, thinned, with the origin prepended (NULL threshold).

    With ``ascending`` the thresholds run upward and a row is predicted positive at or below the
    threshold (lower scores riskier); otherwise downward, predicted positive at or above it. Thinning
    keeps the first and last points and any point where the step in fp or tp changes.
    """
    order = F.col("value").asc() if ascending else F.col("value").desc()
    run = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = Window.partitionBy(*groups).orderBy(order)
    whole = Window.partitionBy(*groups)
    pts = counts.select(
        *groups,
        "value",
        F.sum("neg").over(run).alias("fp"),
        F.sum("pos").over(run).alias("tp"),
        F.sum("neg").over(whole).alias("N"),
        F.sum("pos").over(whole).alias("P"),
    )
    prev_fp, prev_tp = F.lag("fp").over(seq), F.lag("tp").over(seq)
    next_fp, next_tp = F.lead("fp").over(seq), F.lead("tp").over(seq)
    pts = pts.withColumns(
        {
            "keep": prev_fp.isNull()
            | next_fp.isNull()
            | ((next_fp - F.col("fp")) != (F.col("fp") - prev_fp))
            | ((next_tp - F.col("tp")) != (F.col("tp") - prev_tp))
        }
    )
    if drop_intermediate:
        pts = pts.where("keep")
    pts = pts.where((F.col("P") > 0) & (F.col("N") > 0))
    curve = pts.select(
        *groups,
        F.col("value").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    origin = (
        pts.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*groups, F.lit(None).cast(curve.schema["threshold"].dataType).alias("threshold"),
                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    )
    return origin.unionByName(curve)


def score_roc_curve(df: DataFrame, scores: list[str], drop_intermediate: bool = True) -> DataFrame:
    """ROC curve of each score as a delinquency ranker; thresholds ascend since lower is riskier."""
    parts = [value_counts(df, s, []).withColumn("score", F.lit(s)) for s in scores]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return roc_points(stacked, ["score"], ascending=True, drop_intermediate=drop_intermediate)
