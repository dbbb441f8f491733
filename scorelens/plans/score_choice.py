"""Questions a lender asks before replacing FICO by VantageScore 4.0.

Where do the scores disagree, is the difference in ranking more than chance, does it hold in every
vintage and for later delinquency, and whose loans would be approved instead? All figures come from
frequency tables over score values, whose size is bounded by the 551 values a score can take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.expressions import SCORE_MAX, SCORE_MIN, divergence_category, in_range
from scorelens.functions.expressions import status_is_delinquent, status_is_whole
from scorelens.operators import cohort as C
from scorelens.operators import modeling as MD
from scorelens.operators import roc as R
from scorelens.operators.merge import KEY
from scorelens.plans import analysis
from scorelens.plans.deliveries import delivered_rows
from scorelens.plans.queries import comparison_rows
from scorelens.session import materialize
from scorelens.sources import tables

SCORES = ["fico_score", "vs4_trimerge"]
QUARTER = "acquisition_quarter"


def seller_divergence_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: comparison loans with both scores, and the share of them in each divergence category."""
    rows = comparison_rows(spark, data_dir).where(F.col("score_difference").isNotNull())
    rows = rows.select(F.col("loan_identifier").cast("bigint").alias(KEY), divergence_category("score_difference").alias("category"))
    sellers = tables.loans(spark, data_dir).select(KEY, F.upper(F.trim("seller_name")).alias("seller_name"))
    share = lambda name: F.avg(F.when(F.col("category") == f"{name} Divergence", 1.0).otherwise(0.0))
    return rows.join(sellers, KEY).groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("loan_count"),
        share("Low").alias("low_share"),
        share("Medium").alias("medium_share"),
        share("High").alias("high_share"),
    )


def _test_rows_by_quarter(cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The split of the cohort, and the same rows and test rows dealt to their acquisition quarters.

    Copies of a row that lie in several quarters go to the test set in order of quarter, so the quarters
    add up to the split's whole test set.
    """
    quarters = materialize(cohort.groupBy(*MD.SPLIT_COLUMNS, QUARTER).agg(F.count(F.lit(1)).alias("rows")), "cohort-quarters")
    counts = materialize(
        MD.split_counts(quarters, seed=analysis.SEED, test_fraction=analysis.TEST_FRACTION), "split-counts"
    )
    before = Window.partitionBy(*MD.SPLIT_COLUMNS).orderBy(QUARTER).rowsBetween(Window.unboundedPreceding, -1)
    dealt = quarters.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).join(
        counts.drop("rows"), MD.SPLIT_COLUMNS
    )
    test = F.greatest(F.lit(0), F.least("rows", F.col("test_rows") - F.col("before")))
    return counts, dealt.withColumn("test_rows", test)


def quarterly_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition quarter: cohort and test rows, and the test AUC of the two models fitted on all quarters."""
    cohort = C.analysis_cohort(tables.loans(spark, data_dir), tables.scores(spark, data_dir), score_columns=(QUARTER,))
    counts, rows = _test_rows_by_quarter(cohort)
    table = materialize(
        rows.groupBy(QUARTER, *SCORES, MD.LABEL).agg(F.sum("rows").alias("rows"), F.sum("test_rows").alias("weight")),
        "quarter-scores",
    )
    delinquent = F.when(F.col(MD.LABEL) == 1, F.col("weight")).otherwise(0)
    result = table.groupBy(F.col(QUARTER).alias("quarter")).agg(
        F.sum("rows").cast("bigint").alias("cohort_rows"),
        F.sum("weight").cast("bigint").alias("test_rows"),
        F.sum(delinquent).cast("bigint").alias("test_delinquent"),
    )
    for fitted, name in zip(analysis.fit_scores(counts), ("fico_auc", "vs4_auc")):
        predicted = MD.predict_probability(fitted.model, table)
        auc = R.auc_from_counts(R.value_counts(predicted, "probability", [QUARTER]), [QUARTER], higher_is_riskier=True)
        auc = auc.select(QUARTER, F.col("auc").alias(name))
        result = result.join(auc, F.col("quarter").eqNullSafe(F.col(QUARTER))).drop(QUARTER)
    return result.withColumnRenamed("quarter", QUARTER)


def _single_loan_weights(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Frequency table of the cohort's loans that are on exactly one merged row."""
    label = F.when(status_is_whole(C.STATUS), status_is_delinquent(C.STATUS)).cast("int")
    once = lambda df, *values: df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), *values).where("n = 1").drop("n")
    left = once(loans, F.max(C.FICO).alias("fico_score"), F.max(label).alias(MD.LABEL))
    right = once(scores, F.max(C.VS4).alias("vs4_trimerge"))
    usable = in_range("fico_score", SCORE_MIN, SCORE_MAX) & F.col(MD.LABEL).isNotNull()
    joined = left.where(usable).join(right.where(in_range("vs4_trimerge", SCORE_MIN, SCORE_MAX)), KEY)
    return joined.groupBy(*SCORES, MD.LABEL).agg(F.count(F.lit(1)).alias("weight"))


def _placements(weights: DataFrame, score: str) -> DataFrame:
    """Per score value: the share of current loans above it and of delinquent loans below it, ties halved."""
    through = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    above = F.sum("neg").over(every) - F.sum("neg").over(through) + F.col("neg") / 2
    below = F.sum("pos").over(through) - F.col("pos") / 2
    return R.value_counts(weights, score, []).select(
        F.col("value").alias(score),
        F.try_divide(above, F.sum("neg").over(every)).alias(f"{score}_above"),
        F.try_divide(below, F.sum("pos").over(every)).alias(f"{score}_below"),
    )


def auc_difference(weights: DataFrame) -> DataFrame:
    """AUC of both scores, their difference, its standard error by placements (DeLong), and the z value."""
    placed = weights
    for score in SCORES:
        placed = placed.join(F.broadcast(_placements(weights, score)), score)  # at most one row per score value
    late = F.col(MD.LABEL) == 1
    w = F.col("weight")
    d = F.when(late, F.col("vs4_trimerge_above") - F.col("fico_score_above")).otherwise(
        F.col("vs4_trimerge_below") - F.col("fico_score_below")
    )

    def total(of: Column, rows: Column) -> Column:
        return F.sum(F.when(rows, w * of))

    sums = placed.agg(
        F.coalesce(total(F.lit(1), late), F.lit(0)).cast("bigint").alias("delinquent"),
        F.coalesce(total(F.lit(1), ~late), F.lit(0)).cast("bigint").alias("current"),
        *[total(F.col(f"{s}_above"), late).alias(s) for s in SCORES],
        *[total(d, rows).alias(f"d_{name}") for name, rows in (("delinquent", late), ("current", ~late))],
        *[total(d * d, rows).alias(f"dd_{name}") for name, rows in (("delinquent", late), ("current", ~late))],
    )

    def variance_of_mean(name: str) -> Column:
        n = F.col(name)
        squares = F.greatest(F.col(f"dd_{name}") - F.try_divide(F.col(f"d_{name}") * F.col(f"d_{name}"), n), F.lit(0.0))
        return F.when(n > 1, F.try_divide(squares, n * (n - 1)))

    fico, vs4 = (F.try_divide(F.col(s), F.col("delinquent")) for s in SCORES)
    found = sums.select(
        "delinquent",
        "current",
        fico.alias("fico_auc"),
        vs4.alias("vs4_auc"),
        (vs4 - fico).alias("auc_difference"),
        F.sqrt(variance_of_mean("delinquent") + variance_of_mean("current")).alias("standard_error"),
    )
    return found.withColumn("z", F.try_divide("auc_difference", "standard_error"))


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether VS4's AUC advantage over FICO is more than chance, each loan counted once."""
    weights = _single_loan_weights(tables.loans(spark, data_dir), tables.scores(spark, data_dir))
    return auc_difference(materialize(weights, "single-loan-weights"))


def swap_sets(weights: DataFrame) -> DataFrame:
    """Per FICO cutoff: the VS4 cutoff of equal volume, and the loans that only one score approves.

    The VS4 cutoff never falls as the FICO cutoff rises. So a loan that both scores approve at some
    cutoff is approved by both at every lower one, and a running sum from the top counts them.
    """
    down = lambda c: Window.orderBy(F.col(c).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def approved(df: DataFrame, value: str, name: str) -> DataFrame:
        """Loans, and delinquent ones, at or above each value."""
        late = F.when(F.col(MD.LABEL) == 1, F.col("weight")).otherwise(0)
        sums = df.groupBy(value).agg(F.sum("weight").alias("n"), F.sum(late).alias("late"))
        return sums.select(
            value, F.sum("n").over(down(value)).alias(name), F.sum("late").over(down(value)).alias(f"{name}_late")
        )

    fico = approved(weights, "fico_score", "fico")
    vs4 = approved(weights, "vs4_trimerge", "vs4")
    # The highest VS4 value that at least as many loans reach as FICO approves.
    reached = vs4.select(F.col("vs4").alias("n"), F.lit(0).alias("turn"), "vs4_trimerge", F.lit(None).cast("int").alias("cut"))
    wanted = fico.select(F.col("fico").alias("n"), F.lit(1), F.lit(None).cast("int"), F.col("fico_score").cast("int"))
    sofar = Window.orderBy(F.col("n").desc(), "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = reached.union(wanted).select("cut", F.max("vs4_trimerge").over(sofar).alias("vs4_cut")).where("cut is not null")
    # The highest FICO cutoff at which each VS4 value is still approved.
    at_cut = cuts.select(F.col("vs4_cut").alias("value"), F.lit(0).alias("turn"), "cut")
    values = vs4.select("vs4_trimerge", F.lit(1), F.lit(None).cast("int"))
    rising = Window.orderBy("value", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = at_cut.union(values).select("value", "turn", F.max("cut").over(rising).alias("last_cut")).where("turn = 1")

    both = weights.join(F.broadcast(last), F.col("vs4_trimerge") == F.col("value"))
    both = both.withColumn("both_until", F.least("fico_score", "last_cut"))
    # The lowest cutoff has every loan, and each cutoff is a FICO value; those without a loan of their own add 0.
    every = both.select("both_until", MD.LABEL, "weight").unionByName(
        fico.select(F.col("fico_score").alias("both_until"), F.lit(0).alias(MD.LABEL), F.lit(0).cast("bigint").alias("weight"))
    )
    shared = approved(every, "both_until", "both")
    rows = (
        fico.join(cuts, F.col("fico_score") == F.col("cut"))
        .join(vs4, F.col("vs4_cut") == F.col("vs4_trimerge"))
        .join(shared, F.col("fico_score") == F.col("both_until"))
    )
    number = lambda expression, name: F.expr(expression).cast("bigint").alias(name)
    return rows.select(
        F.col("fico_score").cast("int").alias("fico_cutoff"),
        F.col("vs4_cut").cast("int").alias("vs4_cutoff"),
        number("fico", "fico_approved"),
        number("vs4", "vs4_approved"),
        number("vs4 - both", "swapped_in"),
        number("vs4_late - both_late", "swapped_in_delinquent"),
        number("fico - both", "swapped_out"),
        number("fico_late - both_late", "swapped_out_delinquent"),
    )


def score_switch_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """At equal approval volume, how many loans swap in and out if VS4 replaces FICO, and how many are delinquent."""
    weights = C.cohort_weights(tables.loans(spark, data_dir), tables.scores(spark, data_dir))
    return swap_sets(materialize(weights, "cohort-weights"))


def future_delinquency(comparison: DataFrame, loans: DataFrame, later: DataFrame) -> DataFrame:
    """How well each score ranks loans, current in ``loans``, by delinquency in a later month of ``later``.

    ``comparison`` gives the scores. Loans without a usable later row are left out.
    """
    scored = comparison.where(F.col("fico_score").isNotNull() & F.col("vs4_trimerge").isNotNull()).select(
        F.col("loan_identifier").cast("bigint").alias(KEY), *SCORES
    )
    current = loans.where(status_is_whole(C.STATUS) & F.trim(C.STATUS).rlike("^[+-]?0+$")).select(
        KEY, F.col("reporting_period").alias("since")
    )
    months = (
        later.where(status_is_whole(C.STATUS))
        .groupBy(KEY, "reporting_period")
        .agg(F.max(status_is_delinquent(C.STATUS).cast("int")).alias("late"))
    )
    followed = (
        scored.join(current, KEY)
        .join(months, KEY)
        .where(F.col("reporting_period") > F.col("since"))
        .groupBy(KEY, *SCORES)
        .agg(F.max("late").alias(MD.LABEL))
    )
    weights = followed.groupBy(*SCORES, MD.LABEL).agg(F.count(F.lit(1)).alias("weight"))
    return R.score_auc(materialize(weights, "followed-loans"), SCORES).select(
        "score",
        (F.col("positives") + F.col("negatives")).alias("loans"),
        F.col("positives").alias("newly_delinquent"),
        "auc",
    )


def future_delinquency_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which score better foresees trouble: AUC for delinquency in the deliveries after the loan table's month."""
    return future_delinquency(
        comparison_rows(spark, data_dir), tables.loans(spark, data_dir), delivered_rows(spark, data_dir)
    )
