"""The modeling cohort: merged loans whose FICO, trimerge VS4 and delinquency status are all usable.

Two forms are offered. ``analysis_cohort`` gives one row per merged row. ``cohort_weights`` gives the
same cohort pre-aggregated: each side is first reduced to distinct values per loan key with a count,
the reduced sides are joined, and the pairs are summed into a frequency table over score values. Every
cohort statistic (moments, correlation, AUC, ROC, histograms, logistic fits) is a weighted aggregate of
that table, whose size is bounded by the score domain rather than by the row count, and a loan key
repeated many times on both sides costs one row per distinct value instead of the product of repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.expressions import (
    SCORE_MAX,
    SCORE_MIN,
    in_range,
    status_is_delinquent,
    status_is_whole,
)
from scorelens.session import materialize

KEY = "loan_identifier"
FICO = "borrower_credit_score"
VS4 = "vs4_trimerge"
STATUS = "delinquency_status"
# Ranges that one pass divides the keys into when looking for the n-th row.
KEY_RANGES = 4096
COHORT_COLUMNS = ["loan_identifier", "fico_score", "vs4_trimerge", "delinquency_status", "is_delinquent"]


def cohort_loans(loans: DataFrame, score_range: tuple[int, int] = (SCORE_MIN, SCORE_MAX)) -> DataFrame:
    """Loan rows with FICO in range and a whole-number status; the filter reaches the Parquet scan."""
    lo, hi = score_range
    return loans.where(in_range(FICO, lo, hi) & status_is_whole(STATUS))


def cohort_scores(scores: DataFrame, score_range: tuple[int, int] = (SCORE_MIN, SCORE_MAX)) -> DataFrame:
    lo, hi = score_range
    return scores.where(in_range(VS4, lo, hi))


def analysis_cohort(
    loans: DataFrame,
    scores: DataFrame,
    score_range: tuple[int, int] = (SCORE_MIN, SCORE_MAX),
    score_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per merged row in the cohort: key, FICO, VS4, status as delivered and the 0/1 label.

    Repeats on either side multiply, as in the merge. Statuses that are not whole numbers (``XX``) and
    sentinel scores (9999) leave the cohort. ``score_columns`` of the score table are added as delivered.
    """
    lhs = cohort_loans(loans, score_range).select(
        KEY,
        F.col(FICO).alias("fico_score"),
        F.col(STATUS).alias("delinquency_status"),
        status_is_delinquent(STATUS).alias("is_delinquent"),
    )
    rhs = cohort_scores(scores, score_range).select(KEY, VS4, *score_columns)
    return lhs.join(rhs, KEY).select(*COHORT_COLUMNS, *score_columns)


def cohort_weights(
    loans: DataFrame,
    scores: DataFrame,
    loan_attrs: dict[str, Column] | None = None,
    score_attrs: dict[str, Column] | None = None,
    score_range: tuple[int, int] = (SCORE_MIN, SCORE_MAX),
) -> DataFrame:
    """The cohort as a frequency table: ``fico_score, vs4_trimerge, is_delinquent, <attrs>, weight``.

    ``weight`` is the number of cohort rows with those values. Extra loan-side and score-side
    attributes (a seller, a quarter) are carried as grouping columns.
    """
    loan_attrs = loan_attrs or {}
    score_attrs = score_attrs or {}
    lhs = (
        cohort_loans(loans, score_range)
        .select(
            KEY,
            F.col(FICO).alias("fico_score"),
            status_is_delinquent(STATUS).alias("is_delinquent"),
            *[c.alias(n) for n, c in loan_attrs.items()],
        )
        .groupBy(KEY, "fico_score", "is_delinquent", *loan_attrs)
        .agg(F.count(F.lit(1)).alias("loan_weight"))
    )
    rhs = (
        cohort_scores(scores, score_range)
        .select(KEY, VS4, *[c.alias(n) for n, c in score_attrs.items()])
        .groupBy(KEY, VS4, *score_attrs)
        .agg(F.count(F.lit(1)).alias("score_weight"))
    )
    groups = ["fico_score", VS4, "is_delinquent", *loan_attrs, *score_attrs]
    return (
        lhs.join(rhs, KEY)
        .groupBy(*groups)
        .agg(F.sum(F.col("loan_weight") * F.col("score_weight")).alias("weight"))
    )


def counted_cohort(loans: DataFrame, scores: DataFrame, score_range: tuple[int, int] = (SCORE_MIN, SCORE_MAX)) -> DataFrame:
    """The rows of ``analysis_cohort`` with equal ones reduced to one, and their number as ``weight``.

    Each side is counted before the join, so a loan key repeated on both sides costs one row per
    distinct value rather than the product of its repeats.
    """
    lhs = cohort_loans(loans, score_range).groupBy(KEY, F.col(FICO).alias("fico_score"), STATUS)
    rhs = cohort_scores(scores, score_range).groupBy(KEY, VS4)
    lhs, rhs = lhs.agg(F.count(F.lit(1)).alias("loan_weight")), rhs.agg(F.count(F.lit(1)).alias("score_weight"))
    labeled = lhs.join(rhs, KEY).withColumn("is_delinquent", status_is_delinquent(STATUS))
    return labeled.select(*COHORT_COLUMNS, (F.col("loan_weight") * F.col("score_weight")).alias("weight"))


def _last_key(counts: DataFrame, n: int) -> int | None:
    """A loan key up to which at least ``n`` rows lie, and few more; None if there are no more than ``n``.

    ``counts`` holds the ``rows`` of each key ``k``. They are added up per key range. The range that holds
    the n-th row is divided again while it holds more than ``n`` rows, so at most ``KEY_RANGES`` sums reach
    the driver at a time.
    """
    low, high, total = counts.agg(F.min("k"), F.max("k"), F.sum("rows")).first()
    if (total or 0) <= n:
        return None
    low, high = int(low), int(high)
    wanted = n
    while True:
        width = (high - low) // KEY_RANGES + 1
        place = F.expr(f"(k - ({low}BD)) div {width}BD").alias("place")
        ranges = counts.where(F.col("k").between(low, high)).groupBy(place).agg(F.sum("rows"))
        for place, rows in sorted(ranges.collect()):
            if rows >= wanted:
                break
            wanted -= rows
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
        if rows <= n or width == 1:
            return high


def cohort_limit(cohort: DataFrame, n: int = 100_000) -> DataFrame:
    """The first ``n`` cohort rows in a fixed order, a repeatable replacement for an arbitrary limit.

    Rows equal in every ordering column are identical, so the kept set does not depend on partitioning.
    ``cohort`` may hold each row once with its number as ``weight``. The whole cohort is computed once, to
    store the rows per loan key. Rows past the key of the n-th row are then filtered out in the scans. The
    last task gets the others counted, and repeats them only up to the limit.
    """
    counted = "weight" in cohort.columns
    weight = F.col("weight") if counted else F.lit(1)
    counts = cohort.groupBy(F.col(KEY).cast("decimal(20,0)").alias("k")).agg(F.sum(weight).alias("rows"))
    last = _last_key(materialize(counts.where("k is not null"), "cohort-keys"), n)
    if last is not None:
        cohort = cohort.where(F.col(KEY) <= last)
    order = [KEY, "fico_score", "vs4_trimerge", "delinquency_status"]
    if not counted:
        cohort = cohort.groupBy(*COHORT_COLUMNS).agg(F.count(F.lit(1)).alias("weight"))
    through = F.sum("weight").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = cohort.withColumn("left", F.lit(n) - through + F.col("weight")).where("left > 0")
    copies = F.sequence(F.lit(1), F.least("weight", "left").cast("int"))
    repeated = kept.select(*COHORT_COLUMNS, F.explode(copies))
    return repeated.select(*COHORT_COLUMNS).orderBy(*order)
