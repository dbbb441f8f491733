"""Monthly payment history of loans: statuses, outcomes, default curves and moves between statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorelens.operators.merge import KEY

# Months behind from which a loan counts as defaulted.
DEFAULT_STATUS = 3
# Months after acquisition within which a default is early, and for which a loan must have been observable.
OUTCOME_MONTHS = 12


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def monthly_statuses(history: DataFrame) -> DataFrame:
    """Per loan and calendar month: ``status`` in whole months behind, and whether the loan ``ended`` then.

    Of a month's readable statuses the latest delivered one counts, the highest of several delivered at
    once. Months without a readable status have none. Rows are brought together by loan, so that later
    steps over a loan's months need no further exchange.
    """
    status = F.trim("delinquency_status")
    readable = F.when(status.rlike("^[0-9]{1,3}$"), F.struct("delivered_at", status.cast("int").alias("status")))
    by_loan = history.repartition(KEY).withColumn("month", F.trunc("reporting_period", "month"))
    return by_loan.groupBy(KEY, "month").agg(
        F.max(readable)["status"].alias("status"), F.max(F.col("zero_balance_code").isNotNull()).alias("ended")
    )


def loan_outcomes(history: DataFrame) -> DataFrame:
    """One row per loan: first and last month, month of default, whether it ended, and whether it defaulted early.

    ``defaulted_12m`` is null for loans acquired too recently for a year of history to exist.
    """
    latest = history.agg(F.trunc(F.max("reporting_period"), "month")).first()[0]
    loans = monthly_statuses(history).groupBy(KEY).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min(F.when(F.col("status") >= DEFAULT_STATUS, F.col("month"))).alias("default_month"),
        F.max("ended").alias("ended"),
    )
    old_enough = F.col("first_month") <= F.add_months(F.lit(latest).cast("date"), -OUTCOME_MONTHS)
    early = F.col("default_month") <= F.add_months("first_month", OUTCOME_MONTHS)
    return loans.withColumn("defaulted_12m", F.when(old_enough, F.coalesce(early, F.lit(False))))


def default_curves(outcomes: DataFrame) -> DataFrame:
    """Cumulative default rate per acquisition quarter and loan age, loans counting while they were followed.

    The product-limit estimate: of the loans still followed at each age, the share that did not default.
    Loans are first counted by quarter and age, so all later steps run on a few hundred rows a quarter.
    """
    end = F.coalesce("default_month", "last_month")
    counts = outcomes.groupBy(
        F.format_string("%dQ%d", F.year("first_month"), F.quarter("first_month")).alias("vintage"),
        (_month_number(end) - _month_number(F.col("first_month"))).alias("months_since_acquisition"),
    ).agg(F.count(F.lit(1)).alias("loans"), F.count("default_month").alias("defaults"))
    ages = counts.groupBy("vintage").agg(F.max("months_since_acquisition").alias("longest"))
    ages = ages.select("vintage", F.explode(F.sequence(F.lit(0), "longest")).alias("months_since_acquisition"))
    every = ages.join(counts, ["vintage", "months_since_acquisition"], "left").fillna(0, ["loans", "defaults"])
    age = Window.partitionBy("vintage").orderBy("months_since_acquisition")
    later = age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = every.withColumn("loans_at_risk", F.sum("loans").over(later))
    survived = F.product(1 - F.col("defaults") / F.col("loans_at_risk")).over(
        age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return at_risk.select(
        "vintage", "months_since_acquisition", "loans_at_risk", "defaults", (1 - survived).alias("cumulative_default_rate")
    )


def roll_rates(history: DataFrame) -> DataFrame:
    """How often loans move from one status to another within a month, and each move's share of its start's moves."""
    known = monthly_statuses(history).where(F.col("status").isNotNull())
    order = Window.partitionBy(KEY).orderBy("month")
    following = known.select(
        F.col("status").alias("from_status"),
        F.lead("status").over(order).alias("to_status"),
        (F.lead("month").over(order) == F.add_months("month", 1)).alias("adjacent"),
    )
    moves = following.where("adjacent").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))
