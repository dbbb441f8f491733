"""How many of each seller's loans have a score, from loans and scores stored by loan key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators.merge import KEY
from scorelens.session import fresh_path
from scorelens.sources import tables
from scorelens.sources.colocated import store_by_key


def coverage_by_seller(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Per seller: loan rows, those whose loan has a score, and their share.

    Score rows are first reduced to one per loan, so repeats count once. Over tables stored by loan key
    neither that step nor the join shuffles; only the counts per seller do.
    """
    scored = scores.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.lit(True).alias("scored"))
    counted = loans.join(scored, KEY, "left").groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("loan_rows"), F.count_if(F.col("scored")).alias("scored_rows")
    )
    return counted.withColumn("coverage", F.col("scored_rows") / F.col("loan_rows"))


def score_coverage_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both tables by loan key, then find sellers whose loans the score file leaves out."""
    run = uuid.uuid4().hex[:12]
    stored = [
        store_by_key(df, f"{name}_by_loan_{run}", fresh_path(spark, f"{name}-by-loan"), KEY)
        for name, df in (
            ("loans", tables.loans(spark, data_dir)),
            ("scores", tables.scores(spark, data_dir)),
        )
    ]
    return coverage_by_seller(*stored)
