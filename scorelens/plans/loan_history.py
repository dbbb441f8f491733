"""Queries over the loans' monthly payment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import comparison as CT
from scorelens.operators import modeling as MD
from scorelens.operators import performance as P
from scorelens.operators import roc as R
from scorelens.operators.merge import KEY
from scorelens.session import fresh_path, materialize
from scorelens.sources import tables
from scorelens.sources.tables import read_table

SCORES = ["fico_score", "vs4_trimerge"]
# Loans acquired from this month on test the models, older ones train them.
TEST_FROM = date(2021, 4, 1)
RESULT = (
    "score string, train_loans long, train_defaults long, test_loans long, test_defaults long, "
    "coefficient double, intercept double, expected_defaults double, auc double"
)


def loan_default_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each loan first fell 90 days behind, and whether within a year of its acquisition."""
    return P.loan_outcomes(read_table(spark, data_dir, "loan_performance"))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default rate by loan age for each acquisition quarter, to compare vintages at the same age."""
    return P.default_curves(loan_default_outcomes(spark, data_dir))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of loans at each delinquency status, the share that recovers, stays or falls further behind in a month."""
    return P.roll_rates(read_table(spark, data_dir, "loan_performance"))


def run_default_analysis(
    comparison: DataFrame, history: DataFrame, output: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Judge on newer loans how well each score, fitted on older ones, predicts default within a year.

    ``output`` receives the loan outcomes, the fitted models and the ROC points on the test loans. Loans
    without a score or an outcome are left out. Where training loans lack a class there is no model.
    Loans with equal scores and outcome count as one weighted row, so fits and curves run on small tables.
    """
    spark = comparison.sparkSession
    P.loan_outcomes(history).write.mode("overwrite").parquet(f"{output}/outcomes")
    outcomes = spark.read.parquet(f"{output}/outcomes").where(F.col("defaulted_12m").isNotNull())
    judged = outcomes.select(
        F.col(KEY).cast("string"),
        (F.col("first_month") >= F.lit(test_from)).alias("is_test"),
        F.col("defaulted_12m").cast("int").alias("is_delinquent"),
    )
    loans = comparison.select(KEY, *SCORES).dropna().join(judged, KEY)
    weights = materialize(loans.groupBy(*SCORES, "is_test", "is_delinquent").agg(F.count(F.lit(1)).alias("weight")), "outcome-counts")
    held = {(r["is_test"], r["is_delinquent"]): r["n"] for r in weights.groupBy("is_test", "is_delinquent").agg(F.sum("weight").alias("n")).collect()}
    sizes = [n for part in (False, True) for n in (held.get((part, 0), 0) + held.get((part, 1), 0), held.get((part, 1), 0))]
    rows = []
    for score in SCORES:
        counts = weights.groupBy(score, "is_test", "is_delinquent").agg(F.sum("weight").alias("weight"))
        try:
            model, _ = MD.fit_score_model(counts.where(~F.col("is_test")), score)
        except MD.OneClassError:
            rows.append((score, *sizes, None, None, None, None))
            continue
        MD.save_model(model, f"{output}/models/{score}")
        tested = MD.predict_probability(model, counts.where("is_test"))
        expected = tested.agg(F.sum(F.col("probability") * F.col("weight"))).first()[0] or 0.0
        points = materialize(R.value_counts(tested, "probability", []).withColumn("score", F.lit(score)), "outcome-predictions")
        R.roc_points(points, ["score"], ascending=False).write.mode("overwrite").parquet(f"{output}/roc/{score}")
        ranked = R.auc_from_counts(points, ["score"], higher_is_riskier=True).first()
        rows.append((score, *sizes, *MD.coefficients(model), expected, ranked["auc"] if ranked else None))
    return spark.createDataFrame(rows, RESULT)


def future_default_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which score better predicts default in the first year after acquisition."""
    comparison, _ = CT.build_comparison_rows(tables.loans(spark, data_dir), tables.scores(spark, data_dir))
    history = read_table(spark, data_dir, "loan_performance")
    return run_default_analysis(comparison, history, fresh_path(spark, "default-analysis"))
