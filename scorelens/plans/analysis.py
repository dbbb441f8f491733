"""The score comparison: split, single-score logistic models, AUCs, ROC data and the report.

``credit_score_analysis`` is the headline job: it builds the cohort once, splits it 70/30 per class,
fits one logistic model per score on the training rows, and reports cohort size, correlation and the
test AUC of each model, saving the models and the tables behind the charts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.functions.expressions import SCORE_MAX, SCORE_MIN, comoment_aggs, comoment_corr, in_range
from scorelens.functions.expressions import moment_aggs, moment_mean, moment_stddev, status_is_delinquent
from scorelens.functions.expressions import status_is_whole
from scorelens.operators import cohort as C
from scorelens.operators import modeling as MD
from scorelens.operators import roc as R
from scorelens.operators import stats as S
from scorelens.operators.merge import KEY
from scorelens.schemas import VS4_VARIANTS
from scorelens.session import fresh_path, materialize
from scorelens.sources import tables

SCORES = ["fico_score", "vs4_trimerge"]
SEED = 42
TEST_FRACTION = "0.3"


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.analysis_cohort(tables.loans(spark, data_dir), tables.scores(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return MD.split_counts(_cohort(spark, data_dir), seed=seed, test_fraction=TEST_FRACTION)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort row once with ``is_test``; 30% of each class, rounded half up, is the test set."""
    rows = MD.expand_split(split_counts(spark, data_dir))
    return rows.select(KEY, "fico_score", "vs4_trimerge", "is_delinquent", "is_test")


@dataclass
class FittedScore:
    score: str
    model: PipelineModel
    coefficient: float
    intercept: float
    rows: int


def fit_scores(counts: DataFrame, scores: list[str] = SCORES) -> list[FittedScore]:
    """One model per score on the training part of a split."""
    fitted = []
    for s in scores:
        model, n = MD.fit_score_model(MD.training_counts(counts, s), s)
        coef, icpt = MD.coefficients(model)
        fitted.append(FittedScore(s, model, coef, icpt, n))
    return fitted


def _coef_frame(spark: SparkSession, fitted: list[FittedScore], rows_name: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("score", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField(rows_name, T.LongType()),
        ]
    )
    return spark.createDataFrame([(f.score, f.coefficient, f.intercept, f.rows) for f in fitted], schema)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient and intercept of each single-score model fit on the training rows."""
    counts = materialize(split_counts(spark, data_dir), "split-counts")
    return _coef_frame(spark, fit_scores(counts), "train_rows")


def full_cohort_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each single-score model fit on the whole cohort, where the penalized optimum is unique."""
    cw = materialize(C.cohort_weights(tables.loans(spark, data_dir), tables.scores(spark, data_dir)), "cohort-weights")
    fitted = []
    for s in SCORES:
        data = cw.groupBy(s, "is_delinquent").agg(F.sum("weight").alias("weight"))
        model, n = MD.fit_score_model(data, s)
        coef, icpt = MD.coefficients(model)
        fitted.append(FittedScore(s, model, coef, icpt, n))
    return _coef_frame(spark, fitted, "rows")


def joint_score_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does VS4 complement FICO? Delinquency models of each score alone and of both, on the whole cohort.

    Per model: its intercept and coefficients, the mean log loss and the AUC of its predictions. All
    rows with the same scores and label count as one weighted row, at most 2 x 551 x 551 in all.
    """
    weights = materialize(C.cohort_weights(tables.loans(spark, data_dir), tables.scores(spark, data_dir)), "cohort-weights")
    late = F.col("is_delinquent") == 1
    fitted, scored = [], []
    for name, scores in {"fico_score": SCORES[:1], "vs4_trimerge": SCORES[1:], "both": SCORES}.items():
        data = weights.groupBy(*scores, "is_delinquent").agg(F.sum("weight").alias("weight"))
        lr = MD.fit_score_model(data, scores)[0].stages[-1]
        slopes = dict(zip(scores, map(float, lr.coefficients)))
        fitted.append((name, float(lr.intercept), *[slopes.get(s) for s in SCORES]))
        margin = sum((F.lit(slope) * F.col(s) for s, slope in slopes.items()), F.lit(float(lr.intercept)))
        scored.append(data.select(F.lit(name).alias("model"), margin.alias("value"), late.alias("late"), "weight"))
    rows = reduce(DataFrame.unionByName, scored)
    # A prediction grows with its margin, so margins rank rows as probabilities do.
    counts = rows.groupBy("model", "value").agg(
        F.sum(F.when(F.col("late"), F.col("weight")).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(~F.col("late"), F.col("weight")).otherwise(0)).cast("bigint").alias("neg"),
    )
    auc = R.auc_from_counts(counts, ["model"], higher_is_riskier=True).select("model", "auc")
    loss = F.log1p(F.exp(F.when(F.col("late"), -F.col("value")).otherwise(F.col("value"))))
    losses = rows.groupBy("model").agg((F.sum(loss * F.col("weight")) / F.sum("weight")).alias("mean_log_loss"))
    models = spark.createDataFrame(
        fitted, "model string, intercept double, fico_coefficient double, vs4_coefficient double"
    )
    return models.join(losses, "model").join(auc, "model")


def score_probabilities(fitted: list[FittedScore], df: DataFrame) -> DataFrame:
    """Per row and score: ``score, score_value, probability``; each score's own model scores it."""
    parts = []
    for f in fitted:
        scored = MD.predict_probability(f.model, df.where(F.col(f.score).isNotNull()))
        parts.append(
            scored.select(
                *[c for c in df.columns if c not in SCORES],
                F.lit(f.score).alias("score"),
                F.col(f.score).cast("int").alias("score_value"),
                "probability",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_batch_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted models, reload them, and score every cohort row under each."""
    model_dir = model_dir or fresh_path(spark, "score-models")
    counts = materialize(split_counts(spark, data_dir), "split-counts")
    fitted = fit_scores(counts)
    for f in fitted:
        MD.save_model(f.model, f"{model_dir}/{f.score}")
    reloaded = [FittedScore(f.score, MD.load_model(f"{model_dir}/{f.score}"), 0.0, 0.0, 0) for f in fitted]
    cohort = _cohort(spark, data_dir).select(KEY, *SCORES)
    return score_probabilities(reloaded, cohort).select(KEY, "score", "score_value", "probability")


def _test_prediction_counts(counts: DataFrame, fitted: list[FittedScore]) -> DataFrame:
    """Test rows per (score, predicted probability, label): distinct score values are scored once."""
    none = "score string, value double, is_delinquent int, weight long"
    parts = [counts.sparkSession.createDataFrame([], none)]
    for f in fitted:
        tc = MD.training_counts(counts, f.score, test=True)
        p = MD.predict_probability(f.model, tc)
        parts.append(p.select(F.lit(f.score).alias("score"), F.col("probability").alias("value"), "is_delinquent", "weight"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("score", "value").agg(
        F.sum(F.when(F.col("is_delinquent") == 1, F.col("weight")).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("is_delinquent") == 0, F.col("weight")).otherwise(0)).cast("bigint").alias("neg"),
    )


def test_roc_points(counts: DataFrame, fitted: list[FittedScore]) -> DataFrame:
    """ROC points of each model's probabilities on the test rows, thresholds descending, thinned."""
    return R.roc_points(_test_prediction_counts(counts, fitted), ["score"], ascending=False)


def test_aucs(counts: DataFrame, fitted: list[FittedScore]) -> DataFrame:
    return R.auc_from_counts(_test_prediction_counts(counts, fitted), ["score"], higher_is_riskier=True)


def test_set_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(split_counts(spark, data_dir), "split-counts")
    return test_roc_points(counts, fit_scores(counts))


def run_credit_score_analysis(
    cohort: DataFrame, output_dir: str, seed: int = SEED, test_fraction: str = TEST_FRACTION
) -> DataFrame:
    """The score comparison report: ``samples, correlation, fico_auc, vs4_auc`` in one row.

    Where training rows lack a class there are no models, and both AUCs are null.

    The cohort is reduced once to distinct rows with counts and written to the shared folder; the correlation, the
    split, both fits and both test AUCs read that table. Models go to ``output_dir/models/<score>``;
    the tables behind the charts (FICO histogram per class, FICO-VS4 pair counts, ROC points per
    model) go to ``output_dir/charts/<name>`` as Parquet.
    """
    spark = cohort.sparkSession
    counts = materialize(MD.split_counts(cohort, seed=seed, test_fraction=test_fraction), "split-counts")
    try:
        fitted = fit_scores(counts)
    except MD.OneClassError:
        fitted = []
    for f in fitted:
        MD.save_model(f.model, f"{output_dir}/models/{f.score}")

    weights = counts.groupBy("fico_score", "vs4_trimerge", "is_delinquent").agg(F.sum("rows").alias("weight"))
    weights = materialize(weights, "cohort-weights")
    charts = {
        "fico_histogram": S.class_histogram(weights),
        "score_pairs": S.score_pair_density(weights),
        "test_roc": test_roc_points(counts, fitted),
    }
    for name, df in charts.items():
        df.write.mode("overwrite").parquet(f"{output_dir}/charts/{name}")

    corr = weights.agg(
        F.sum("weight").cast("bigint").alias("samples"), *comoment_aggs("c", "fico_score", "vs4_trimerge", "weight")
    ).select("samples", comoment_corr("c").alias("correlation"))
    aucs = test_aucs(counts, fitted).groupBy().agg(
        F.first(F.when(F.col("score") == "fico_score", F.col("auc")), True).alias("fico_auc"),
        F.first(F.when(F.col("score") == "vs4_trimerge", F.col("auc")), True).alias("vs4_auc"),
    )
    # Both sides are single-row aggregates; the report is computed once and returned as a small frame.
    row = {**corr.first().asDict(), **aucs.first().asDict()}
    schema = T.StructType(
        [
            T.StructField("samples", T.LongType()),
            T.StructField("correlation", T.DoubleType()),
            T.StructField("fico_auc", T.DoubleType()),
            T.StructField("vs4_auc", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(row["samples"], row["correlation"], row["fico_auc"], row["vs4_auc"])], schema)


def credit_score_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_credit_score_analysis(_cohort(spark, data_dir), fresh_path(spark, "credit-score-analysis"))


def sampled_score_correlation(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Correlation of FICO and VS4 on a uniform sample, without replacement, of min(n, cohort) rows.

    Each cohort row gets a seeded uniform key; the rows with the n smallest keys form the sample. The
    keyed rows are written once so every pass sees the same keys, and the cut is found from counts per
    key bucket, so no task sorts more than one bucket's rows.
    """
    keyed = materialize(_cohort(spark, data_dir).select("fico_score", "vs4_trimerge", F.rand(seed).alias("u")), "keyed-cohort")
    keyed = keyed.withColumn("bucket", F.floor(F.col("u") * (1 << MD.BUCKET_BITS)).cast("int"))
    counts = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("bucket_rows"))
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("bucket_rows").over(w), F.lit(0)))
    marked = keyed.join(F.broadcast(counts), "bucket")
    take_all = marked.where(F.col("before") + F.col("bucket_rows") <= n)
    cut = marked.where((F.col("before") < n) & (F.col("before") + F.col("bucket_rows") > n))
    rank = Window.partitionBy("bucket").orderBy("u", "fico_score", "vs4_trimerge")
    cut = cut.withColumn("r", F.row_number().over(rank)).where(F.col("before") + F.col("r") <= n)
    sample = take_all.select("fico_score", "vs4_trimerge").unionByName(cut.select("fico_score", "vs4_trimerge"))
    return sample.agg(
        F.count(F.lit(1)).alias("samples"), *comoment_aggs("c", "fico_score", "vs4_trimerge", F.lit(1))
    ).select("samples", comoment_corr("c").alias("correlation"))


def score_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """FICO and the five VS4 variants side by side over merged rows with a whole-number status.

    For each score, over rows where it lies in [300, 850]: rows, mean, sample deviation, correlation
    with FICO (rows where both are in range) and AUC for delinquency, lower scores riskier.
    """
    loans, scores = tables.loans(spark, data_dir), tables.scores(spark, data_dir)
    names = ["borrower_credit_score", *VS4_VARIANTS]
    lhs = (
        loans.where(status_is_whole("delinquency_status"))
        .select(KEY, "borrower_credit_score", status_is_delinquent("delinquency_status").alias("is_delinquent"))
        .groupBy(KEY, "borrower_credit_score", "is_delinquent")
        .agg(F.count(F.lit(1)).alias("lw"))
    )
    rhs = scores.select(KEY, *VS4_VARIANTS).groupBy(KEY, *VS4_VARIANTS).agg(F.count(F.lit(1)).alias("sw"))
    pairs = (
        lhs.join(rhs, KEY)
        .groupBy("borrower_credit_score", *VS4_VARIANTS, "is_delinquent")
        .agg(F.sum(F.col("lw") * F.col("sw")).alias("weight"))
    )
    valid = {n: in_range(n, SCORE_MIN, SCORE_MAX) for n in names}
    long = pairs.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("score"),
                        F.when(valid[n], F.col(n)).alias("value"),
                        F.when(valid[n] & valid["borrower_credit_score"], F.col("borrower_credit_score")).alias("fico"),
                    )
                    for n in names
                ]
            )
        ),
        "is_delinquent",
        "weight",
    ).where(F.col("value").isNotNull())
    grouped = long.groupBy("score", "value", "fico", "is_delinquent").agg(F.sum("weight").alias("weight"))
    long = materialize(grouped, "score-variants")
    moments = long.groupBy("score").agg(
        *moment_aggs("m", "value", "weight"),
        *comoment_aggs("c", "value", "fico", "weight"),
    )
    moments = moments.select(
        "score",
        F.col("m_n").cast("bigint").alias("rows"),
        moment_mean("m").alias("mean"),
        moment_stddev("m").alias("stddev"),
        comoment_corr("c").alias("fico_correlation"),
    )
    auc = R.auc_from_counts(R.value_counts(long, "value", ["score"]), ["score"]).select("score", "auc")
    every = loans.sparkSession.createDataFrame([(n,) for n in names], "score string")
    found = every.join(moments, "score", "left").join(auc, "score", "left").fillna(0, ["rows"])
    return found.select("score", "rows", "mean", "stddev", "fico_correlation", "auc")
