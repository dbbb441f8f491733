"""Analytical queries over the loan, score and glossary tables of one data folder.

Each function reads what it needs from ``data_dir`` (one Parquet file per table) and returns a lazy
DataFrame; nothing is collected except the glossary's field names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import cohort as C
from scorelens.operators import comparison as CT
from scorelens.operators import merge as M
from scorelens.operators import quality as Q
from scorelens.operators import roc as R
from scorelens.operators import stats as S
from scorelens.schemas import LOAN_COLUMNS, SCORE_COLUMNS
from scorelens.sources import tables

SCORES = ["fico_score", "vs4_trimerge"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.loans(spark, data_dir), tables.scores(spark, data_dir)


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, scores = _inputs(spark, data_dir)
    return M.loan_score_join(loans, scores)


def named_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows with loan columns named from the glossary, score key as ``score_loan_identifier``."""
    loans, scores = _inputs(spark, data_dir)
    names = M.glossary_names(tables.glossary(spark, data_dir))
    return M.loan_score_join(M.glossary_rename(loans, names), scores, loan_key=names[0])


def _weights(spark: SparkSession, data_dir: str, **attrs) -> DataFrame:
    loans, scores = _inputs(spark, data_dir)
    return C.cohort_weights(loans, scores, **attrs)


def comparison_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid comparison-table rows, one per loan, with the load time as audit time."""
    loans, scores = _inputs(spark, data_dir)
    valid, _ = CT.build_comparison_rows(loans, scores)
    return valid


# Merge and its checks.


def glossary_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows with columns named by glossary position, in identifier form."""
    names = M.glossary_names(tables.glossary(spark, data_dir))
    return M.glossary_rename(tables.loans(spark, data_dir), names)


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.join_match_rate(*_inputs(spark, data_dir))


def unmatched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unmatched_loans(*_inputs(spark, data_dir))


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.orphan_scores(*_inputs(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.primary_key_check(*_inputs(spark, data_dir))


def merged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five merged rows: key, interest rate, balance and two VS4 columns, in that sort order."""
    cols = ["loan_identifier", "original_interest_rate", "original_upb", "vs4_trimerge", "vs4_current_method"]
    return M.merged_preview(named_merged(spark, data_dir), cols)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, scores = _inputs(spark, data_dir)
    return Q.table_profile(loans, scores, merged_columns=len(LOAN_COLUMNS) + len(SCORE_COLUMNS))


def score_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.score_key_check(tables.scores(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_row_report(
        {
            "loan_snapshots": tables.loans(spark, data_dir),
            "vantage_scores": tables.scores(spark, data_dir),
            "loan_lines": tables.loan_lines(spark, data_dir).select(
                "source_file", "delivered_at", "line_number", "line"
            ),
        }
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, scores = _inputs(spark, data_dir)
    return Q.column_null_profile({"loan_snapshots": loans, "vantage_scores": scores})


def approx_distinct_loans_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_distinct_loans_by_seller(tables.loans(spark, data_dir))


# Rules of the comparison table over merged rows.


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.range_checks(_merged(spark, data_dir))


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.column_contract_check(_merged(spark, data_dir))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.rule_violation_counts(*_inputs(spark, data_dir))


def conform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.conform_comparison(_merged(spark, data_dir))


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """VS4-minus-FICO difference, ratio and absolute difference of every merged row."""
    merged = _merged(spark, data_dir).select(
        "loan_identifier", F.col("borrower_credit_score").alias("fico_score"), "vs4_trimerge"
    )
    return CT.score_features(merged)


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = tables.loans(spark, data_dir).select("loan_identifier", "reporting_period", "original_ltv", "original_dti")
    return CT.risk_flags(loans)


# The cohort.


def analysis_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.analysis_cohort(*_inputs(spark, data_dir))


def cohort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cohort_limit(C.counted_cohort(*_inputs(spark, data_dir)))


def score_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_moments(_weights(spark, data_dir))


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_correlation(_weights(spark, data_dir))


def seller_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cw = _weights(spark, data_dir, loan_attrs={"seller_name": F.upper(F.trim(F.col("seller_name")))})
    return S.seller_score_summary(cw)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_histogram(_weights(spark, data_dir))


def score_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_pair_density(_weights(spark, data_dir))


def delinquency_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.delinquency_by_score_band(_weights(spark, data_dir))


def divergence_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.divergence_delinquency(_weights(spark, data_dir))


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_auc(_weights(spark, data_dir), SCORES)


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_roc_curve(_weights(spark, data_dir), SCORES)


def quarterly_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition quarter as delivered: cohort rows, delinquent rows and AUC of each score."""
    cw = _weights(spark, data_dir, score_attrs={"acquisition_quarter": F.col("acquisition_quarter")})
    auc = R.score_auc(cw, SCORES, groups=["acquisition_quarter"])
    wide = auc.groupBy("acquisition_quarter").agg(
        F.first(F.when(F.col("score") == "fico_score", F.col("positives") + F.col("negatives")), True).alias("loan_count"),
        F.first(F.when(F.col("score") == "fico_score", F.col("positives")), True).alias("delinquent_count"),
        F.first(F.when(F.col("score") == "fico_score", F.col("auc")), True).alias("fico_auc"),
        F.first(F.when(F.col("score") == "vs4_trimerge", F.col("auc")), True).alias("vs4_auc"),
    )
    return wide.select(
        "acquisition_quarter",
        F.col("loan_count").cast("bigint"),
        F.col("delinquent_count").cast("bigint"),
        "fico_auc",
        "vs4_auc",
    )


# Statistics of the comparison table.


def quarterly_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quarterly_score_summary(comparison_rows(spark, data_dir))


def quarterly_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quarterly_score_stats(comparison_rows(spark, data_dir))


def quarterly_diff_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quarterly_diff_percentiles(comparison_rows(spark, data_dir))


def quarterly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quarterly_correlation(comparison_rows(spark, data_dir))


def approx_quarterly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_quarterly_percentiles(comparison_rows(spark, data_dir))


def score_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.score_divergence(comparison_rows(spark, data_dir))


def divergence_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.divergence_by_quarter(comparison_rows(spark, data_dir))


def divergence_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.divergence_risk_profile(comparison_rows(spark, data_dir))


def score_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition quarter as delivered: how many cohort loans change 20-point band from FICO to VS4."""
    cw = _weights(spark, data_dir, score_attrs={"acquisition_quarter": F.col("acquisition_quarter")})
    return S.score_band_migration(cw)
