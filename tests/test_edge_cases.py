"""Hand-computed cases for renaming, labels, features, flags, rules, joins and statistics."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorelens.functions.expressions import identifier_name
from scorelens.operators import cohort as C
from scorelens.operators import comparison as CT
from scorelens.operators import merge as M
from scorelens.operators import roc as R
from scorelens.operators import stats as S
from tests.builders import loans, scores


def test_identifier_name():
    assert identifier_name("Co-Borrower Credit Score at Origination") == "co_borrower_credit_score_at_origination"
    assert identifier_name("Debt-To-Income Ratio") == "debt_to_income_ratio"
    assert identifier_name("  Zip Code (Short) ") == "zip_code_short"


def test_glossary_rename_is_positional_and_at_once(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, z int")
    assert M.glossary_rename(df, ["b", "c"]).columns == ["b", "c", "z"]
    with pytest.raises(ValueError):
        M.glossary_rename(df, ["z", "y"])


def test_delinquency_labels(spark):
    ls = loans(
        spark,
        [
            {"loan_identifier": i, "delinquency_status": s}
            for i, s in enumerate(["00", "01", "12", "XX", None, " 02 "], start=1)
        ],
    )
    sc = scores(spark, [{"loan_identifier": i} for i in range(1, 7)])
    got = {r["loan_identifier"]: r["is_delinquent"] for r in C.analysis_cohort(ls, sc).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 6: 1}


def test_score_features(spark):
    df = spark.createDataFrame(
        [(801, 400), (700, 720), (700, 0), (None, 700)], "vs4_trimerge int, fico_score int"
    )
    rows = CT.score_features(df).collect()
    assert [(r.score_difference, r.score_ratio, r.score_abs_diff) for r in rows] == [
        (401, Decimal("2.003"), 401),
        (-20, Decimal("0.972"), 20),
        (700, None, 700),
        (None, None, None),
    ]


def test_risk_flags_are_strict(spark):
    df = spark.createDataFrame(
        [(Decimal("80.00"), Decimal("43.00")), (Decimal("80.01"), Decimal("43.01")), (None, None)],
        "original_ltv decimal(5,2), original_dti decimal(5,2)",
    )
    rows = CT.risk_flags(df).collect()
    assert [(r.high_ltv_flag, r.high_dti_flag) for r in rows] == [(False, False), (True, True), (None, None)]


def test_divergence_categories(spark):
    df = spark.createDataFrame([(d,) for d in [25, 26, 50, 51, -51, None]], "score_difference int")
    df = df.withColumns({c: F.lit(None) for c in ["loan_identifier", "fico_score", "vs4_trimerge", "original_ltv", "original_dti", "loan_purpose"]})
    got = [r.divergence_category for r in CT.score_divergence(df).collect()]
    assert got == ["Low Divergence", "Medium Divergence", "Medium Divergence", "High Divergence", "High Divergence"]


def test_range_checks_null_passes(spark):
    ls = loans(spark, [{"loan_identifier": i, "borrower_credit_score": f} for i, f in enumerate([299, 300, 850, 851, None])])
    sc = scores(spark, [{"loan_identifier": i} for i in range(5)])
    got = {r.loan_identifier: r.violations for r in CT.range_checks(M.loan_score_join(ls, sc)).collect()}
    assert got == {0: ["chk_fico_range"], 3: ["chk_fico_range"]}


def test_contract_check(spark):
    ls = loans(spark, [{"loan_identifier": 1, "first_time_homebuyer_flag": "YES"}, {"loan_identifier": 2}])
    sc = scores(spark, [{"loan_identifier": 1}, {"loan_identifier": 2, "acquisition_quarter": None}])
    got = {r.loan_identifier: r.violations for r in CT.column_contract_check(M.loan_score_join(ls, sc)).collect()}
    assert got == {1: ["homebuyer_width"], 2: ["quarter_required"]}


def test_join_counts_and_match_rate(spark):
    ls = loans(spark, [{"loan_identifier": k} for k in [1, 2, None]])
    sc = scores(spark, [{"loan_identifier": k} for k in [1, 1, 3, None]])
    assert M.loan_score_join(ls, sc).count() == 2
    r = M.join_match_rate(ls, sc).first()
    assert (r.merged_rows, r.matches, r.match_rate) == (2, 2, 100.0)
    assert r.coverage == pytest.approx(1 / 3)
    none = M.join_match_rate(ls, scores(spark, [{"loan_identifier": 9}])).first()
    assert (none.merged_rows, none.match_rate, none.coverage) == (0, 0.0, 0.0)
    assert {(r.loan_identifier, r.row_count) for r in M.primary_key_check(ls, sc).collect()} == {(1, 2)}


def test_rule_counts_without_building_merged_rows(spark):
    ls = loans(spark, [{"loan_identifier": 1, "borrower_credit_score": 9999}, {"loan_identifier": 1}, {"loan_identifier": 2}])
    sc = scores(spark, [{"loan_identifier": 1, "vs4_trimerge": 0}, {"loan_identifier": 2, "acquisition_quarter": "2020Q1-RESTATED"}])
    got = {r.rule: r.violating_rows for r in CT.rule_violation_counts(ls, sc).collect()}
    assert len(got) == 11
    assert got["chk_fico_range"] == 1 and got["chk_vs4_range"] == 2 and got["quarter_width"] == 1
    assert got["primary_key"] == 2 and got["chk_ltv_range"] == 0


def test_quarterly_statistics(spark):
    df = spark.createDataFrame(
        [("Q", 700, 700 + d if d is not None else None) for d in [-10, 0, 20, 50, None]],
        "acquisition_quarter string, fico_score int, vs4_trimerge int",
    ).withColumn("score_difference", F.col("vs4_trimerge") - F.col("fico_score"))
    r = S.quarterly_score_summary(df).first()
    assert r.loan_count == 5 and r.avg_score_diff == pytest.approx(15.0)
    assert r.stddev_score_diff == pytest.approx(26.457513, abs=1e-6)
    assert (r.p25_score_diff, r.median_score_diff, r.p75_score_diff) == (-2.5, 10.0, 27.5)
    assert r.fico_vs4_correlation is None


def test_weighted_correlation_undefined_is_null(spark):
    one = spark.createDataFrame([(700, 700, 0, 1)], "fico_score int, vs4_trimerge int, is_delinquent int, weight long")
    assert S.score_correlation(one).first().correlation is None
    const = spark.createDataFrame([(700, 600, 0, 2), (700, 650, 1, 3)], one.schema)
    assert S.score_correlation(const).first().correlation is None


def test_class_histogram_bins(spark):
    cw = spark.createDataFrame([(600, 1, 0, 1), (700, 1, 0, 1), (800, 1, 0, 1), (650, 1, 1, 2)],
                               "fico_score int, vs4_trimerge int, is_delinquent int, weight long")
    rows = S.class_histogram(cw).collect()
    assert len(rows) == 80
    current = {r.bin: r.loan_count for r in rows if r.is_delinquent == 0 and r.loan_count}
    assert current == {0: 1, 20: 1, 39: 1}
    single = {r.bin: (r.lower, r.upper, r.loan_count) for r in rows if r.is_delinquent == 1 and r.loan_count}
    assert single == {20: (650.0, 650.025, 2)}


def test_auc_and_roc_curve(spark):
    df = spark.createDataFrame([(10, 1), (20, 1), (20, 0), (70, 0)], "s int, is_delinquent int")
    assert R.score_auc(df, ["s"]).first().auc == pytest.approx(0.875)
    pts = sorted((r.fpr, r.tpr) for r in R.score_roc_curve(df, ["s"]).collect())
    assert pts == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    higher = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 0)], "p double, is_delinquent int")
    counts = R.value_counts(higher, "p", []).withColumn("score", F.lit("p"))
    assert R.auc_from_counts(counts, ["score"], higher_is_riskier=True).first().auc == pytest.approx(0.875)
    curve = sorted((r.fpr, r.tpr) for r in R.roc_points(counts, ["score"], ascending=False).collect())
    assert curve == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_roc_trapezoid_area_equals_auc(spark, sf001):
    from scorelens.plans import queries

    auc = {r.score: r.auc for r in queries.score_roc_auc(spark, sf001).collect()}
    curve = queries.score_roc_curve(spark, sf001).toPandas()
    for score, pts in curve.groupby("score"):
        pts = pts.sort_values(["fpr", "tpr"])
        x, y = pts["fpr"].to_numpy(), pts["tpr"].to_numpy()
        area = float(((x[1:] - x[:-1]) * (y[1:] + y[:-1]) / 2).sum())
        assert area == pytest.approx(auc[score], abs=1e-9)


def test_current_rows_keeps_latest(spark):
    import datetime as dt

    ls = loans(
        spark,
        [
            {"loan_identifier": 1, "reporting_period": dt.date(2024, 5, 1), "delinquency_status": "03"},
            {"loan_identifier": 1, "delinquency_status": "01", "delivered_at": dt.datetime(2024, 7, 1)},
            {"loan_identifier": 1, "delinquency_status": "02", "delivered_at": dt.datetime(2024, 7, 2)},
            {"loan_identifier": 2},
            {"loan_identifier": 2},
        ],
    )
    from scorelens.operators.snapshots import current_rows

    got = {r.loan_identifier: r.delinquency_status for r in current_rows(ls).collect()}
    assert got == {1: "02", 2: "00"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_valid_and_quarantined_cover_merged_rows(spark, tables):
    import os

    from scorelens.sources import tables as T

    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    ls, sc = T.loans(spark, d), T.scores(spark, d)
    valid, rejected = CT.build_comparison_rows(ls, sc)
    assert valid.count() + rejected.count() == M.loan_score_join(ls, sc).count()
    assert valid.groupBy("loan_identifier").count().where("count > 1").count() == 0
    pk = rejected.where(F.array_contains("violations", "primary_key")).count()
    assert pk == CT.rule_violation_counts(ls, sc).where("rule = 'primary_key'").first().violating_rows
