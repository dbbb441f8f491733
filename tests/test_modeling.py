"""Split quotas and determinism, logistic fits against a Newton solve, and model persistence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelens.operators import cohort as C
from scorelens.operators import modeling as MD
from scorelens.plans import analysis, queries
from tests import builders


def _cohort(spark, n0: int, n1: int, parts: int):
    rows = [(i, 600 + i % 200, 650 + i % 150, "00", 0) for i in range(n0)]
    rows += [(10_000 + i, 560 + i % 150, 600 + i % 120, "01", 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "loan_identifier long, fico_score int, vs4_trimerge int, delinquency_status string, is_delinquent int")
    return df.repartition(parts)


def test_split_quota_and_partitioning(spark):
    splits = []
    for parts in (1, 7):
        rows = MD.expand_split(MD.split_counts(_cohort(spark, 90, 10, parts))).collect()
        tests = {(r.is_delinquent, r.loan_identifier) for r in rows if r.is_test}
        assert sum(1 for c, _ in tests if c == 0) == 27 and sum(1 for c, _ in tests if c == 1) == 3
        assert len(rows) == 100
        splits.append(tests)
    assert splits[0] == splits[1]


def test_split_of_repeated_rows(spark):
    rows = [(1, 700, 700, "00", 0)] * 25 + [(2, 650, 640, "02", 1)] * 5
    df = spark.createDataFrame(rows, "loan_identifier long, fico_score int, vs4_trimerge int, delinquency_status string, is_delinquent int")
    out = MD.expand_split(MD.split_counts(df)).collect()
    assert len(out) == 30
    assert sum(r.is_test for r in out if r.is_delinquent == 0) == 8
    assert sum(r.is_test for r in out if r.is_delinquent == 1) == 2


def test_split_quotas_on_tables(spark, sf001):
    df = analysis.stratified_split(spark, sf001)
    g = df.groupBy("is_delinquent").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()
    for r in g:
        assert r.t == (3 * r.n + 5) // 10


def _newton(x, y, w, c=1.0, iters=50):
    beta = np.zeros(2)
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(X @ beta)))
        grad = X.T @ (w * (p - y)) + np.array([0.0, beta[1] / c])
        hess = (X * (w * p * (1 - p))[:, None]).T @ X + np.diag([0.0, 1.0 / c])
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_full_cohort_fit_matches_newton(spark, sf001):
    from scorelens.operators import cohort as C
    from scorelens.sources import tables

    fit = {r.score: r for r in analysis.full_cohort_logistic_fit(spark, sf001).collect()}
    cw = C.cohort_weights(tables.loans(spark, sf001), tables.scores(spark, sf001)).toPandas()
    for score in ("fico_score", "vs4_trimerge"):
        g = cw.groupby([score, "is_delinquent"], as_index=False)["weight"].sum()
        b0, b1 = _newton(g[score].to_numpy(float), g["is_delinquent"].to_numpy(float), g["weight"].to_numpy(float))
        assert fit[score].coefficient == pytest.approx(b1, rel=1e-5)
        assert fit[score].intercept == pytest.approx(b0, rel=1e-5)
        assert fit[score].rows == int(g["weight"].sum())


def test_single_class_is_an_error(spark):
    df = spark.createDataFrame([(700.0, 0, 5), (650.0, 0, 2)], "s double, is_delinquent int, weight long")
    with pytest.raises(ValueError):
        MD.fit_score_model(df, "s")


def test_batch_scoring_uses_saved_models(spark, sf001, scratch):
    scored = analysis.model_batch_scoring(spark, sf001, model_dir=f"{scratch}/models")
    fit = {r.score: r for r in analysis.logistic_fit(spark, sf001).collect()}
    sample = scored.limit(50).collect()
    for r in sample:
        f = fit[r.score]
        assert r.probability == pytest.approx(1 / (1 + np.exp(-(f.intercept + f.coefficient * r.score_value))), rel=1e-9)
    assert scored.count() == 2 * analysis._cohort(spark, sf001).count()


def test_report_aucs_equal_rank_auc_of_test_rows(spark, sf001):
    report = analysis.credit_score_analysis(spark, sf001).first()
    split = analysis.stratified_split(spark, sf001).where("is_test").toPandas()
    for score, auc in (("fico_score", report.fico_auc), ("vs4_trimerge", report.vs4_auc)):
        pos = split.loc[split.is_delinquent == 1, score].to_numpy()
        neg = split.loc[split.is_delinquent == 0, score].to_numpy()
        lower = (pos[:, None] < neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert auc == pytest.approx(lower / (len(pos) * len(neg)), abs=1e-12)
    assert report.samples == analysis._cohort(spark, sf001).count()


def test_cohort_limit_equals_a_full_sort(spark):
    # Keys far apart, and one key that repeats.
    keys = [*range(0, 300), 10**15, 10**18, *[77] * 50]
    rows = [(k, 300 + i % 500, 300 + i % 7, "00", 0) for i, k in enumerate(keys)]
    cohort = spark.createDataFrame(rows, C.COHORT_COLUMNS)
    for n in (1, 77, 90, 127, 128, 349, 351, 352, 500):
        assert sorted(map(tuple, C.cohort_limit(cohort, n).collect())) == sorted(rows)[:n]


def test_joint_fit_reaches_the_penalized_optimum(spark, sf0001):
    got = {r.model: r for r in analysis.joint_score_fit(spark, sf0001).collect()}
    rows = np.array([(r.fico_score, r.vs4_trimerge, r.is_delinquent) for r in queries.analysis_cohort(spark, sf0001).collect()], float)
    late = rows[:, 2]
    for name, columns in {"fico_score": [0], "vs4_trimerge": [1], "both": [0, 1]}.items():
        x = np.column_stack([np.ones(len(rows)), rows[:, columns]])
        slopes = [s for s in (got[name].fico_coefficient, got[name].vs4_coefficient) if s is not None]
        weights = np.array([got[name].intercept, *slopes])
        margin = x @ weights
        risk = 1 / (1 + np.exp(-margin))
        # One Newton step from the result must not move it.
        gradient = x.T @ (risk - late) + np.array([0, *slopes])
        curvature = x.T * (risk * (1 - risk)) @ x + np.diag([0.0] + [1.0] * len(slopes))
        assert np.allclose(np.linalg.solve(curvature, gradient), 0, atol=1e-4 * np.abs(weights))
        loss = np.mean(np.log1p(np.exp(np.where(late == 1, -margin, margin))))
        assert abs(loss - got[name].mean_log_loss) < 1e-9
        bad, good = margin[late == 1][:, None], margin[late == 0][None, :]
        assert abs(np.mean((bad > good) + 0.5 * (bad == good)) - got[name].auc) < 1e-9


def test_cohort_limit_within_one_heavy_key(spark):
    """One loan key has 1,800,000 merged rows from 3,000 loan rows and 600 score rows, in two statuses."""
    heavy = [{"loan_identifier": 5, "delinquency_status": "00" if i < 2000 else "02"} for i in range(3000)]
    loans = builders.loans(spark, [{"loan_identifier": 3}, {"loan_identifier": 9}, *heavy])
    scores = builders.scores(spark, [{"loan_identifier": i} for i in [3, 9] + [5] * 600])
    counted = C.counted_cohort(loans, scores)
    assert counted.count() == 4
    for n, expected in ((1, {3: 1}), (1000, {3: 1, 5: 999}), (1_300_000, {3: 1, 5: 1_299_999}), (2_000_000, {3: 1, 5: 1_800_000, 9: 1})):
        kept = C.cohort_limit(counted, n)
        assert {r.loan_identifier: r["count"] for r in kept.groupBy("loan_identifier").count().collect()} == expected
    late = C.cohort_limit(counted, 1_300_000).where("is_delinquent = 1").count()
    assert late == 1_300_000 - 1 - 2000 * 600
