"""Default outcomes and curves, field changes of a delivery, and lookups by risk segment, on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from scorelens.operators import comparison as CT
from scorelens.operators import performance as P
from scorelens.operators import snapshots as SN
from scorelens.plans import analysis, loan_history, lookups
from scorelens.schemas import COMPARISON_COLUMNS, COMPARISON_TABLE, LOAN_PERFORMANCE
from scorelens.sources import tables
from tests import builders
from tests.compare import bounds


def _history(spark, rows):
    month = lambda n: dt.date(2022 + n // 12, n % 12 + 1, 1)
    data = [(loan, month(n), status, code, dt.datetime(2024, 7, day)) for loan, n, status, code, day in rows]
    return spark.createDataFrame(data, LOAN_PERFORMANCE)


def test_outcomes_follow_corrections_and_age(spark):
    history = _history(
        spark,
        [
            (1, 0, "00", None, 1), (1, 5, "03", None, 1), (1, 5, " 01 ", None, 2), (1, 5, "XX", None, 3),  # corrected
            (2, 0, "02", None, 1), (2, 12, "3", None, 1), (2, 12, "3", None, 1),  # at the last month that counts
            (3, 0, None, None, 1), (3, 13, "004", "09", 1),  # too late to be early
            (4, 20, "05", None, 1), (5, 24, "00", None, 1),  # too young to judge
        ],
    )
    found = {r[0]: tuple(r)[1:] for r in P.loan_outcomes(history).collect()}
    day = lambda n: dt.date(2022 + n // 12, n % 12 + 1, 1)
    assert found == {
        1: (day(0), day(5), None, False, False),
        2: (day(0), day(12), day(12), False, True),
        3: (day(0), day(13), day(13), True, False),
        4: (day(20), day(20), day(20), False, None),
        5: (day(24), day(24), None, False, None),
    }
    curve = [tuple(r)[1:] for r in P.default_curves(P.loan_outcomes(history)).where("vintage = '2022Q1'").orderBy("months_since_acquisition").collect()]
    assert [row[1] for row in curve] == [3] * 6 + [2] * 7 + [1]
    assert curve[12][3] == 0.5 and curve[13][3] == 1 and curve[11][3] == 0


def test_no_history(spark):
    empty = _history(spark, [])
    assert P.default_curves(P.loan_outcomes(empty)).count() == P.roll_rates(empty).count() == 0


def test_field_changes_compare_agreed_latest_rows(spark):
    later, columns = dt.date(2024, 7, 1), ["reporting_period", "seller_name", "original_dti", "zip3"]
    before = [
        {"loan_identifier": 1, "zip3": "001"}, {"loan_identifier": 1, "zip3": "999", "reporting_period": dt.date(2024, 5, 1)},
        {"loan_identifier": 2, "original_dti": None}, {"loan_identifier": 2, "original_dti": None},
        {"loan_identifier": 3, "zip3": "1"}, {"loan_identifier": 3, "zip3": "2"},  # latest rows differ
        {"loan_identifier": 4},
    ]
    after = [
        {"loan_identifier": 1, "reporting_period": later, "seller_name": "test lender", "zip3": None},
        {"loan_identifier": 2, "reporting_period": later, "original_dti": Decimal("30.00")},
        {"loan_identifier": 3, "reporting_period": later}, {"loan_identifier": 9},
    ]
    found = SN.field_changes(builders.loans(spark, before), builders.loans(spark, after), columns).collect()
    assert [tuple(r) for r in found] == [
        ("reporting_period", 2, 2, 0, 0), ("seller_name", 2, 1, 0, 0), ("original_dti", 2, 0, 1, 0), ("zip3", 2, 0, 0, 1),
    ]


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lookups") / "table")
    lookups.store_for_lookups(tables.loans(spark, sf001), tables.scores(spark, sf001), path, files=64)
    return spark.read.schema(COMPARISON_TABLE).parquet(path).select(*COMPARISON_COLUMNS)


def test_lookups_return_what_a_full_scan_does(spark, sf001, stored):
    valid, _ = CT.build_comparison_rows(tables.loans(spark, sf001), tables.scores(spark, sf001))
    valid = valid.drop("created_at", "updated_at")
    for criteria, condition in [
        ({}, "true"),
        ({"vs4": (650, 700), "ltv": (None, 80)}, "vs4_trimerge > 650 AND vs4_trimerge < 700 AND original_ltv < 80"),
        ({"purpose": "C", "dti": (43, None)}, "loan_purpose = 'C' AND original_dti > 43"),
    ]:
        found = lookups.risk_segment(stored.drop("created_at", "updated_at"), **criteria)
        expected = valid.where(condition)
        assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0


@pytest.mark.parametrize(
    "column, low, high", [("vs4_trimerge", 300, 660), ("loan_purpose", "C", "C"), ("original_ltv", 90, 100), ("original_dti", 43, 100)]
)
def test_a_lookup_by_any_column_skips_files(stored, column, low, high):
    files = bounds(stored, column)
    read = sum(least <= high and most >= low for least, most in files)
    assert len(files) > 50 and read < 0.7 * len(files), (column, read, len(files))


def test_default_models_are_fitted_on_older_loans(spark, scratch):
    """Loans 0 to 299 train, 300 to 399 test; low FICO scores default more often."""
    rng = np.random.default_rng(4)
    fico = rng.integers(500, 800, 400)
    late = rng.random(400) < 1 / (1 + np.exp((fico - 620) / 40))
    loans = builders.loans(spark, [{"loan_identifier": i, "borrower_credit_score": int(s)} for i, s in enumerate(fico)])
    scores = builders.scores(spark, [{"loan_identifier": i, "vs4_trimerge": int(s) + 5} for i, s in enumerate(fico)])
    comparison, _ = CT.build_comparison_rows(loans, scores)
    starts = [-9 + 12 * (i >= 300) for i in range(400)]  # months from January 2021
    day = lambda n: dt.date(2021 + n // 12, n % 12 + 1, 1)
    rows = [(i, day(n), "00", None, None) for i, n in enumerate(starts)]
    rows += [(i, day(starts[i] + 3), "03", None, None) for i in range(400) if late[i]] + [(999, dt.date(2023, 1, 1), "00", None, None)]
    history = spark.createDataFrame(rows, LOAN_PERFORMANCE)
    found = {r.score: r for r in loan_history.run_default_analysis(comparison, history, scratch).collect()}
    row = found["fico_score"]
    assert (row.train_loans, row.train_defaults, row.test_loans, row.test_defaults) == (300, late[:300].sum(), 100, late[300:].sum())
    slope, base = row.coefficient, row.intercept
    chance = 1 / (1 + np.exp(-(base + slope * fico)))
    misses = chance[:300] - late[:300]
    assert abs(misses.sum()) < 1e-3 and abs(slope + (misses * fico[:300]).sum()) < 1  # the objective's slopes vanish
    assert abs(row.expected_defaults - chance[300:].sum()) < 1e-6
    wins = (fico[300:][late[300:], None] < fico[300:][~late[300:]]) + 0.5 * (fico[300:][late[300:], None] == fico[300:][~late[300:]])
    assert abs(row.auc - wins.mean()) < 1e-12 and abs(found["vs4_trimerge"].auc - row.auc) < 1e-12
    none = loan_history.run_default_analysis(comparison, history.where("delinquency_status = '00'"), scratch).first()
    assert (none.train_defaults, none.coefficient, none.expected_defaults, none.auc) == (0, None, None, None)


def test_score_comparison_without_delinquent_loans(spark, scratch):
    rows = [(i, 700 + i, 690 + i, "00", 0) for i in range(20)]
    names = "loan_identifier long, fico_score int, vs4_trimerge int, delinquency_status string, is_delinquent int"
    cohort = spark.createDataFrame(rows, names)
    row = analysis.run_credit_score_analysis(cohort, scratch).first()
    assert (row.samples, row.fico_auc, row.vs4_auc) == (20, None, None) and abs(row.correlation - 1) < 1e-9
