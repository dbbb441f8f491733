"""Small loan and score tables built in tests; all values are invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from scorelens.schemas import LOAN_COLUMNS, LOAN_SNAPSHOTS, SCORE_COLUMNS, VANTAGE_SCORES

LOAN_DEFAULTS = {
    "reporting_period": dt.date(2024, 6, 1),
    "seller_name": "Test Lender",
    "original_interest_rate": Decimal("5.000"),
    "original_upb": Decimal("200000.00"),
    "original_ltv": Decimal("75.00"),
    "original_dti": Decimal("30.00"),
    "borrower_credit_score": 700,
    "loan_purpose": "P",
    "property_type": "SF",
    "number_of_units": 1,
    "occupancy_status": "P",
    "first_time_homebuyer_flag": "N",
    "delinquency_status": "00",
    "source_file": "test.psv",
    "delivered_at": dt.datetime(2024, 7, 1, 12, 0, 0),
}
SCORE_DEFAULTS = {"acquisition_quarter": "2020Q1", "vs4_trimerge": 700, "vs4_current_method": 698}


def loans(spark, rows: list[dict]):
    data = [tuple({**LOAN_DEFAULTS, **r}.get(c) for c in LOAN_COLUMNS) for r in rows]
    return spark.createDataFrame(data, LOAN_SNAPSHOTS)


def scores(spark, rows: list[dict]):
    data = [tuple({**SCORE_DEFAULTS, **r}.get(c) for c in SCORE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, VANTAGE_SCORES)
