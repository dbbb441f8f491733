"""The published comparison table and its views change together, and a delivered file can be taken back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorelens.operators import comparison as CT
from scorelens.operators import snapshots as SN
from scorelens.plans import deliveries, pipeline
from scorelens.schemas import COMPARISON_COLUMNS
from scorelens.sources import tables
from tests import builders

TIMES = deliveries.AUDIT_TIMES
DAY = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def _rows(table):
    return {r.loan_identifier: (r.acquisition_quarter, r.fico_score) for r in table.collect()}


def test_upsert_moves_table_and_views_in_one_step(spark, scratch, monkeypatch):
    loans = builders.loans(spark, [{"loan_identifier": 1}, {"loan_identifier": 2}])
    quarters = {1: "", 2: "2020Q1", 3: "2020Q2"}
    scores = builders.scores(spark, [{"loan_identifier": i, "acquisition_quarter": q} for i, q in quarters.items()])
    reader = pipeline.build_and_publish(loans, scores, scratch, database="movetest")
    statements = []
    run = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(text, *a, **k))
    later = [{"loan_identifier": i, "borrower_credit_score": 650} for i in (2, 3)]
    batch, bad = CT.build_comparison_rows(builders.loans(spark, later), scores, DAY)
    deliveries.run_comparison_upsert(reader, batch, bad, DAY, scratch, database="movetest")
    assert not [text for text in statements if "DROP" in text]
    assert len([text for text in statements if "SET LOCATION" in text]) == 1
    expected = {"1": ("", 700), "2": ("2020Q1", 650), "3": ("2020Q2", 650)}
    assert _rows(spark.table("movetest.credit_score_comparison")) == expected
    summary = spark.table("movetest.credit_score_summary").collect()
    assert [(r.acquisition_quarter, r.avg_fico) for r in summary] == [("", 700.0), ("2020Q1", 650.0), ("2020Q2", 650.0)]
    assert {r.loan_identifier: r.fico_score for r in spark.table("movetest.score_divergence").collect()} == {
        key: fico for key, (_, fico) in expected.items()
    }
    assert _rows(reader) == {"1": ("", 700), "2": ("2020Q1", 700)}  # a query that began before keeps its version


def test_a_table_with_other_columns_is_replaced(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS othertest")
    spark.sql("CREATE TABLE IF NOT EXISTS othertest.credit_score_comparison (a INT) USING parquet")
    loans, scores = builders.loans(spark, [{"loan_identifier": 1}]), builders.scores(spark, [{"loan_identifier": 1}])
    assert pipeline.build_and_publish(loans, scores, scratch, database="othertest").columns == COMPARISON_COLUMNS


def test_withdrawn_file_leaves_no_trace(spark, scratch):
    """Loan 1 is known before and updated, 2 is new, 3 is rejected only because two files have it, 4 is in another file."""
    loans = builders.loans(spark, [{"loan_identifier": 1}, {"loan_identifier": 5}])
    scores = builders.scores(spark, [{"loan_identifier": i} for i in range(1, 6)])
    sent = [("a", 1, 610), ("a", 2, 620), ("a", 3, 630), ("b", 3, 635), ("b", 4, 640)]
    delivered = builders.loans(
        spark, [{"loan_identifier": i, "borrower_credit_score": s, "source_file": f} for f, i, s in sent]
    )
    existing, _ = CT.build_comparison_rows(loans, scores, DAY)
    deliveries.run_comparison_upsert(existing, *CT.build_comparison_rows(delivered, scores, DAY), DAY, scratch, "backtest")
    fico = lambda: {r.loan_identifier: r.fico_score for r in spark.table("backtest.credit_score_comparison").collect()}
    assert fico() == {"1": 610, "2": 620, "4": 640, "5": 700}
    withdraw = lambda name: deliveries.run_file_withdrawal(loans, scores, delivered, name, scratch, "backtest").first()
    assert tuple(withdraw("a")) == (1, 2, 2)
    assert fico() == {"1": 700, "3": 635, "4": 640, "5": 700}
    assert spark.table("backtest.credit_score_summary").first().loan_count == 4
    before = deliveries.current_version(spark, f"{scratch}/table").collect()
    assert tuple(withdraw("a")) == (0, 0, 4) and tuple(withdraw("never sent")) == (0, 0, 4)
    assert sorted(deliveries.current_version(spark, f"{scratch}/table").collect()) == sorted(before)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_withdrawal_equals_an_upsert_without_the_file(spark, sf0001, folder):
    data = sf0001 if folder == "sf0001" else sf0001.replace("sf0.001", "odd")
    found = deliveries.delivery_file_withdrawal(spark, data).drop(*TIMES)
    loans, scores = tables.loans(spark, data), tables.scores(spark, data)
    first = tables.loan_lines(spark, data).agg(F.min("source_file")).first()[0]
    rest = deliveries.delivered_rows(spark, data).where(F.col("source_file") != first)
    existing, _ = CT.build_comparison_rows(loans, scores, DAY)
    batch, _ = CT.build_comparison_rows(rest, scores, DAY)
    expected = SN.comparison_upsert(existing, batch, DAY).drop(*TIMES)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0
