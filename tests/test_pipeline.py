"""Publishing the comparison table, upserts, the merge job and the end-to-end run's restart."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from scorelens.operators import comparison as CT
from scorelens.operators import merge as M
from scorelens.operators import snapshots as SN
from scorelens.plans import deliveries, pipeline, queries
from scorelens.schemas import COMPARISON_COMMENTS
from scorelens.sources import catalog, tables
from scorelens.sources.parquet import is_complete
from tests import builders
from tests.compare import bounds


def test_publish_table_views_and_quarantine(spark, sf001, scratch):
    loans, scores = tables.loans(spark, sf001), tables.scores(spark, sf001)
    table = pipeline.build_and_publish(loans, scores, scratch, database="pubtest", as_of=dt.datetime(2024, 8, 1))
    merged = M.loan_score_join(loans, scores).count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert table.count() + quarantined == merged
    comments = catalog.column_comments(spark, "pubtest.credit_score_comparison")
    assert comments == COMPARISON_COMMENTS
    def rounded(df):
        return df.select([F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    view = rounded(spark.table("pubtest.credit_score_summary"))
    direct = rounded(queries.quarterly_score_summary(spark, sf001))
    assert view.exceptAll(direct).count() == 0 and direct.exceptAll(view).count() == 0
    assert spark.table("pubtest.score_divergence").count() == table.where("score_difference IS NOT NULL").count()
    quarters = bounds(table, "acquisition_quarter")
    assert quarters == sorted(quarters) and sum(low <= "2020Q1" <= high for low, high in quarters) <= 2 < len(quarters)


def test_comparison_upsert_keeps_creation_time(spark):
    old = dt.datetime(2024, 7, 1)
    new = dt.datetime(2024, 8, 1)
    cols = "loan_identifier string, fico_score int, created_at timestamp, updated_at timestamp"
    existing = spark.createDataFrame([("1", 700, old, old), ("2", 710, old, old)], cols)
    batch = spark.createDataFrame([("2", 720, new, new), ("3", 730, new, new)], cols)
    once = SN.comparison_upsert(existing, batch, new)
    got = {r.loan_identifier: (r.fico_score, r.created_at, r.updated_at) for r in once.collect()}
    assert got == {"1": (700, old, old), "2": (720, old, new), "3": (730, new, new)}
    twice = SN.comparison_upsert(once, batch, dt.datetime(2024, 8, 2)).drop("updated_at")
    assert twice.exceptAll(once.drop("updated_at")).count() == 0
    counts = SN.comparison_upsert_counts(existing, batch).first()
    assert (counts.inserted, counts.updated, counts.unchanged) == (1, 1, 1)


def test_snapshot_upsert_is_idempotent(spark, sf001, scratch):
    existing = tables.loans(spark, sf001)
    delivered = deliveries.delivered_rows(spark, sf001)
    first = f"{scratch}/v1"
    counts = deliveries.run_snapshot_upsert(existing, delivered, first).first()
    assert counts.inserted > 0 and counts.updated > 0 and counts.unchanged > 0
    once = deliveries.current_version(spark, first)
    before = spark.read.parquet(f"{first}/version={0:012d}")  # readers of the old version still have it
    assert counts.updated + counts.unchanged == before.count()
    again = SN.snapshot_upsert(once, delivered)
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0
    assert once.count() == once.select("loan_identifier").distinct().count()


def test_merge_job_report(spark, sf001, scratch):
    report = pipeline.run_loan_score_merge(
        tables.loans(spark, sf001), tables.scores(spark, sf001), tables.glossary(spark, sf001), f"{scratch}/m"
    )
    assert report.match_rate == 100.0 and report.merged_rows == M.loan_score_join(
        tables.loans(spark, sf001), tables.scores(spark, sf001)
    ).count()
    assert len(report.preview) == 5 and list(report.preview[0]) == pipeline.PREVIEW_COLUMNS


def test_end_to_end_rerun_finishes_interrupted_work(spark, sf001, scratch):
    out = os.path.join(scratch, "e2e")
    inputs = tables.loans(spark, sf001), tables.scores(spark, sf001), tables.glossary(spark, sf001)
    first = pipeline.run_end_to_end(*inputs, out).first()
    assert is_complete(spark, f"{out}/merged") and is_complete(spark, f"{out}/report")
    merged_files = sorted(os.listdir(f"{out}/merged"))
    # A run stopped before its report: the rerun keeps the merged dataset and redoes the report.
    report_dir = f"{out}/report"
    for name in os.listdir(report_dir):
        if name == "_SUCCESS":
            os.remove(os.path.join(report_dir, name))
    second = pipeline.run_end_to_end(*inputs, out).first()
    assert sorted(os.listdir(f"{out}/merged")) == merged_files
    assert first.asDict() == second.asDict()
    assert first.samples == queries.analysis_cohort(spark, sf001).count()
    assert os.path.isdir(f"{out}/analysis/models/fico_score")


def test_published_table_keeps_an_empty_quarter(spark, scratch):
    loans = builders.loans(spark, [{"loan_identifier": 1}, {"loan_identifier": 2}])
    scores = builders.scores(spark, [{"loan_identifier": 1, "acquisition_quarter": ""}, {"loan_identifier": 2}])
    table = pipeline.build_and_publish(loans, scores, scratch, database="emptytest")
    assert {r.loan_identifier: r.acquisition_quarter for r in table.collect()} == {"1": "", "2": "2020Q1"}
    assert [r.acquisition_quarter for r in spark.table("emptytest.credit_score_summary").collect()] == ["", "2020Q1"]


def test_monthly_delivery_moves_quarters_and_can_be_repeated(spark, scratch):
    loans = builders.loans(spark, [{"loan_identifier": 1}, {"loan_identifier": 2}])
    scores = builders.scores(spark, [{"loan_identifier": i, "vs4_trimerge": 710} for i in (1, 2, 3)])
    comparison, _ = CT.build_comparison_rows(loans, scores, dt.datetime(2024, 7, 1))
    later = {"reporting_period": dt.date(2024, 7, 1), "borrower_credit_score": 690}
    parsed = builders.loans(spark, [{"loan_identifier": i, **later} for i in (2, 3)]).select(
        "*", F.lit("valid").alias("status"), F.lit(1).alias("line_number"), F.lit("").alias("line"),
        F.lit(None).cast("string").alias("reason"),
    )
    run = lambda: deliveries.run_monthly_delivery(loans, comparison, scores, parsed, scratch).collect()
    assert [tuple(r) for r in run()] == [("2020Q1", 2, 1, 1, 10.0, 50.0 / 3)]
    assert [tuple(r)[:4] for r in run()] == [("2020Q1", 3, 0, 2)]
    assert deliveries.current_version(spark, f"{scratch}/loans").count() == 3


def test_raw_files_give_the_report_of_the_tables(spark, scratch):
    # Made-up deliveries: 40 loans, every fourth delinquent, and one line that is not a loan.
    fields = [f"Field {i}" for i in range(1, 30)]
    fields[0], fields[16], fields[27] = "Loan Identifier", "Borrower Credit Score at Origination", "Current Loan Delinquency Status"
    fields[4], fields[6] = "Original Interest Rate", "Original UPB"
    glossary = spark.createDataFrame(
        [(i + 1, name, "") for i, name in enumerate(fields)], "position int, field_name string, field_description string"
    )
    lines = ["|".join(fields), "junk"]
    for i in range(40):
        values = [""] * 29
        values[0], values[16], values[27] = str(i), str(600 + 5 * i), "01" if i % 4 == 0 else "00"
        lines.append("|".join(values))
    os.makedirs(f"{scratch}/zips")
    with zipfile.ZipFile(f"{scratch}/zips/d.psv.zip", "w") as archive:
        archive.writestr("d.csv", "\n".join(lines))
    scores = builders.scores(spark, [{"loan_identifier": i, "vs4_trimerge": 620 + 4 * i} for i in range(40)])
    scores.write.options(sep="|", header=True).csv(f"{scratch}/scores")
    run = lambda: pipeline.run_from_raw_files(spark, f"{scratch}/zips", f"{scratch}/scores", glossary, f"{scratch}/out").first()
    first = run()
    assert (first.loan_rows, first.score_rows, first.merged_rows, first.samples) == (40, 40, 40, 40)
    assert abs(first.correlation - 1) < 1e-9 and first.fico_auc == first.vs4_auc
    assert [r.line for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["junk"]
    for stage in ("loans", "merge_report", "report"):
        os.remove(f"{scratch}/out/{stage}/_SUCCESS")
        assert run() == first
