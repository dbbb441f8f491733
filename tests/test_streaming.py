"""Streaming jobs end with the batch result, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from scorelens.operators import comparison, stats
from scorelens.plans import deliveries, pipeline, queries
from scorelens.schemas import LOAN_LINES
from scorelens.sources import tables
from scorelens.streaming import common, jobs
from tests import builders


def _stage_lines(spark, data_dir, folder):
    """Write loan_lines as one Parquet file per delivered file, so files arrive one per batch."""
    lines = tables.loan_lines(spark, data_dir)
    files = [r.source_file for r in lines.select("source_file").distinct().collect()]
    out = []
    for i, name in enumerate(sorted(files, reverse=True)):
        target = os.path.join(folder, f"part{i}")
        lines.where(F.col("source_file") == name).coalesce(1).write.parquet(target)
        out += [os.path.join(target, f) for f in os.listdir(target) if f.endswith(".parquet")]
    return out


def test_delivery_stream_resumes_without_duplicates(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    parts = _stage_lines(spark, sf001, os.path.join(scratch, "staged"))
    names = deliveries.glossary_fields(spark, sf001)
    out = os.path.join(scratch, "out")
    # First run sees half of the files, the second run the rest plus a replay of nothing.
    for i, p in enumerate(parts[: len(parts) // 2]):
        shutil.copyfile(p, os.path.join(src, f"p{i}.parquet"))
    jobs.run_delivery_stream(spark, src, names, out, glob="*.parquet")
    for i, p in enumerate(parts[len(parts) // 2 :], start=len(parts) // 2):
        shutil.copyfile(p, os.path.join(src, f"p{i}.parquet"))
    jobs.run_delivery_stream(spark, src, names, out, glob="*.parquet")
    got = common.read_batches(spark, f"{out}/rows", jobs.INGESTED)
    expected = deliveries.loan_delivery_ingest(spark, sf001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    bad = spark.read.parquet(f"{out}/quarantine")
    total = tables.loan_lines(spark, sf001).count()
    headers = deliveries.parsed_lines(spark, sf001).where("status = 'header'").count()
    assert got.count() + bad.count() + headers == total
    assert LOAN_LINES.names[0] == "source_file"


def test_status_stream_equals_batch(spark, sf001):
    got = jobs.delinquency_status_stream(spark, sf001)
    loans = tables.loans(spark, sf001).distinct()
    expected = loans.groupBy("reporting_period", "delinquency_status").count().withColumnRenamed("count", "row_count")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _in_parts(spark, data_dir, folder):
    """The loan and score tables as folders of several part files, the glossary as it is."""
    for name in ("loan_snapshots", "vantage_scores", "loan_lines"):
        tables.read_table(spark, data_dir, name).repartition(3).write.parquet(tables.table_path(folder, name))
    shutil.copyfile(tables.table_path(data_dir, "field_glossary"), tables.table_path(folder, "field_glossary"))
    return folder


def test_streams_read_tables_stored_as_part_files(spark, sf0001, scratch):
    parts = _in_parts(spark, sf0001, scratch)
    pairs = [
        (jobs.loan_delivery_stream, deliveries.loan_delivery_ingest),
        (jobs.snapshot_upsert_stream, deliveries.loan_snapshot_upsert),
        (jobs.score_stream_merge, pipeline.loan_score_merge),
        (jobs.quarterly_summary_stream, queries.quarterly_score_summary),
        (jobs.delinquency_status_stream, jobs.delinquency_status_stream),
    ]
    for stream, batch in pairs:
        got, expected = stream(spark, parts), batch(spark, sf0001)
        assert got.count() == expected.count() > 0, stream.__name__
        assert got.select(expected.columns).exceptAll(expected).count() == 0, stream.__name__


def test_score_stream_resumes_over_several_batches(spark, sf0001, scratch):
    parts = _in_parts(spark, sf0001, os.path.join(scratch, "tables"))
    files = sorted(f for f in os.listdir(tables.table_path(parts, "vantage_scores")) if f.endswith(".parquet"))
    source, out = os.path.join(scratch, "arriving"), os.path.join(scratch, "out")
    os.makedirs(source)
    for name in files:  # each file arrives after the run before it has stopped
        shutil.copyfile(os.path.join(tables.table_path(parts, "vantage_scores"), name), os.path.join(source, name))
        jobs.run_summary_stream(spark, source, tables.loans(spark, parts), out)
    newest = common.latest_version(spark, f"{out}/summary")
    assert newest == len(files) - 1
    got = spark.read.parquet(common.version_path(f"{out}/summary", newest))
    assert got.exceptAll(queries.quarterly_score_summary(spark, sf0001)).count() == 0


def _summary_after(spark, out, source, loans):
    jobs.run_summary_stream(spark, source, loans, out)
    newest = common.latest_version(spark, f"{out}/summary")
    return spark.read.parquet(common.version_path(f"{out}/summary", newest))


def test_late_score_rows_withdraw_their_loans(spark, scratch):
    loans = builders.loans(
        spark,
        [{"loan_identifier": i, "borrower_credit_score": 600 + 10 * i} for i in range(1, 7)]
        + [{"loan_identifier": 6}, {"loan_identifier": 7, "original_ltv": Decimal("500.00")}, {"loan_identifier": 8, "borrower_credit_score": None}],
    )
    batches = [
        # Loan 2 comes twice at once, 6 has two loan rows, 7 breaks a rule, 9 is no loan.
        [{"loan_identifier": i, "vs4_trimerge": 640 + i} for i in (1, 2, 2, 3, 4, 6, 7, 8, 9)],
        [{"loan_identifier": 1, "vs4_trimerge": 800}, {"loan_identifier": 5, "acquisition_quarter": ""}],
        [{"loan_identifier": 1}, {"loan_identifier": 5}, {"loan_identifier": 5}, {"loan_identifier": 2}],
        [{"loan_identifier": 3}, {"loan_identifier": 4}, {"loan_identifier": 8}],  # nothing is left
    ]
    source, out = os.path.join(scratch, "arriving"), os.path.join(scratch, "out")
    arrived = []
    for number, rows in enumerate(batches):
        arrived += rows
        builders.scores(spark, rows).coalesce(1).write.mode("append").parquet(source)
        got = _summary_after(spark, out, source, loans)
        valid, _ = comparison.build_comparison_rows(loans, builders.scores(spark, arrived))
        expected = stats.quarterly_score_summary(valid)
        assert got.collect() == expected.collect(), number
        assert got.count() == [1, 2, 1, 0][number]


def test_summary_stream_repeats_a_stopped_batch(spark, scratch):
    loans = builders.loans(spark, [{"loan_identifier": i} for i in (1, 2)])
    source, out = os.path.join(scratch, "arriving"), os.path.join(scratch, "out")
    for keys in ([1, 2], [1]):
        builders.scores(spark, [{"loan_identifier": i} for i in keys]).coalesce(1).write.mode("append").parquet(source)
        last = _summary_after(spark, out, source, loans).collect()
    assert last[0].loan_count == 1
    for name in ("1", ".1.crc"):  # as if the job had stopped before its commit
        os.remove(os.path.join(out, "_checkpoint", "commits", name))
    shutil.rmtree(common.version_path(f"{out}/summary", 1))
    assert _summary_after(spark, out, source, loans).collect() == last
