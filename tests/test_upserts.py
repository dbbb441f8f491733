"""Upserts replace a table in one step, keep creation times and report what they did."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from scorelens.operators import comparison as CT
from scorelens.operators import quality as Q
from scorelens.operators import roc as R
from scorelens.operators import snapshots as SN
from scorelens.plans import analysis, deliveries
from scorelens.sources import delimited as D
from scorelens.sources import tables
from tests import builders


def test_comparison_upsert_twice(spark, sf0001, scratch):
    first, second = datetime(2024, 8, 1, tzinfo=timezone.utc), datetime(2024, 8, 2, tzinfo=timezone.utc)
    loans, scores = tables.loans(spark, sf0001), tables.scores(spark, sf0001)
    existing, _ = CT.build_comparison_rows(loans, scores, datetime(2024, 7, 1))
    batch, bad = deliveries.comparison_batch(spark, sf0001, first)
    counts = deliveries.run_comparison_upsert(existing, batch, bad, first, scratch).first()
    assert counts.inserted + counts.updated == batch.count()
    assert counts.updated + counts.unchanged == existing.count()
    before = deliveries.current_version(spark, f"{scratch}/table")
    again = deliveries.run_comparison_upsert(existing, batch, bad, second, scratch).first()
    assert again.inserted == 0 and again.updated == batch.count()
    after = deliveries.current_version(spark, f"{scratch}/table")
    assert before.drop("updated_at").exceptAll(after.drop("updated_at")).count() == 0
    times = after.select(F.unix_timestamp(F.min("created_at")), F.unix_timestamp(F.max("updated_at"))).first()
    assert tuple(times) == (int(datetime(2024, 7, 1, tzinfo=timezone.utc).timestamp()), int(second.timestamp()))
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2 * bad.count()


def test_an_update_shuffles_only_delivered_loans(spark, scratch):
    rows = [{"loan_identifier": i, "zip3": "001"} for i in range(2000)]
    builders.loans(spark, rows).write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    later = datetime(2024, 8, 1)
    delivered = builders.loans(spark, [{"loan_identifier": i, "zip3": "002", "delivered_at": later} for i in (7, 1999, 5000)])
    touched, rest = SN.split_by_keys(table, delivered, "loan_identifier")
    assert touched.count() < 10 and touched.count() + rest.count() == 2000
    found = SN.snapshot_update(table, delivered)
    assert found.exceptAll(SN.snapshot_upsert(table, delivered)).isEmpty() and found.count() == 2001
    assert {r.loan_identifier for r in found.where("zip3 = '002'").collect()} == {7, 1999, 5000}


def test_keys_are_split_with_nulls_and_repeats(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, n int")
    keys = spark.createDataFrame([("a",), ("c",), ("a",)], "key string")
    touched, rest = SN.split_by_keys(rows, keys, "key")
    assert sorted(r.n for r in touched.collect()) == [1, 2] and sorted(r.n for r in rest.collect()) == [3, 4]
    touched, rest = SN.split_by_keys(rows, keys.limit(0), "key")
    assert touched.isEmpty() and rest.count() == 4


def test_field_changes_leave_out_other_loans_before_shuffling(spark, scratch):
    builders.loans(spark, [{"loan_identifier": i} for i in range(100)]).write.parquet(f"{scratch}/table")
    delivered = builders.loans(spark, [{"loan_identifier": 7, "zip3": "002"}])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        changes = SN.field_changes(spark.read.parquet(f"{scratch}/table"), delivered, ["zip3"])
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in changes.collect()] == [("zip3", 1, 0, 1, 0)]
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_null_profile_reads_each_column_by_itself(spark, scratch):
    spark.createDataFrame([(1, "a", None), (1, "A ", None), (2, None, None)], "x int, y string, z date").write.parquet(f"{scratch}/t")
    profile = Q.column_null_profile({"t": spark.read.parquet(f"{scratch}/t")})
    assert {tuple(r) for r in profile.collect()} == {("t", "x", 0, 2), ("t", "y", 1, 2), ("t", "z", 3, 0)}
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", profile._jdf.queryExecution().executedPlan().toString())
    assert scans and all("," not in columns for columns in scans)


def test_every_score_has_a_row_without_data(spark):
    empty = spark.createDataFrame([], "a int, b int, is_delinquent int")
    assert {(r.score, r.auc, r.positives) for r in R.score_auc(empty, ["a", "b"]).collect()} == {("a", None, 0), ("b", None, 0)}


def test_score_variants_have_six_rows(spark, sf0001):
    rows = analysis.score_variant_comparison(spark, sf0001).collect()
    assert len(rows) == 6 and all(r.rows > 0 and 0 < r.auc < 1 for r in rows)


def test_a_filtered_parse_splits_each_line_once(spark, sf0001):
    plan = deliveries.parsed_lines(spark, sf0001).where("status = 'valid'")._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("split(") == 1


def test_decimals_must_fit_their_type(spark):
    texts = spark.createDataFrame([("5.500",), ("5.5000",), ("5.5009",), (".5",), (".",), ("7.",)], "x string")
    fits = [r[0] for r in texts.select(F.col("x").rlike(D.DECIMAL.format(scale=3))).collect()]
    assert fits == [True, True, False, True, False, True]


def test_ingest_report_counts_every_line(spark, sf0001, scratch):
    """The counts taken while writing equal those of the lines and of both written tables."""
    lines = deliveries.parsed_lines(spark, sf0001)
    report = deliveries.run_delivery_ingest(lines, scratch)
    expected = {row["status"]: row["count"] for row in lines.groupBy("status").count().collect()}
    assert report.read == sum(expected.values()) and report.header == expected.get("header", 0)
    assert report.valid == spark.read.parquet(f"{scratch}/rows").count() == expected["valid"]
    assert report.quarantined == spark.read.parquet(f"{scratch}/quarantine").count() > 0
    none = deliveries.run_delivery_ingest(lines.limit(0), f"{scratch}/none")
    assert none == deliveries.IngestReport(0, 0, 0, 0)
