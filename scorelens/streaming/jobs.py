"""Streaming jobs over arriving deliveries and score files.

Each job reads its input folder as a stream of Parquet files, processes what is available, and can be
stopped and started again with the same checkpoint: it resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.operators import comparison as CT
from scorelens.operators import merge as M
from scorelens.operators import snapshots as SN
from scorelens.operators import stats as S
from scorelens.plans.deliveries import LINE_KEYS, glossary_fields
from scorelens.schemas import LOAN_COLUMNS, LOAN_LINES, LOAN_SNAPSHOTS, VANTAGE_SCORES
from scorelens.session import fresh_path
from scorelens.sources import delimited as D
from scorelens.sources import tables
from scorelens.streaming import common

QUARANTINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def _typed_schema(extra: list[tuple[str, T.DataType]]) -> T.StructType:
    fields = [f for f in LOAN_SNAPSHOTS.fields if f.name not in ("source_file", "delivered_at")]
    return T.StructType(fields + [T.StructField(n, t) for n, t in extra])


INGESTED = _typed_schema(
    [("source_file", T.StringType()), ("delivered_at", T.TimestampType()), ("line_number", T.LongType())]
)


def run_delivery_stream(
    spark: SparkSession,
    source: str,
    field_names: list[str],
    output: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Parse arriving delivery lines; append typed rows to ``output/rows`` and bad lines to
    ``output/quarantine``, one folder per batch, with progress in ``output/_checkpoint``."""
    lines = common.file_stream(spark, source, LOAN_LINES, glob, files_per_batch)
    parsed = D.parse_lines(lines, field_names)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        common.write_batch(D.typed_rows(batch, ["source_file", "delivered_at", "line_number"]), f"{output}/rows", batch_id)
        common.write_batch(D.rejected_lines(batch, LINE_KEYS), f"{output}/quarantine", batch_id)
        batch.unpersist()

    common.run_available(parsed.writeStream.foreachBatch(sink), f"{output}/_checkpoint")


def loan_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid delivery line, ingested as a stream."""
    out = fresh_path(spark, "delivery-stream")
    source, glob = common.table_source(spark, data_dir, "loan_lines")
    run_delivery_stream(spark, source, glossary_fields(spark, data_dir), out, glob=glob)
    return common.read_batches(spark, f"{out}/rows", INGESTED)


def run_score_stream_merge(
    spark: SparkSession,
    source: str,
    loans: DataFrame,
    loan_names: list[str],
    output: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Join arriving score rows to the static loan table and append merged rows to ``output/rows``.

    The file sink commits each batch exactly once, so a restart neither loses nor repeats rows.
    """
    scores = common.file_stream(spark, source, VANTAGE_SCORES, glob, files_per_batch)
    merged = M.loan_score_join(M.glossary_rename(loans, loan_names), scores, loan_key=loan_names[0])
    query = merged.writeStream.format("parquet").option("path", f"{output}/rows")
    common.run_available(query, f"{output}/_checkpoint")


def score_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "score-stream-merge")
    names = M.glossary_names(tables.glossary(spark, data_dir))
    source, glob = common.table_source(spark, data_dir, "vantage_scores")
    run_score_stream_merge(spark, source, tables.loans(spark, data_dir), names, out, glob=glob)
    return spark.read.parquet(f"{out}/rows")


def run_status_stream(
    spark: SparkSession, source: str, output: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> None:
    """Count distinct loan rows per reporting month and status as deliveries arrive.

    Exact repeats are dropped by streaming deduplication over all columns; no watermark is set, since
    late rows for older months must still count. After each batch the complete count table is written
    as a new version under ``output/counts``.
    """
    rows = common.file_stream(spark, source, LOAN_SNAPSHOTS, glob, files_per_batch)
    counts = rows.dropDuplicates().groupBy("reporting_period", "delinquency_status").agg(
        F.count(F.lit(1)).alias("row_count")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(common.version_path(f"{output}/counts", batch_id))

    common.run_available(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{output}/_checkpoint")


def delinquency_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "status-stream")
    source, glob = common.table_source(spark, data_dir, "loan_snapshots")
    run_status_stream(spark, source, out, glob=glob)
    v = common.latest_version(spark, f"{out}/counts")
    return spark.read.parquet(common.version_path(f"{out}/counts", v))


def _score_changes(scores: DataFrame) -> DataFrame:
    """Loans that arriving score rows add to the comparison (``change`` 1) or withdraw from it (-1).

    A loan's first score row adds it; more rows in a later batch withdraw it for good, since none of them
    can be chosen. The state holds each loan's row count, oldest row and sum of arrival times. A loan had
    one row before this batch if the ages of all its rows add up to the age of the oldest: the others are
    new. Batches are told apart by their start, so the clock must not be set back between them.
    """
    now = F.unix_millis(F.current_timestamp()).cast("decimal(20,0)")  # the same throughout a batch, replays included
    row = ["acquisition_quarter", "vs4_trimerge"]
    arrived = scores.where(F.col(M.KEY).isNotNull()).select(M.KEY, *row, now.alias("arrived"))
    loans = arrived.groupBy(M.KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("arrived").alias("times"), F.min(F.struct("arrived", *row)).alias("oldest")
    )
    age, ages = now - F.col("oldest.arrived"), F.col("rows") * now - F.col("times")
    change = F.when(F.col("rows") == 1, 1).when((age > 0) & (ages == age), -1)
    return loans.select(M.KEY, *[f"oldest.{c}" for c in row], change.alias("change")).where("change is not null")


def run_summary_stream(
    spark: SparkSession,
    source: str,
    loans: DataFrame,
    output: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Keep the quarterly score summary current as score rows arrive against the loan table.

    ``output/counts`` holds the number of loans per quarter and pair of scores, a table of bounded size. A
    batch adds and withdraws only the loans whose score rows it brings, and writes new versions of the
    counts and of the summary under ``output/summary``; earlier score rows are not read again. The loans
    that can be compared are stored under ``output/loans`` at the first start and stay as they are then.
    """
    if not common.is_written(spark, f"{output}/loans"):
        CT.comparable_loans(loans).write.mode("overwrite").parquet(f"{output}/loans")
    comparable = spark.read.parquet(f"{output}/loans")
    scores = common.file_stream(spark, source, VANTAGE_SCORES, glob, files_per_batch)
    pair = ["acquisition_quarter", "fico_score", "vs4_trimerge"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = CT.comparable_scores(batch).join(comparable, M.KEY)
        counts = changed.groupBy(*pair).agg(F.sum("change").alias(S.W))
        before = common.latest_version(spark, f"{output}/counts", below=batch_id)
        if before is not None:
            counts = counts.unionByName(spark.read.parquet(common.version_path(f"{output}/counts", before)))
            counts = counts.groupBy(*pair).agg(F.sum(S.W).alias(S.W))
        current = common.version_path(f"{output}/counts", batch_id)
        counts.where(F.col(S.W) != 0).write.mode("overwrite").parquet(current)
        summary = S.summary_of_counts(spark.read.parquet(current))
        summary.write.mode("overwrite").parquet(common.version_path(f"{output}/summary", batch_id))

    changes = _score_changes(scores).writeStream.outputMode("update")
    common.run_available(changes.foreachBatch(sink), f"{output}/_checkpoint")


def quarterly_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "summary-stream")
    source, glob = common.table_source(spark, data_dir, "vantage_scores")
    run_summary_stream(spark, source, tables.loans(spark, data_dir), out, glob=glob)
    v = common.latest_version(spark, f"{out}/summary")
    return spark.read.parquet(common.version_path(f"{out}/summary", v)).orderBy(
        F.col("acquisition_quarter").asc_nulls_last()
    )


def run_snapshot_upsert_stream(
    spark: SparkSession,
    source: str,
    initial: DataFrame,
    field_names: list[str],
    output: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Merge each arriving batch of parsed delivery rows into the snapshot table.

    The table lives as versions under ``output/table``: the initial version holds one current row per
    loan of ``initial``; batch b writes version b + 1 from the newest complete version before it and
    the batch's valid rows. Replaying a batch rebuilds the same version. Bad lines go to
    ``output/quarantine``.
    """
    table = f"{output}/table"
    if common.latest_version(spark, table) is None:
        SN.current_rows(initial).write.mode("overwrite").parquet(common.version_path(table, 0))
    lines = common.file_stream(spark, source, LOAN_LINES, glob, files_per_batch)
    parsed = D.parse_lines(lines, field_names)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        common.write_batch(D.rejected_lines(batch, LINE_KEYS), f"{output}/quarantine", batch_id)
        prev = common.latest_version(spark, table, below=batch_id + 1)
        current = spark.read.schema(LOAN_SNAPSHOTS).parquet(common.version_path(table, prev))
        delivered = D.typed_rows(batch, ["source_file", "delivered_at"]).select(*LOAN_COLUMNS)
        SN.snapshot_update(current, delivered).write.mode("overwrite").parquet(
            common.version_path(table, batch_id + 1)
        )
        batch.unpersist()

    common.run_available(parsed.writeStream.foreachBatch(sink), f"{output}/_checkpoint")


def snapshot_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "snapshot-stream")
    source, glob = common.table_source(spark, data_dir, "loan_lines")
    run_snapshot_upsert_stream(
        spark, source, tables.loans(spark, data_dir), glossary_fields(spark, data_dir), out, glob=glob
    )
    v = common.latest_version(spark, f"{out}/table")
    return spark.read.parquet(common.version_path(f"{out}/table", v))
